"""Session-scoped fixtures for the typical, edge-case and empty corpora."""

import pytest

from tests.llm.corpora import Corpus, odd_corpus


@pytest.fixture(scope="session")
def typical_corpus(typical) -> Corpus:
    return Corpus(typical.folder)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Corpus:
    return odd_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> Corpus:
    return Corpus.of(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["typical_corpus", "odd", "empty_corpus"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)
