"""Test the corpus pipeline stages in isolation and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from clicklens.sources.tables import Tables
from tests.llm import brute_force
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_filter_stage_returns_subset_of_input_rows(spark, odd, name):
    docs_df = Tables(spark, odd.folder).whole("documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd.folder)
    rows = collect_sorted_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes and Counter(rows) < Counter(
        collect_sorted_rows(docs_df)
    )

    retained_docs = [(doc_id, text or "") for doc_id, text, *_ in rows]
    assert set(range(5, 120)) <= {doc_id for doc_id, _ in retained_docs}
    if name == "language_id":
        assert all(any(map(str.isalpha, text)) for _, text in retained_docs)
    elif name == "exact_dedup":
        expected_keys = {
            (keep_id, digest)
            for _, keep_id, _, _, digest in brute_force.exact_copies(odd.texts)
        }
        assert Counter(
            (row[0], row[-1]) for row in brute_force.exact_copies(retained_docs)
        ) == Counter(expected_keys)
    elif name == "simhash_near_dedup":
        fingerprints = [brute_force.simhash(text) for _, text in retained_docs]
        assert len(set(fingerprints)) == len(
            retained_docs
        ) and not brute_force.find_hamming_pairs(fingerprints, 3)
        assert {doc_id for doc_id, _ in retained_docs} == {
            min_doc_id for *_, min_doc_id in brute_force.find_near_duplicates(odd.texts)
        }
    else:
        overlaps = brute_force.find_benchmark_passages(
            odd.texts, odd.rows("benchmark", "item_id", "text")
        )
        assert Counter(retained_docs) == Counter(
            doc
            for doc, (*_, contaminated) in zip(odd.texts, overlaps, strict=True)
            if not contaminated
        )


def test_pipeline_end_to_end(spark, corpus):
    docs = [doc for doc in corpus.texts if any(map(str.isalpha, doc[1]))]
    for find_duplicates in (
        brute_force.exact_copies,
        lambda docs: [row[::2] for row in brute_force.find_near_duplicates(docs)],
    ):
        retained_ids = {row[1] for row in find_duplicates(docs)}
        docs = [doc for doc in docs if doc[0] in retained_ids]
    overlaps = brute_force.find_benchmark_passages(
        docs, corpus.rows("benchmark", "item_id", "text")
    )
    clean_ids = {doc_id for doc_id, *_, contaminated in overlaps if not contaminated}
    long_doc_ids = {
        doc_id
        for doc_id, text in docs
        if doc_id in clean_ids and len(text.split()) >= 30
    }

    rows = corpus_pipeline.run(spark, corpus.folder).collect()
    encoded_doc_ids = {row.doc_id for row in rows}
    assert encoded_doc_ids <= clean_ids and len(
        long_doc_ids - encoded_doc_ids
    ) <= 0.005 * len(long_doc_ids)
    assert all(row.decodes_to_text and row.n_tokens == len(row.ids) > 0 for row in rows)
