"""Shared fixtures: a Spark session and three session-scoped datasets."""

import os
from pathlib import Path

import pytest

from clicklens.session import build_session
from tests import awkward as awkward_site
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        # Keep small inputs in multiple partitions to exercise the code that merges per-partition results.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical() -> Dataset:
    """Return a realistic dataset with about 50,000 impressions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    """Return a small dataset with hot keys, duplicates, nulls and malformed text."""
    return awkward_site.build(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    """Return a dataset of empty tables."""
    return Dataset.of(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def site(request) -> Dataset:
    """Parametrize a test over all three datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["typical", "awkward"])
def labelled_site(request) -> Dataset:
    """Parametrize a test over the two datasets with labelled training data."""
    return request.getfixturevalue(request.param)
