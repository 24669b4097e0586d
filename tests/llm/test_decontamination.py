"""Test benchmark decontamination against a brute-force reference implementation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.llm import jobs
from clicklens.llm.decontamination import with_benchmark_overlap
from clicklens.llm.wu_manber import PatternSet
from clicklens.sources.tables import Tables
from tests.llm import brute_force
from tests.support import sort_rows, physical_plan, collect_sorted_rows


def test_benchmark_passages_match_brute_force_without_shuffle(spark, corpus):
    expected = brute_force.find_benchmark_passages(
        corpus.texts, corpus.rows("benchmark", "item_id", "text")
    )
    result_df = jobs.find_benchmark_passages(spark, corpus.folder)
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_sharding_benchmark_does_not_change_overlap(spark, odd):
    docs_df, benchmark_df = (
        Tables(spark, odd.folder).whole(name) for name in ("documents", "benchmark")
    )
    unsharded_df = with_benchmark_overlap(docs_df, benchmark_df)
    sharded_df = with_benchmark_overlap(docs_df, benchmark_df, shard_bytes=100)
    assert sharded_df.columns == docs_df.columns
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)


def test_empty_benchmark_has_no_overlap(spark, odd):
    docs_df, benchmark_df = (
        Tables(spark, odd.folder).whole(name) for name in ("documents", "benchmark")
    )
    assert (
        with_benchmark_overlap(docs_df, benchmark_df.limit(0))
        .where("size(overlap.hit_words) > 0")
        .isEmpty()
    )


@settings(deadline=None)
@given(
    length=st.integers(1, 10),
    alphabet=st.integers(1, 6),
    size=st.integers(0, 900),
    seed=st.integers(0, 999),
)
def test_wu_manber_finds_all_occurrences(length, alphabet, size, seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(alphabet, size=size)
    patterns = np.unique(rng.integers(alphabet, size=(9, length)), axis=0)
    pattern_ids = {
        tuple(pattern): index for index, pattern in enumerate(patterns.tolist())
    }
    windows = enumerate(brute_force.word_ngrams(symbols.tolist(), length))
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*PatternSet(patterns).search(symbols), strict=True)) == expected
