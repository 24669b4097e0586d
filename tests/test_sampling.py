import math

import pytest
from pyspark.sql import functions as F

from clicklens.operators import sampling
from clicklens.plans import samples
from clicklens.plans.inputs_sql import LABELLED
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    to_pandas,
)

ROWS_SQL = f"SELECT impression_id, position, hist_ctr, is_click FROM {LABELLED}"


def make_labelled_df(spark, non_clicks, clicks):
    return spark.range(non_clicks + clicks).selectExpr(
        "id * 1000003 AS key", f"int(id < {clicks}) AS label"
    )


def test_split_rounds_up_train_size_per_label(spark):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, 97, 3), "key", "label", 0.8
    )
    counts = collect_sorted_rows(split_df.groupBy("split", "label").count())
    assert counts == [("train", 0, 78), ("train", 1, 3), ("validation", 0, 19)]


def test_floating_point_error_does_not_inflate_sample_size(spark):
    assert math.ceil(0.07 * 100) == 8
    assert (
        sampling.stratified_sample(
            make_labelled_df(spark, 100, 0), "key", "label", share=0.07
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("size", "drawn"),
    [(0, []), (100, [(0, 96), (1, 5)]), (10**6, [(0, 19_001), (1, 999)])],
)
def test_stratified_sample_with_target_size(spark, size, drawn):
    sample_df = sampling.stratified_sample(
        make_labelled_df(spark, 19_001, 999), "key", "label", size=size
    )
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == drawn


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_sample(input_df, seed):
        return collect_sorted_rows(
            sampling.stratified_sample(input_df, "key", "label", share=0.1, seed=seed)
        )

    df = make_labelled_df(spark, 20_000, 1_000)
    assert collect_sample(df, 5) == collect_sample(
        df.repartition(11).sortWithinPartitions(F.desc("key")), 5
    )
    assert len(set(collect_sample(df, 5)) & set(collect_sample(df, 6))) < 300


def test_stratified_sample_plan_has_no_shuffle(spark):
    sample_df = sampling.stratified_sample(
        make_labelled_df(spark, 50, 5), "key", "label", share=0.5
    )
    assert "Exchange" not in physical_plan(sample_df)


def test_sample_and_split_are_independent(spark):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, 20_000, 0), "key", "label", 0.5
    )
    assert (
        900
        < sampling.stratified_sample(split_df, "key", "label", share=0.1)
        .where("split = 'train'")
        .count()
        < 1_100
    )


def test_bernoulli_sample_is_stable_as_rows_are_added(spark):
    def draw_sample(df):
        return sampling.bernoulli_sample(df, "key", "label", {0: 0.1, 1: 1.0})

    initial_df = make_labelled_df(spark, 2_000, 50)
    extended_df = make_labelled_df(spark, 9_000, 50)
    assert collect_sorted_rows(draw_sample(initial_df)) == collect_sorted_rows(
        draw_sample(extended_df).join(initial_df, "key", "left_semi")
    )
    assert draw_sample(extended_df).where("label = 1").count() == 50


@pytest.mark.parametrize(
    "options", [{}, {"share": 0.1, "size": 5}, {"share": 1.5}, {"size": -1}]
)
def test_stratified_sample_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError):
        sampling.stratified_sample(
            make_labelled_df(spark, 1, 1), "key", "label", **options
        )


def test_sampling_jobs_sample_uniformly_within_each_label(spark, site):
    exact_sample = to_pandas(samples.stratified_sample(spark, site.folder))
    approx_sample = to_pandas(samples.approx_stratified_sample(spark, site.folder))
    validation = to_pandas(
        samples.stratified_split(spark, site.folder).where("split = 'validation'")
    )
    for _, stratum in site.frame(f"{ROWS_SQL} ORDER BY impression_id").groupby(
        "is_click"
    ):
        ids = stratum["impression_id"]
        count = len(stratum)
        in_sample = ids.isin(exact_sample["impression_id"])
        in_holdout = ids.isin(validation["impression_id"])
        assert (in_sample.sum(), in_holdout.sum()) == (-(-count // 10), count // 5)
        for mask in (in_sample, in_holdout):
            assert abs(mask.iloc[: count // 2].sum() - mask.sum() / 2) <= 3 * math.sqrt(
                mask.sum()
            )
        assert (
            abs(ids.isin(approx_sample["impression_id"]).sum() - count / 10)
            <= 1.5 * math.sqrt(count) + 1
        )


def test_union_of_sample_and_complement_equals_input(spark, site):
    union_df = samples.stratified_sample(spark, site.folder).union(
        samples.holdout_complement(spark, site.folder)
    )
    assert_same_rows(union_df, site.query(ROWS_SQL))
