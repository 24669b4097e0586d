import random
import re

import pytest
from pyspark.sql import functions as F

from clicklens.operators import joins
from clicklens.plans import ad_performance, exploration, features
from clicklens.session import session_settings
from clicklens.sources.tables import SOURCE_TABLES, Tables
from clicklens.storage import materialize, create_small_dataframe
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

# Simulate cluster-scale joins on a few thousand rows: disable broadcast joins and lower the AQE skew thresholds.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def tile_small_joins(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TILE", 1)


def make_keyed_df(spark, counts, column):
    rng = random.Random(column)
    rows = [
        (key, rng.choice([0, index]))
        for key, count in counts.items()
        for index in range(count)
    ]
    return create_small_dataframe(spark, rows, f"key bigint, {column} int")


KEY_DISTRIBUTIONS = {
    "hot on both sides": ({1: 60, 2: 3, 3: 1, None: 5}, {1: 50, 2: 2, 4: 1, None: 4}),
    "hot with a single partner": ({1: 300, 2: 1}, {1: 1, 2: 300}),
    "hot without a partner": ({1: 300, 2: 1, None: 200}, {2: 2, 3: 300, None: 200}),
    "fewer rows than tiles": ({1: 2}, {1: 3}),
    "one side empty": ({1: 5, None: 1}, {}),
}


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_tiled_joins_match_plain_joins(spark, shape):
    left, right = (
        make_keyed_df(spark, counts, name)
        for counts, name in zip(KEY_DISTRIBUTIONS[shape], "ab", strict=True)
    )
    assert_same_rows(
        joins.join_many_to_many(left, right, "key"), left.join(right, "key")
    )
    expected_df = left.join(
        right.withColumnRenamed("key", "key_right"),
        F.col("key") == F.col("key_right"),
        "full",
    )
    assert_same_rows(joins.full_outer_join(left, right, "key"), expected_df)


@pytest.mark.parametrize("counts", [(600, 600), (1, 100_000), (100_000, 1)])
@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_hot_key_is_distributed_across_partitions(spark, counts, value):
    left = spark.range(counts[0], numPartitions=1).selectExpr(
        "7L AS key", f"{value} AS a"
    )
    right = spark.range(counts[1], numPartitions=1).selectExpr(
        "7L AS key", f"{value} AS b"
    )
    with session_settings(spark, LARGE_JOIN_CONF):
        partition_sizes = (
            joins.join_many_to_many(left, right, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row_count for _, row_count in partition_sizes) == counts[0] * counts[1]
    assert (
        max(row_count for _, row_count in partition_sizes) < counts[0] * counts[1] / 5
    )


def test_both_sides_are_sorted_before_round_robin_salting(spark):
    shuffled_df = spark.range(50).repartition(3).selectExpr("id % 2 AS key", "id")
    plan = physical_plan(
        joins.join_many_to_many(shuffled_df, shuffled_df.toDF("key", "other"), "key")
    )
    assert len(re.findall(r"monotonically_increasing_id.*\n.*Sort", plan)) == 2


def test_large_join_output_scales_beyond_configured_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "LARGE_TILE", 500)
    df = spark.range(200).selectExpr("7L AS key", "id")
    joined_df = joins.join_many_to_many(df, df.toDF("key", "other"), "key")
    assert (
        joined_df.rdd.getNumPartitions() == 20
        and joined_df.distinct().count() == 200 * 200
    )


def test_merge_adds_suffixes_to_overlapping_columns(spark):
    left = create_small_dataframe(
        spark,
        [(1, 10, "a"), (None, 11, "b"), (2, 12, "c")],
        "ad_id int, position int, title string",
    )
    right = create_small_dataframe(
        spark, [(1, 20), (1, 21), (None, 22)], "ad_id int, position int"
    )
    merged_df = joins.merge_with_suffixes(left, right, "ad_id")
    assert merged_df.columns == ["ad_id", "position_x", "title", "position_y"]
    assert collect_sorted_rows(merged_df) == [(1, 10, "a", 20), (1, 10, "a", 21)]


def test_join_summary_allows_skew_optimization_unlike_plain_join(spark):
    log = spark.range(30_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 1, id), 2) AS user_id", "id"
    )
    summary = (
        spark.range(50_000)
        .selectExpr("nullif(id % 20000, 5) AS user_id")
        .groupBy("user_id")
        .count()
    )
    with session_settings(spark, LARGE_JOIN_CONF):
        optimized = joins.join_summary(log, summary, ["user_id"], "left")
        plain = log.join(summary, "user_id", "left")
        assert_same_rows(optimized, plain)
    assert "skew=true" in physical_plan(optimized)
    assert "skew=true" not in physical_plan(plain)


def activity_rows(spark, folder):
    tables = Tables(spark, folder)
    return features.with_activity(tables, features.training_rows(tables))


@pytest.fixture(scope="module")
def hot_site(spark, typical, tmp_path_factory):
    """Copy the typical tables to several files each, skewing a third of the rows to one ad, search and user."""
    source = Tables(spark, typical.folder)
    target = Tables(spark, str(tmp_path_factory.mktemp("hot")))
    search = source["searches"].where("user_id = 59703").dropna().first()

    def inject_skew(column, value, key):
        return F.when(F.pmod(F.xxhash64(key), 3) == 0, F.lit(value)).otherwise(
            F.col(column)
        )

    hot_values = {
        "ad_id": 7041,
        "search_id": search.search_id,
        "is_click": 1,
        "object_type": 3,
    }
    overrides = {
        "impressions": {
            column: inject_skew(column, value, "impression_id")
            for column, value in hot_values.items()
        },
        "searches": {"user_id": inject_skew("user_id", search.user_id, "search_id")},
    }
    for name in SOURCE_TABLES:
        source[name].withColumns(overrides.get(name, {})).repartition(4).write.parquet(
            target.path(name)
        )
    return target.folder


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [(activity_rows, 4), (exploration.clicked_impressions_wide, 3)],
)
def test_jobs_use_skew_joins_for_all_hot_keys(spark, hot_site, job, hot_joins):
    with session_settings(spark, LARGE_JOIN_CONF):
        result = job(spark, hot_site)
        result.toArrow()
    assert physical_plan(result).count("skew=true") == hot_joins


def test_funnel_uses_skew_joins_before_and_after_materializing_clicks(
    spark, hot_site, monkeypatch
):
    steps = []
    monkeypatch.setattr(
        ad_performance, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    with session_settings(spark, LARGE_JOIN_CONF):
        steps.append(ad_performance.click_to_phone_funnel(spark, hot_site))
        for step in steps:
            step.toArrow()
    assert [physical_plan(step).count("skew=true") for step in steps] == [2, 1]
