import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clicklens.operators import ordering
from clicklens.session import session_settings
from clicklens.storage import create_small_dataframe
from tests.support import sort_rows, collect_sorted_rows

INT64_BOUNDS = [-(2**63), 2**63 - 1]


def test_running_totals_span_partitions_within_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, i % 50]), i, rng.randrange(9)) for i in range(3_000)
    ]
    df = create_small_dataframe(spark, rows, "owner int, place int, amount int")

    with session_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        result = ordering.running_totals(
            df, [F.desc("place")], {"so_far": F.col("amount")}, ["owner"], "overall"
        )

    expected = []
    for owner in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == owner]
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group_rows, totals, strict=True)
        ]
    assert collect_sorted_rows(
        result.withColumn("overall", F.col("overall.so_far"))
    ) == sort_rows(expected)


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(40_000).withColumn("owner", F.lit(1))
    totals_df = ordering.running_totals(df, ["id"], {"rank": F.lit(1)}, ["owner"])
    partition_counts = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("rank") == F.col("id") + 1))
        .collect()
    )
    assert sum(correct_count for _, correct_count in partition_counts) == 40_000
    assert max(correct_count for _, correct_count in partition_counts) < 15_000


@pytest.mark.parametrize("max_broadcast", [0, ordering.MAX_BROADCAST_PARTITIONS])
def test_row_numbers_are_consecutive_in_sort_order(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_PARTITIONS", max_broadcast)
    keys = random.Random(2).sample(range(10**15), 2_000) + INT64_BOUNDS
    df = create_small_dataframe(
        spark, [(key,) for key in keys], "key bigint"
    ).repartition(7)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
        assert collect_sorted_rows(ordering.number_rows(df.orderBy("key"))) == list(
            enumerate(sorted(keys), start=1)
        )


def test_duplicate_rows_get_distinct_row_numbers(spark):
    duplicates_df = spark.range(500, numPartitions=5).select(
        F.lit("same").alias("text")
    )
    assert collect_sorted_rows(ordering.number_rows(duplicates_df)) == [
        (number, "same") for number in range(1, 501)
    ]


def test_values_at_ranks_with_ties_skew_and_int64_bounds(spark):
    rng = random.Random(3)
    groups = {
        None: [5] * 300 + list(range(600)),
        1: [rng.getrandbits(rng.choice([8, 40, 62])) for _ in range(900)],
    }
    groups[1] += INT64_BOUNDS
    df = create_small_dataframe(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name int, value bigint",
    )
    target_ranks = [
        (name, rank) for name in groups for rank in (1, 2, 150, 451, len(groups[name]))
    ]

    actual = ordering.find_values_at_ranks(
        df, F.col("value"), F.col("name"), lambda sizes: target_ranks
    )

    assert actual == {
        (name, rank): sorted(groups[name])[rank - 1] for name, rank in target_ranks
    }


@pytest.mark.parametrize(
    ("cap", "kept"),
    [(0, 0), (10, 10), (4321, 4321), (9000, 9000), (9001, 9000), (-1, 9000)],
)
def test_limit_by_key_keeps_smallest_keys(spark, cap, kept):
    df = spark.range(9_000).selectExpr("id * id * id - 500 AS key").repartition(5)
    assert collect_sorted_rows(ordering.limit_by_key(df, "key", cap)) == [
        (i**3 - 500,) for i in range(kept)
    ]


def test_limit_by_key_rejects_invalid_negative_limit(spark):
    with pytest.raises(ValueError, match="row cap"):
        ordering.limit_by_key(spark.range(1), "id", -2)
