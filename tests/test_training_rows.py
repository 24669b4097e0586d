from clicklens.operators import joins
from clicklens.plans import features
from clicklens.session import session_settings
from clicklens.sources.tables import Tables
from tests.support import Dataset, physical_plan, collect_sorted_rows


def test_training_rows_are_joined_without_sorting_impressions(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset.of(
        tmp_path,
        impressions=[
            (key, key % 50, key % 5, 1, 3, 0.5, key % 2) for key in range(1_000)
        ],
        searches=[(key, key % 10, None, None, key) for key in range(50)],
        ads=[(key, key, None, "12", 1) for key in range(5)],
        users=[(key,) for key in range(9)],
    )
    monkeypatch.setattr(
        features, "materialize", lambda df: (collect_sorted_rows(df), physical_plan(df))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, plan = features.extended_rows(Tables(spark, dataset.folder))

    assert rows == [
        (key, key % 2, 0.5, 12.0, 1, key % 5, key % 50)
        for key in range(1_000)
        if key % 10 < 9
    ]
    assert "Sort" not in plan.split("== Initial Plan ==")[0]


def test_prefer_hash_joins_scales_partitions_with_table_size_and_restores_conf(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_TASK", 10)
    original_conf = spark.conf.getAll
    with joins.prefer_hash_joins(spark.range(1_000)):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "100"
        )
    assert spark.conf.getAll == original_conf
