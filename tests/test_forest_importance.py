import pytest

from clicklens.models.forest import fit_forest
from clicklens.operators.encoding import Features


def test_importance_measures_error_reduction_without_triggering_spark_jobs(spark):
    df = spark.range(40_000).selectExpr(
        "id", "id % 2 AS telling", "7 AS idle", "int(id % 2) AS label"
    )
    forest = fit_forest(df, "id", "label", Features((), ("idle", "telling")), depth=1)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "importance")
    try:
        importance = forest.importance()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert not sc.statusTracker().getJobIdsForGroup("importance")
    assert importance.collect() == [
        ("telling", 40_000, 1.0, 1),
        ("idle", 40_000, 0.0, 2),
    ]
    gains = [tree.gain.sum() for tree in forest.trees if tree.depth]
    assert gains == pytest.approx([0.632 * 40_000 / 4] * len(gains), rel=0.02)
