from clicklens.models import forest
from clicklens.plans.features import BASELINE_FEATURES


def test_baseline_forest_training_rows_are_bounded_by_bin_count(spark, monkeypatch):
    columns = [
        "id / 1e5 AS hist_ctr",
        "id % 3 AS position",
        "int(pmod(hash(id), 100000) < id) AS label",
    ]
    df = spark.range(100_000).selectExpr("id", *columns)
    cell_counts = []
    original_grow_trees = forest.grow_trees

    def grow_trees_spy(cells, *args):
        cell_counts.append(cells.count())
        return original_grow_trees(cells, *args)

    monkeypatch.setattr(forest, "grow_trees", grow_trees_spy)
    model = forest.fit_forest(df, "id", "label", BASELINE_FEATURES, depth=1)

    assert model.row_count == 100_000
    assert 0 < sum(cell_counts) <= len(model.bins.thresholds["hist_ctr"]) * 3 * 2 < 500
