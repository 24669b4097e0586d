"""Forest training cost scales with distinct binned rows, while sampling and splits behave as on the full data."""

import numpy as np
import pytest

from clicklens.models import growing
from clicklens.models.forest import fit_forest
from clicklens.operators.encoding import Features


def test_trees_sample_individual_rows_from_aggregated_cells(spark):
    df = spark.range(200_000).selectExpr(
        "id AS key", "id % 2 AS code", "int(id % 10 = 1) AS label"
    )
    trees = fit_forest(df, "key", "label", Features((), ("code",)), depth=1).trees
    without_clicks, with_clicks = np.transpose([tree.prediction[1:] for tree in trees])
    assert len(trees) == 50 and not without_clicks.any()
    assert with_clicks.mean() == pytest.approx(0.2, abs=0.001)
    assert with_clicks.std() == pytest.approx(
        np.sqrt(0.2 * 0.8 * (1 - 0.632) / 63_200), rel=0.35
    )
    assert [tree.gain[0] for tree in trees] == pytest.approx(
        [0.632 * 200_000 * 0.1**2] * 50, rel=0.05
    )


def test_deeper_forest_extends_shallow_forest_regardless_of_node_grouping(
    spark, monkeypatch
):
    label = "int(pmod(hash(id), 100) < id % 40)"
    df = spark.range(6_000).selectExpr(
        "id AS key", "id % 40 AS code", "id % 7 AS slot", f"{label} AS label"
    )
    features = Features((), ("code", "slot"))
    monkeypatch.setattr(growing, "MAX_CELLS_PER_BLOCK", 200)
    shallow = fit_forest(df, "key", "label", features, depth=2)
    monkeypatch.setattr(growing, "COUNTS_PER_GROUP", 1)
    deep = fit_forest(df, "key", "label", features, depth=3)
    assert (shallow.depth(), deep.depth()) == (2, 3)
    for shallow_tree, deep_tree in zip(shallow.trees, deep.trees, strict=True):
        assert (
            deep_tree.prediction[: len(shallow_tree.prediction)].tolist()
            == shallow_tree.prediction.tolist()
        )
