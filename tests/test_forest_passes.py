"""A forest samples rows once and routes them to leaves without traversing splits one at a time."""

import numpy as np
import pandas as pd
import pytest

from clicklens.models import growing
from clicklens.models.forest import fit_forest
from clicklens.operators.encoding import Features


def test_passes_read_packed_slices_and_slice_size_does_not_affect_trees(
    spark, monkeypatch
):
    columns = [
        "if(id < 9000, id % 300, 0) AS code",
        "id % 7 AS slot",
        "int(pmod(hash(id), 600) < id % 300) AS label",
    ]
    df = spark.range(20_000).selectExpr("id", *columns)
    features = Features((), ("code", "slot"))
    slice_counts = []
    original_best_splits = growing._LevelPass.best_splits

    def best_splits_spy(level_pass, blocks):
        slice_counts.append(blocks.count())
        return original_best_splits(level_pass, blocks)

    monkeypatch.setattr(growing._LevelPass, "best_splits", best_splits_spy)
    single_slice_forest = fit_forest(df, "id", "label", features, depth=2)
    assert slice_counts == [1, 1]

    monkeypatch.setattr(growing, "CELLS_PER_SLICE", 500)
    multi_slice_forest = fit_forest(df, "id", "label", features, depth=2)
    assert slice_counts[-1] > 4
    np.testing.assert_equal(multi_slice_forest.trees, single_slice_forest.trees)


@pytest.mark.parametrize(
    ("depth", "split_share"), [(0, 1), (1, 1), (6, 1), (7, 1), (9, 0.6)]
)
def test_router_matches_naive_tree_traversal(depth, split_share):
    rng, tree = np.random.default_rng(depth), growing.Tree(
        0, 0, *growing._create_leaves(0, [0.0], 2)
    )
    for _ in range(depth):
        nodes = pd.DataFrame({"node": range(tree.first_open, len(tree.left))}).sample(
            frac=split_share, random_state=0
        )
        nodes[["gain", "prediction", "left_prediction", "right_prediction"]] = 1.0
        bitmasks = [rng.bytes(2) for _ in nodes.index]
        tree = tree.grown(
            nodes.assign(feature=rng.integers(3, size=len(nodes)), right_bins=bitmasks)
        )

    def find_leaf(row, node=0):
        while tree.left[node] != node:
            node = (
                tree.left[node]
                + np.unpackbits(tree.right_bins[node])[row[tree.feature[node]]]
            )
        return node

    columns = np.indices((16, 16, 16)).reshape(3, -1)
    assert tree.router()(columns).tolist() == [find_leaf(row) for row in columns.T]
