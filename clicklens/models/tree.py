"""Classification trees for imbalanced click data, grown level by level from Spark aggregations.

Features are binned first. Each level then takes one aggregation, shared by all trees, that counts labels per node,
fold, feature and bin. A node common to several trees is counted once. Only the smaller of two siblings is aggregated;
the other is derived from their parent by histogram subtraction.

MLlib's classifier is unsuitable here. It merges sibling leaves that predict the same class, which collapses the tree
to its root when clicks are rare, and it rejects missing values.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import sum_columns
from clicklens.functions.numbers import array_literal
from clicklens.models.binning import fit_bins
from clicklens.models.cuts import entropy
from clicklens.models.saving import load_parameters, save_parameters
from clicklens.models.splits import (
    ROOT,
    Split,
    get_node_depth,
    leaf_rule,
    iter_leaves,
    build_leaf_value_expr,
)
from clicklens.operators.encoding import Features
from clicklens.storage import cached, create_small_dataframe

# Bounds the histograms collected per level: 64 nodes per tree, times the folds, the features and their bins.
MAX_DEPTH = 8
MIN_LEAF_ROWS = 20
# Above this many bin combinations, duplicate rows are too rare for pre-aggregation to be worth its shuffle.
MAX_MERGED_CELLS = 1 << 20

# Computes the total impurity of nodes from their weighted clicks and their non-clicks.
Impurity = Callable[[np.ndarray, np.ndarray], np.ndarray]


def gini(clicks: np.ndarray, non_clicks: np.ndarray) -> np.ndarray:
    """Return the Gini impurity weighted by node size."""
    return 2 * clicks * non_clicks / np.where(clicks > 0, clicks + non_clicks, 1)


class LabelCounts(NamedTuple):
    """Unweighted click and non-click counts at a node."""

    clicks: int = 0
    non_clicks: int = 0

    @property
    def row_count(self) -> int:
        return self.clicks + self.non_clicks

    @property
    def click_share(self) -> float:
        return self.clicks / max(self.row_count, 1)


@dataclass(frozen=True)
class ClickTree:
    """A decision tree's splits and the training label counts at each node."""

    splits: dict[int, Split] = field(default_factory=dict)
    tallies: dict[int, LabelCounts] = field(
        default_factory=lambda: {ROOT: LabelCounts()}
    )

    def leaf_id(self) -> Column:
        """Return each row's leaf id. Missing values follow the default direction learned in training."""
        return build_leaf_value_expr(self.splits, lambda leaf: leaf).cast("bigint")

    def click_share(self) -> Column:
        """Return the training click rate of each row's leaf, not weighted by the click cost."""
        return build_leaf_value_expr(
            self.splits, lambda leaf: self.tallies[leaf].click_share
        ).cast("double")

    def leaf_summary(self, spark: SparkSession, with_nulls: bool = False) -> DataFrame:
        """Return one row per non-empty leaf: its id, depth, rule, and training row count, clicks and click rate."""
        leaves = []
        for leaf in iter_leaves(self.splits):
            rule = leaf_rule(self.splits, leaf, with_nulls)
            counts = self.tallies[leaf]
            if counts.row_count:
                leaves.append(
                    (
                        leaf,
                        get_node_depth(leaf),
                        rule,
                        counts.row_count,
                        counts.clicks,
                        counts.click_share,
                    )
                )
        schema = "leaf_id bigint, depth int, leaf_rule string, row_count bigint, clicks bigint, click_rate double"
        return create_small_dataframe(spark, leaves, schema)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_parameters(
            spark, model_dir, {"splits": self.splits, "tallies": self.tallies}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClickTree":
        parameters = load_parameters(spark, model_dir)
        return cls(
            {int(node): Split(*split) for node, split in parameters["splits"].items()},
            {
                int(node): LabelCounts(*counts)
                for node, counts in parameters["tallies"].items()
            },
        )


def fit_tree(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    *,
    depth: int = 5,
    impurity: Impurity = entropy,
    click_cost: float = 1,
) -> ClickTree:
    """Fit a single tree on nullable numeric features. ``df`` is scanned several times.

    The result depends only on the data, not on its storage layout or partitioning.
    """
    (grown,) = grow_trees(
        df, label_col, features, [TreeSpec(click_cost)], depth, impurity
    )
    return grown.tree


class TreeSpec(NamedTuple):
    """A tree's click cost and optional held-out fold. By default the tree is trained on all folds."""

    click_cost: float
    held_out_fold: int | None = None


class _PathStep(NamedTuple):
    """An edge from a node to a child. Rows go left if the feature's bin is in ``[first_bin, last_bin]``."""

    feature_no: int
    first_bin: int
    last_bin: int
    is_left: bool


# The path from the root, which identifies a node's rows independently of the tree it belongs to.
_NodePath = tuple[_PathStep, ...]


@dataclass(frozen=True)
class GrownTree:
    """The tree grown from a ``TreeSpec``, with the label counts of its held-out fold at each node."""

    sapling: TreeSpec
    tree: ClickTree = field(default_factory=ClickTree)
    held_out: dict[int, LabelCounts] = field(default_factory=dict)
    routes: dict[int, _NodePath] = field(default_factory=lambda: {ROOT: ()})

    def level(self, depth: int) -> list[int]:
        return [node for node in self.routes if get_node_depth(node) == depth]

    def split(
        self,
        node: int,
        by_fold: np.ndarray,
        thresholds: Mapping[str, list[float]],
        impurity: Impurity,
    ) -> None:
        """Apply a node's best split if it reduces impurity, trying every threshold with nulls on either side."""

        def compute_impurity(label_counts: np.ndarray) -> np.ndarray:
            return impurity(
                label_counts[..., 0] * float(self.sapling.click_cost),
                label_counts[..., 1].astype(float),
            )

        is_held_out = np.arange(len(by_fold)) == self.sapling.held_out_fold
        train_hist = by_fold[~is_held_out].sum(axis=0)
        holdout_hist = by_fold[is_held_out].sum(axis=0)
        parent = train_hist[0].sum(axis=0)
        self._tally(node, train_hist[0], holdout_hist[0])
        cumulative_counts = train_hist[:, 1:].cumsum(axis=1)
        left = np.stack([cumulative_counts, cumulative_counts + train_hist[:, :1]])
        right = parent - left
        # The root is exempt from the minimum leaf size, so that no single split outperforms the tree.
        is_allowed = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= (
            1 if node == ROOT else MIN_LEAF_ROWS
        )
        gains = np.where(
            is_allowed,
            compute_impurity(parent) - compute_impurity(left) - compute_impurity(right),
            0.0,
        )
        if gains.max() <= 1e-12 * parent.sum():
            return

        best = nulls_left, feature_idx, threshold_idx = tuple(
            map(int, np.unravel_index(gains.argmax(), gains.shape))
        )
        if not train_hist[feature_idx, 0].any():
            nulls_left = left[best].sum() > right[best].sum()
        feature = list(thresholds)[feature_idx]
        first_bin = int(not nulls_left)
        bins = np.arange(train_hist.shape[1])
        self.tree.splits[node] = Split(
            feature, thresholds[feature][threshold_idx], bool(nulls_left)
        )
        for child, is_left in ((2 * node, True), (2 * node + 1, False)):
            bin_mask = ((bins >= first_bin) & (bins <= threshold_idx + 1)) == is_left
            self._tally(
                child,
                train_hist[feature_idx, bin_mask],
                holdout_hist[feature_idx, bin_mask],
            )
            self.routes[child] = (
                *self.routes[node],
                _PathStep(feature_idx, first_bin, threshold_idx + 1, is_left),
            )

    def _tally(self, node: int, train: np.ndarray, holdout: np.ndarray) -> None:
        self.tree.tallies[node], self.held_out[node] = (
            LabelCounts(*hist.sum(axis=0).tolist()) for hist in (train, holdout)
        )


def grow_trees(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    specs: Sequence[TreeSpec],
    depth: int,
    impurity: Impurity,
    fold: Column | int = 0,
    folds: int = 1,
) -> list[GrownTree]:
    """Grow one tree per spec, with one shared pass per level. ``fold`` gives each row's zero-based fold index."""
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"Depth must lie between 1 and {MAX_DEPTH}, got {depth}")
    bins = fit_bins(df, label_col, Features(tuple(features)))
    trees = [GrownTree(spec) for spec in specs]
    bin_counts = [1 + len(edges) for edges in bins.thresholds.values()]
    shape = (folds, len(features), max(bin_counts))
    labels = [
        (F.col(label_col) == value).cast("int").alias(name)
        for name, value in (("clicks", 1), ("non_clicks", 0))
    ]
    binned_df = bins.add_to(df).select(
        F.lit(fold).alias("fold"), *bins.columns, *labels
    )
    if math.prod(bin_counts) <= MAX_MERGED_CELLS:
        binned_df = binned_df.groupBy("fold", *bins.columns).agg(
            *sum_columns("clicks", "non_clicks")
        )

    with cached(binned_df) as cached_df:
        cells_df = cached_df.select(
            "fold", F.array(*bins.columns).alias("bins"), "clicks", "non_clicks"
        )
        histograms = _count_labels(cells_df, trees, {(): (0, ROOT)}, 0, shape)
        for level in range(depth):
            if level:
                histograms = _count_children(cells_df, trees, histograms, level, shape)
            for grown in trees:
                for node in grown.level(level):
                    grown.split(
                        node, histograms[grown.routes[node]], bins.thresholds, impurity
                    )
    return trees


def _count_children(
    df: DataFrame,
    trees: Sequence[GrownTree],
    parent_hists: Mapping[_NodePath, np.ndarray],
    level: int,
    shape: tuple,
) -> dict[_NodePath, np.ndarray]:
    """Return a level's histograms by aggregating the smaller child of each distinct split and deriving its sibling."""
    smaller_children, sibling_paths = {}, {}
    for tree_idx, grown in enumerate(trees):
        for node in sorted(
            grown.level(level), key=lambda node: grown.tree.tallies[node].row_count
        ):
            if (path := grown.routes[node]) not in sibling_paths:
                smaller_children[path], sibling_paths[grown.routes[node ^ 1]] = (
                    tree_idx,
                    node,
                ), path
    histograms = (
        _count_labels(df, trees, smaller_children, level, shape)
        if smaller_children
        else {}
    )
    return histograms | {
        path: parent_hists[path[:-1]] - histograms[sibling]
        for path, sibling in sibling_paths.items()
    }


def _count_labels(
    df: DataFrame,
    trees: Sequence[GrownTree],
    nodes: Mapping[_NodePath, tuple[int, int]],
    level: int,
    shape: tuple,
) -> dict[_NodePath, np.ndarray]:
    """Count rows by fold, feature, bin and label for nodes of one level, each given as a tree index and a node id.

    The splits are looked up in constant arrays, so that the generated code does not grow with the trees.
    """
    steps = np.full((len(trees), 2 << level, 3), -1)
    slots = np.full((len(trees), 2 << level), -1)
    for slot, (path, (tree_idx, node)) in enumerate(nodes.items()):
        slots[tree_idx, node] = slot
        for height, step in enumerate(reversed(path), start=1):
            steps[tree_idx, node >> height] = step[:3]
    flat_idx = F.expr(f"tree_no * {2 << level} + node")
    feature_idx, *left_bins = (
        F.get(array_literal(values, "int"), flat_idx)
        for values in steps.reshape(-1, 3).T
    )
    # For a row that is off the paths to the requested nodes, the feature lookup misses and its node becomes null.
    next_node = F.expr("2 * node + 1") - F.get("bins", feature_idx).between(
        *left_bins
    ).cast("int")

    tree_indices = array_literal(
        sorted({tree_idx for tree_idx, _ in nodes.values()}), "int"
    )
    routed_df = df.select(
        "*", F.explode(tree_indices).alias("tree_no"), F.lit(ROOT).alias("node")
    )
    for _ in range(level):
        routed_df = routed_df.withColumn("node", next_node)
    counts = (
        routed_df.withColumn(
            "slot", F.get(array_literal(slots.ravel(), "int"), flat_idx)
        )
        .selectExpr("*", "posexplode(if(slot >= 0, bins, NULL)) AS (feature_no, bin)")
        .groupBy(
            F.expr(
                f"((slot * {shape[0]} + fold) * {shape[1]} + feature_no) * {shape[2]} + bin AS place"
            )
        )
        .agg(*sum_columns("clicks", "non_clicks"))
        .toArrow()
    )
    histograms = np.zeros((len(nodes) * math.prod(shape), 2), np.int64)
    histograms[counts["place"].to_numpy()] = np.column_stack(
        [counts["clicks"], counts["non_clicks"]]
    )
    return dict(zip(nodes, histograms.reshape(-1, *shape, 2), strict=True))
