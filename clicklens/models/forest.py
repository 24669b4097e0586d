"""Random forest regression on a 0/1 label, so the mean prediction across trees is a click probability.

Trees use only binned features, so rows with identical bins are aggregated and each pass scales with the distinct rows.
MLlib cannot sample individual rows from aggregated data, and stores two values per row and tree throughout training.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_rate, sum_columns
from clicklens.models.binning import Bins, fit_bins
from clicklens.models.growing import Tree, grow_trees
from clicklens.models.saving import load_parameters, save_parameters
from clicklens.models.splits import ROOT, LevelSplit, Split, leaf_rule, iter_leaves
from clicklens.operators.encoding import Features
from clicklens.operators.sampling import DEFAULT_SEED, sampling_hash
from clicklens.storage import Scratch, ship_package, create_small_dataframe, store

DEFAULT_DEPTH = 6
# Maximum tree depth, which allows about a billion leaves per tree.
MAX_DEPTH = 30

_LEAF_SCHEMA = "tree_id int, leaf_id bigint, leaf_rule string, prediction double"
_TREE_SCHEMA = (
    "tree_no int, depth int, first_open bigint, prediction array<double>, gain array<double>,"
    " feature array<bigint>, left array<bigint>, right_bins binary"
)


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest with its bins and categorical levels. ``trees`` is empty if the training set was empty."""

    spark: SparkSession
    bins: Bins
    row_count: int
    trees: list[Tree]

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add a column with the mean prediction across trees, or 0 if the forest is empty."""
        if not (trees := [(tree.router(), tree.prediction) for tree in self.trees]):
            return df.withColumn(name, F.lit(0.0))

        def predict_mean(columns: np.ndarray) -> np.ndarray:
            return sum(
                prediction.take(route(columns)) for route, prediction in trees
            ) / len(trees)

        return self.bins.add_to(df).select(
            *df.columns, self._from_bins(predict_mean, "double").alias(name)
        )

    def depth(self) -> int:
        """Return the depth of the deepest tree."""
        return max((tree.depth for tree in self.trees), default=0)

    def importance(self) -> DataFrame:
        """Rank features by their share of the total squared error reduction across all trees."""
        gain_by_feature = {
            name: float(
                sum(tree.gain[tree.feature == feature_idx].sum() for tree in self.trees)
            )
            for feature_idx, name in enumerate(self.bins.features)
        }
        total_gain = sum(gain_by_feature.values()) or 1.0
        ranked = sorted(
            gain_by_feature, key=lambda feature: (-gain_by_feature[feature], feature)
        )
        return create_small_dataframe(
            self.spark,
            [
                (name, self.row_count, gain_by_feature[name] / total_gain, rank)
                for rank, name in enumerate(ranked, start=1)
            ],
            "feature string, row_count bigint, importance double, importance_rank int",
        )

    def leaf_summary(self, df: DataFrame, label: str) -> DataFrame:
        """Return the rule, prediction, row count, clicks and click rate for each leaf reached by rows in ``df``.

        The rules assume that no feature values are missing.
        """
        if not (routers := [tree.router() for tree in self.trees]):
            return create_small_dataframe(
                self.spark,
                [],
                f"{_LEAF_SCHEMA}, row_count bigint, clicks bigint, click_rate double",
            )

        def predict_leaves(columns: np.ndarray) -> list[np.ndarray]:
            return list(np.column_stack([route(columns) for route in routers]))

        leaves = [
            leaf
            for tree_id, tree in enumerate(self.trees, 1)
            for leaf in self._describe_leaves(tree_id, tree)
        ]
        agg_exprs = [F.count("*").alias("row_count"), F.sum(label).alias("clicks")]
        cells = self.bins.add_to(df).groupBy(*self.bins.columns).agg(*agg_exprs)
        leaf_counts_df = (
            cells.withColumn("nodes", self._from_bins(predict_leaves, "array<bigint>"))
            .select(
                F.posexplode("nodes").alias("tree_no", "node"), "row_count", "clicks"
            )
            .groupBy((F.col("tree_no") + 1).alias("tree_id"), "node")
            .agg(*sum_columns("row_count", "clicks"))
        )
        return (
            create_small_dataframe(self.spark, leaves, f"{_LEAF_SCHEMA}, node bigint")
            .join(leaf_counts_df, ["tree_id", "node"])
            .drop("node")
            .withColumn("click_rate", click_rate("row_count"))
        )

    def save(self, model_dir: str) -> None:
        if self.trees:
            rows = [
                (tree_no, *tree[:-1], tree.right_bins.tobytes())
                for tree_no, tree in enumerate(self.trees)
            ]
            store(
                create_small_dataframe(self.spark, rows, _TREE_SCHEMA),
                f"{model_dir}/trees",
            )
        save_parameters(
            self.spark,
            model_dir,
            {"bins": asdict(self.bins), "row_count": self.row_count},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Forest":
        params = load_parameters(spark, model_dir)
        trees = []
        rows = (
            spark.read.parquet(f"{model_dir}/trees").collect()
            if params["row_count"]
            else []
        )
        for _, depth, first_open, *arrays, bitmasks in sorted(rows):
            right_bins = np.frombuffer(bitmasks, np.uint8).reshape(len(arrays[0]), -1)
            trees.append(Tree(depth, first_open, *map(np.array, arrays), right_bins))
        return cls(spark, Bins(**params["bins"]), params["row_count"], trees)

    def _from_bins(
        self, func: Callable[[np.ndarray], np.ndarray | list], return_type: str
    ) -> Column:
        """Apply ``func`` to bin indices (one array per feature) in a pandas UDF, deduplicating each batch first."""
        ship_package(self.spark)

        def apply_to_batch(binned_pdf: pd.DataFrame) -> pd.Series:
            group_ids = (
                binned_pdf.groupby(list(binned_pdf.columns), sort=False)
                .ngroup()
                .to_numpy()
            )
            distinct_bins = np.empty(
                (binned_pdf.shape[1], group_ids.max(initial=-1) + 1), int
            )
            distinct_bins[:, group_ids] = binned_pdf.to_numpy().T
            return pd.Series(func(distinct_bins)).take(group_ids).reset_index(drop=True)

        return F.pandas_udf(apply_to_batch, return_type)(F.struct(*self.bins.columns))

    def _describe_leaves(self, tree_id: int, tree: Tree) -> list[tuple]:
        index_by_id, splits, stack = {ROOT: 0}, {}, [ROOT]
        while stack:
            node_id = stack.pop()
            if (left := int(tree.left[index_by_id[node_id]])) != index_by_id[node_id]:
                splits[node_id] = self._as_split(tree, index_by_id[node_id])
                index_by_id |= {2 * node_id: left, 2 * node_id + 1: left + 1}
                stack += [2 * node_id, 2 * node_id + 1]
        return [
            (
                tree_id,
                leaf,
                leaf_rule(splits, leaf),
                float(tree.prediction[index_by_id[leaf]]),
                index_by_id[leaf],
            )
            for leaf in iter_leaves(splits)
        ]

    def _as_split(self, tree: Tree, node: int) -> Split | LevelSplit:
        """Convert a split on bin indices to a split on the original feature values."""
        feature = self.bins.features[tree.feature[node]]
        goes_right = np.unpackbits(tree.right_bins[node]).tolist()
        if feature in self.bins.thresholds:
            last_left_bin = goes_right.index(1) - 1
            return Split(
                feature,
                [-math.inf, *self.bins.thresholds[feature]][last_left_bin],
                nulls_left=True,
            )
        # Bin 0 is the catch-all for other levels, so list the levels on the opposite side of the split.
        levels = enumerate(self.bins.levels[feature], start=1)
        split_levels = [
            level for bin_idx, level in levels if goes_right[bin_idx] != goes_right[0]
        ]
        return LevelSplit(feature, split_levels, listed_left=bool(goes_right[0]))


def fit_forest(
    df: DataFrame,
    key: str,
    label: str,
    features: Features,
    *,
    depth: int | None = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a random forest on rows with a unique ``key`` and a 0/1 label. ``df`` is scanned more than once.

    If ``depth`` is None, keep splitting while the gain is positive and leaves have enough rows, up to ``MAX_DEPTH``.
    """
    if depth is not None and not 0 <= depth <= MAX_DEPTH:
        raise ValueError(
            f"A forest's depth must lie between 0 and {MAX_DEPTH}, got {depth}"
        )
    bins = fit_bins(df, label, features)
    grouped = bins.add_to(df).groupBy(
        F.col(label).cast("int").alias("label"), *bins.columns
    )
    with Scratch() as scratch:
        cells = scratch.store(
            grouped.agg(
                F.count("*").alias("copies"),
                F.min(sampling_hash(key, seed, "forest")).alias("lot"),
            )
        )
        return Forest(
            df.sparkSession,
            bins,
            *grow_trees(cells, bins, MAX_DEPTH if depth is None else depth, seed),
        )
