"""Level-wise training of all regression trees in a forest, with one Spark pass per level.

The input, ``cells``, holds rows aggregated by label and bins. Each tree samples rows independently, so its sample count
per cell is binomial. These weights are sampled once and cached with the cells in serialized slices. In each pass, every
partition (block) builds histograms of its sampled rows by open node, feature and bin. The histograms are shuffled by
tree and node, and only the selected splits are collected to the driver.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.models.binning import Bins
from clicklens.storage import ship_package

NUM_TREES = 50
# Fraction of rows each tree samples without replacement. Matches the fraction of distinct rows in a bootstrap sample.
SUBSAMPLING_RATE = 0.632
MIN_LEAF_ROWS = 5

# Between these two sizes, partition count and partition size both scale with the square root of the cell count.
MIN_CELLS_PER_BLOCK = 16_384
MAX_CELLS_PER_BLOCK = 400_000
# Partitions are processed in slices whose arrays fit in the CPU cache.
CELLS_PER_SLICE = 16_000
# A tree's nodes are split in groups with about this many histogram entries per group.
COUNTS_PER_GROUP = 1 << 16

_SLICE_SCHEMA = "labels binary, columns binary, weights binary"
_COUNT_SCHEMA = "tree_no bigint, group_no bigint, gaps binary, counts binary"
_SPLIT_SCHEMA = (
    "tree_no bigint, node bigint, feature bigint, right_bins binary, gain double,"
    " prediction double, left_prediction double, right_prediction double"
)


class Tree(NamedTuple):
    """A regression tree stored as per-node arrays in level order. The deepest level starts at ``first_open``.

    An internal node's children are ``left`` and ``left + 1``; a leaf's ``left`` points to itself. ``right_bins`` is a
    bitmask of the ``feature`` bins routed to the right child, and ``gain`` is the split's reduction in squared error.
    """

    depth: int
    first_open: int
    prediction: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    right_bins: np.ndarray

    def router(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps bin indices (one array per feature) to each row's leaf node."""
        goes_right = np.unpackbits(self.right_bins, axis=1)
        is_leaf = self.left == np.arange(len(self.left))
        leaves = np.flatnonzero(is_leaf)
        if len(leaves) > 64:
            return partial(self._walk, goes_right)

        # Each bin gets a bitmask of the leaves it can reach. ANDing a row's masks leaves only the bit for its leaf.
        subtree_masks = np.zeros(len(is_leaf), np.uint64)
        feature_masks = {}
        subtree_masks[leaves] = np.uint64(1) << np.arange(len(leaves), dtype=np.uint64)
        for node in np.flatnonzero(~is_leaf)[::-1]:
            feature, (left, right) = (
                self.feature[node],
                subtree_masks[self.left[node] :][:2],
            )
            subtree_masks[node] = left | right
            feature_masks[feature] = feature_masks.get(
                feature, ~np.uint64(0)
            ) & ~np.where(goes_right[node], left, right)

        def find_leaves(columns: np.ndarray) -> np.ndarray:
            row_masks = np.full(columns.shape[1], subtree_masks[0])
            for feature, bin_masks in feature_masks.items():
                row_masks &= bin_masks.take(columns[feature])
            return leaves.take(_get_bit_indices(row_masks))

        return find_leaves

    def _walk(self, goes_right: np.ndarray, columns: np.ndarray) -> np.ndarray:
        flat_bins = columns.ravel()
        row_indices = np.arange(columns.shape[1])
        node = np.zeros_like(row_indices)
        for _ in range(self.depth):
            bin_idx = flat_bins.take(
                self.feature.take(node) * len(row_indices) + row_indices
            )
            node = self.left.take(node) + goes_right.take(
                node * goes_right.shape[1] + bin_idx
            )
        return node

    def grown(self, candidates: pd.DataFrame) -> "Tree":
        """Return a copy of the tree, extended by one level if any open node has a split with positive gain."""
        splits = candidates[candidates["gain"] > 0].sort_values("node")
        node_count = len(self.left)
        child_predictions = (
            splits[["left_prediction", "right_prediction"]].to_numpy().ravel()
        )
        leaves = _create_leaves(node_count, child_predictions, self.right_bins.shape[1])
        tree = Tree(
            self.depth + (len(splits) > 0),
            node_count,
            *map(np.concatenate, zip(self[2:], leaves, strict=True)),
        )
        tree.prediction[candidates["node"]] = candidates["prediction"]
        parents = splits["node"].to_numpy()
        tree.gain[parents], tree.feature[parents] = splits["gain"], splits["feature"]
        tree.left[parents] = node_count + 2 * np.arange(len(parents))
        bitmasks = np.frombuffer(b"".join(splits["right_bins"]), np.uint8)
        tree.right_bins[parents] = bitmasks.reshape(-1, self.right_bins.shape[1])
        return tree


def grow_trees(
    cells: DataFrame, bins: Bins, depth: int, seed: int
) -> tuple[int, list[Tree]]:
    """Return the training row count and the fitted trees. Empty input produces no trees.

    ``cells`` must be materialized and contain ``copies``, ``label``, ``lot`` and the bin columns.
    """
    cell_count, row_count, clicks = cells.agg(
        F.count("*"), F.sum("copies"), F.expr("sum(copies * label)")
    ).first()
    if not cell_count:
        return 0, []
    ship_package(cells.sparkSession)
    is_factor = np.array([name in bins.levels for name in bins.features])
    max_bins = 1 + max(map(len, [*bins.thresholds.values(), *bins.levels.values()]))
    min_rows = min(MIN_LEAF_ROWS, 0.49 * row_count) if depth else math.inf
    # A tree with an empty sample falls back to the overall click rate.
    trees = dict.fromkeys(
        range(NUM_TREES),
        Tree(0, 0, *_create_leaves(0, [clicks / row_count], math.ceil(max_bins / 8))),
    )

    # A lost partition is resampled on recomputation, so partitioning and row order must depend only on the data.
    num_partitions = math.ceil(
        max(
            math.sqrt(cell_count / MIN_CELLS_PER_BLOCK),
            cell_count / MAX_CELLS_PER_BLOCK,
        )
    )
    partitioned_df = cells.select("copies", "label", "lot", *bins.columns).repartition(
        num_partitions, *bins.columns
    )
    sampled_df = partitioned_df.mapInArrow(
        partial(_sample_block, CELLS_PER_SLICE), _SLICE_SCHEMA
    ).persist()
    try:
        for _ in range(max(depth, 1)):
            active = {
                tree_no: tree
                for tree_no, tree in trees.items()
                if tree.first_open < len(tree.left)
            }
            if not active:
                break
            splits = _LevelPass(
                active, is_factor, max_bins, min_rows, seed, COUNTS_PER_GROUP
            ).best_splits(sampled_df)
            trees |= {
                tree_no: tree.grown(splits[splits["tree_no"] == tree_no])
                for tree_no, tree in active.items()
            }
    finally:
        sampled_df.unpersist()
    return row_count, list(trees.values())


def _sample_block(
    slice_cells: int, block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per partition slice with its labels, per-feature bins and per-tree sample weights."""
    if not (batches := list(block)):
        return
    cells = pa.Table.from_batches(batches).combine_chunks()
    cells = cells.sort_by([(name, "ascending") for name in cells.column_names])
    rngs = [
        _create_rng(cells["lot"][0].as_py(), tree_no) for tree_no in range(NUM_TREES)
    ]
    for batch in cells.to_batches(slice_cells):
        row_counts, labels, _, *columns = (
            column.to_numpy() for column in batch.columns
        )
        weights = [rng.binomial(row_counts, SUBSAMPLING_RATE) for rng in rngs]
        arrays = {"labels": labels, "columns": columns, "weights": weights}
        yield pa.RecordBatch.from_pydict(
            {name: [_pack_counts(np.array(values))] for name, values in arrays.items()}
        )


@dataclass(frozen=True)
class _LevelPass:
    """The Spark pass for one tree level.

    Each tree's histogram is indexed by open node, candidate feature, bin (``width`` per feature) and label.
    """

    trees: dict[int, Tree]
    is_factor: np.ndarray
    width: int
    min_rows: float
    seed: int
    group_counts: int

    def best_splits(self, sampled_df: DataFrame) -> pd.DataFrame:
        """Return the best split for each non-empty open node. A gain of 0 means the node remains a leaf."""
        grouped = sampled_df.mapInArrow(
            lambda block: self._count(block), _COUNT_SCHEMA
        ).groupBy("tree_no", "group_no")
        return (
            grouped.applyInArrow(lambda counted: self._choose(counted), _SPLIT_SCHEMA)
            .toArrow()
            .to_pandas()
        )

    @property
    def _tries(self) -> int:
        return math.ceil(len(self.is_factor) / 3)

    @property
    def _group_nodes(self) -> int:
        return math.ceil(self.group_counts / (self._tries * self.width * 2))

    def _tried(self, tree_no: int) -> np.ndarray:
        """Sample one third of the features as split candidates for each open node."""
        tree = self.trees[tree_no]
        sort_keys = _create_rng(self.seed, tree_no, tree.depth).random(
            (len(tree.left) - tree.first_open, len(self.is_factor))
        )
        return sort_keys.argsort()[:, : self._tries]

    def _count(self, block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sparse histograms per tree and node group, with delta-encoded indices."""
        rows = (row for batch in block for row in batch.to_pylist())
        if not (
            slices := [
                [np.load(io.BytesIO(packed)) for packed in row.values()] for row in rows
            ]
        ):
            return
        group_size = self._group_nodes * self._tries * self.width * 2
        for tree_no in self.trees:
            indices, counts = self._count_tree(tree_no, slices)
            if not len(indices):
                continue
            groups, offsets = np.unique(indices // group_size, return_index=True)
            deltas = [
                np.diff(chunk, prepend=0).astype(np.int32)
                for chunk in np.split(indices % group_size, offsets[1:])
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "tree_no": np.full(len(groups), tree_no),
                    "group_no": groups,
                    "gaps": [chunk.tobytes() for chunk in deltas],
                    "counts": [
                        chunk.tobytes() for chunk in np.split(counts, offsets[1:])
                    ],
                }
            )

    def _count_tree(
        self, tree_no: int, slices: Sequence[Sequence[np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices and counts of one tree's non-zero histogram entries."""
        tree = self.trees[tree_no]
        candidates = self._tried(tree_no)
        stride = self.width * 2
        route = tree.router()
        size = candidates.size * stride
        partial_counts = []
        # Map rows in closed nodes past the end of the histogram, which is cheaper than filtering them out.
        padding = ((0, 0), (tree.first_open, 0))
        offsets = np.pad(
            np.arange(0, size, stride).reshape(candidates.shape).T,
            padding,
            constant_values=size,
        )
        lookups = list(
            zip(
                np.ascontiguousarray(np.pad(candidates.T, padding)),
                np.ascontiguousarray(offsets),
                strict=True,
            )
        )
        for labels, columns, weights in slices:
            node = route(columns)
            tree_weights = weights[tree_no].astype(float)
            rows = np.arange(len(labels))
            for feature, offset in lookups:
                indices = (
                    offset.take(node)
                    + columns.take(feature.take(node) * len(rows) + rows).astype(int)
                    * 2
                    + labels
                )
                if size < len(rows):
                    partial_counts.append(
                        (
                            np.arange(size),
                            np.bincount(indices, tree_weights, size)[:size],
                        )
                    )
                else:
                    active_rows = np.flatnonzero((tree_weights > 0) & (indices < size))
                    partial_counts.append(
                        (indices.take(active_rows), tree_weights.take(active_rows))
                    )
        return _sum_by_index(*map(np.concatenate, zip(*partial_counts, strict=True)))

    def _choose(self, counted: pa.Table) -> pa.Table:
        """Merge a node group's partial histograms and select the split that minimizes each node's squared error."""
        tree_no = counted["tree_no"][0].as_py()
        offset = counted["group_no"][0].as_py() * self._group_nodes
        candidates = self._tried(tree_no)[offset : offset + self._group_nodes]
        histogram = np.zeros((*candidates.shape, self.width, 2))
        for deltas, counts in zip(counted["gaps"], counted["counts"], strict=True):
            histogram.ravel()[
                np.frombuffer(deltas.as_py(), np.int32).cumsum()
            ] += np.frombuffer(counts.as_py())
        row_counts = histogram[..., 0] + histogram[..., 1]
        clicks = histogram[..., 1]

        # The optimal categorical split is a single cut through the levels sorted by click rate.
        rates = np.divide(
            clicks,
            row_counts,
            out=np.full(row_counts.shape, math.inf),
            where=row_counts > 0,
        )
        order = np.where(
            self.is_factor[candidates][..., None], rates, np.arange(self.width)
        ).argsort(kind="stable")
        left_rows, left_clicks = (
            np.take_along_axis(values, order, -1)
            .cumsum(-1)
            .reshape(len(candidates), -1)
            for values in (row_counts, clicks)
        )
        total_rows = left_rows[:, -1:]
        total_clicks = left_clicks[:, -1:]
        right_rows = total_rows - left_rows
        left_mean = left_clicks / np.maximum(left_rows, 1)
        right_mean = (total_clicks - left_clicks) / np.maximum(right_rows, 1)
        gains = (
            (left_mean - right_mean) ** 2
            * left_rows
            * right_rows
            / np.maximum(total_rows, 1)
        )
        gains[np.minimum(left_rows, right_rows) < self.min_rows] = 0

        nodes = np.flatnonzero(total_rows)
        best_split = gains.argmax(axis=1)[nodes]
        candidate_idx, cut_idx = np.divmod(best_split, self.width)
        right_bins = np.packbits(
            order[nodes, candidate_idx].argsort() > cut_idx[:, None], axis=1
        )
        return pa.table(
            {
                "tree_no": np.full(len(nodes), tree_no),
                "node": self.trees[tree_no].first_open + offset + nodes,
                "feature": candidates[nodes, candidate_idx],
                "right_bins": [bitmask.tobytes() for bitmask in right_bins],
                "gain": gains[nodes, best_split],
                "prediction": left_mean[nodes, -1],
                "left_prediction": left_mean[nodes, best_split],
                "right_prediction": right_mean[nodes, best_split],
            }
        )


def _create_leaves(
    first: int, predictions: Sequence[float], mask_bytes: int
) -> tuple[np.ndarray, ...]:
    """Create the :class:`Tree` arrays for new leaves, with node indices starting at ``first``."""
    count = len(predictions)
    empty_masks = np.zeros((count, mask_bytes), np.uint8)
    return (
        np.array(predictions, float),
        np.zeros(count),
        np.zeros(count, int),
        first + np.arange(count),
        empty_masks,
    )


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize non-negative integers for ``np.load``, using the smallest dtype that fits."""
    buffer = io.BytesIO()
    np.save(buffer, counts.astype(np.min_scalar_type(counts.max())))
    return buffer.getvalue()


def _get_bit_indices(bitmasks: np.ndarray) -> np.ndarray:
    """Return the index of the single set bit in each 64-bit value, read from its float64 exponent."""
    return (bitmasks.view(np.int64).astype(float).view(np.int64) >> 52 & 0x7FF) - 1023


def _create_rng(*seeds: int) -> np.random.Generator:
    return np.random.default_rng([int(seed) % 2**64 for seed in seeds])


def _sum_by_index(
    indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indices and their summed weights. Sorting is cheaper only when indices are sparse."""
    if indices.max(initial=0) > 16 * len(indices):
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        return unique_indices, np.bincount(inverse, weights)
    sums = np.bincount(indices, weights)
    unique_indices = np.flatnonzero(sums > 0)
    return unique_indices, sums[unique_indices]
