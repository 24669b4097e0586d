"""Distributed ridge logistic regression whose factor effects are never collected to the driver.

Rows are partitioned into blocks, and levels with their effects into shards, one of each per partition. In each pass,
the shards send every block the effects of its levels, and the blocks return the gradients for those levels. Rows are
never reshuffled, and the driver holds only the intercept, the slopes and a few inner products.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from clicklens.models.descent import (
    DescentStep,
    InnerProducts,
    BacktrackStep,
    Preconditioner,
    Trail,
)
from clicklens.storage import materialize, get_shared_dir, ship_package

logger = logging.getLogger(__name__)

MAX_PASSES = 5_000
# Convergence threshold on a step's expected decrease in the summed loss, in nats.
TOLERANCE = 1e-8
# Checkpoint the shards at this interval to bound recomputation after an executor is lost.
PASSES_PER_CHECKPOINT = 25
CHUNK_BYTES = 1 << 20
MIN_CURVATURE = 1e-9

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Block(NamedTuple):
    """A partition's rows as arrays. Each factor's ``codes`` index into the block's ``levels``, grouped by shard.

    A level is encoded as a two-element column: twice the factor index (plus 1 for null), and the value.
    """

    labels: np.ndarray
    numbers: list[np.ndarray]
    codes: list[np.ndarray]
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, numeric_count: int, shard_count: int) -> "_Block":
        labels, *numeric_features = (
            column.to_numpy() for column in table.columns[: 1 + numeric_count]
        )
        levels, codes = np.empty((2, 0), np.int64), []
        for factor_idx, column in enumerate(table.columns[1 + numeric_count :]):
            encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
            codes.append(encoded.indices.to_numpy() + levels.shape[1])
            factor_tags = 2 * factor_idx + encoded.dictionary.is_null().to_numpy(
                zero_copy_only=False
            )
            levels = np.hstack(
                [levels, [factor_tags, encoded.dictionary.fill_null(0).to_numpy()]]
            )
        shard_ids = (
            levels[1].astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
        ).astype(np.int64) % shard_count
        order = np.lexsort([*levels, shard_ids])
        sorted_positions = order.argsort().astype(np.int32)
        by_shard = np.split(
            levels[:, order],
            np.searchsorted(shard_ids[order], np.arange(1, shard_count)),
            axis=1,
        )
        return cls(
            labels,
            numeric_features,
            [sorted_positions[factor_codes] for factor_codes in codes],
            by_shard,
        )

    def sums(
        self, dense_coefs: np.ndarray, effects_by_shard: dict[int, np.ndarray]
    ) -> list[tuple]:
        """Return the level gradients and curvatures for each shard. Shard 0 also gets the loss and the dense sums."""
        effects = np.concatenate(list(effects_by_shard.values()))
        dense_features = np.array([np.ones(len(self.labels)), *self.numbers])
        log_odds = dense_coefs @ dense_features
        for codes in self.codes:
            log_odds += effects.take(codes)
        # The odds of the less likely label lie in [0, 1], which avoids overflow and catastrophic cancellation.
        odds = np.exp(-np.abs(log_odds))
        is_misclassified = (log_odds > 0) != (self.labels == 1)
        residuals = (
            np.where(is_misclassified, 1, odds) / (1 + odds) * (1 - 2 * self.labels)
        )
        weights = odds / (1 + odds) ** 2
        loss = np.log1p(odds).sum() + np.abs(log_odds[is_misclassified]).sum()
        totals = np.hstack(
            [
                loss,
                dense_features @ residuals,
                dense_features @ weights,
                dense_features**2 @ weights,
            ]
        )

        gradients = np.zeros(len(effects))
        curvatures = np.zeros(len(effects), np.float32)
        for codes in self.codes:
            gradients += np.bincount(codes, residuals, len(effects))
            curvatures += np.bincount(codes, weights, len(effects))
        offsets = np.cumsum([shard_levels.shape[1] for shard_levels in self.levels])[
            :-1
        ]
        by_shard = zip(
            np.split(gradients, offsets), np.split(curvatures, offsets), strict=True
        )
        return [
            (*shard_sums, totals * (shard_id == 0))
            for shard_id, shard_sums in enumerate(by_shard)
        ]


class _Shard(NamedTuple):
    """Levels and the optimiser state for their effects. ``routes`` maps each block to the indices of its levels."""

    levels: np.ndarray
    routes: dict[int, np.ndarray]
    feature_count: int
    ridge: float
    trail: Trail
    curvatures: np.ndarray | None = None
    totals: np.ndarray | None = None

    @classmethod
    def of(
        cls, levels_by_block: dict[int, np.ndarray], feature_count: int, ridge: float
    ) -> "_Shard":
        factor_tags, values = np.hstack(list(levels_by_block.values()))
        keys = (
            np.unique(values, return_inverse=True)[1] * 2 * feature_count + factor_tags
        )
        _, unique_indices, inverse_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        offsets = np.cumsum(
            [block_levels.shape[1] for block_levels in levels_by_block.values()]
        )[:-1]
        routes = dict(
            zip(
                levels_by_block,
                np.split(inverse_indices.astype(np.int32), offsets),
                strict=True,
            )
        )
        levels = np.array([factor_tags[unique_indices], values[unique_indices]])
        return cls(
            levels,
            routes,
            feature_count,
            ridge,
            Trail([np.zeros(len(unique_indices))], []),
        )

    def effects_by_block(self) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (block_id, self.trail.points[-1].take(indices))
            for block_id, indices in self.routes.items()
        )

    def with_sums(self, sums_by_block: dict[int, tuple]) -> "_Shard":
        effects = self.trail.points[-1]
        gradients = self.ridge * effects
        curvatures = np.zeros(len(effects))
        totals = 0.0
        for block_id, (
            block_gradients,
            block_curvatures,
            block_totals,
        ) in sums_by_block.items():
            gradients[self.routes[block_id]] += block_gradients
            curvatures[self.routes[block_id]] += block_curvatures
            totals += block_totals
        totals[0] += self.ridge / 2 * (effects @ effects)
        return self._replace(
            trail=self.trail.with_gradient(gradients),
            curvatures=curvatures,
            totals=totals,
        )

    def report(self) -> tuple[np.ndarray, InnerProducts]:
        return self.totals, self.trail.products(self._scaling())

    def moved(self, move: DescentStep | BacktrackStep) -> "_Shard":
        return self._replace(trail=self.trail.moved(move, self._scaling()))

    def rows(self) -> Iterator[tuple]:
        for factor_tag, value, effect in zip(
            *self.levels.tolist(), self.trail.points[-1].tolist(), strict=True
        ):
            yield factor_tag // 2, None if factor_tag % 2 else value, effect

    def _scaling(self) -> Preconditioner:
        """Build the preconditioner. Each factor is collinear with the intercept; only the penalty separates them."""
        ridge = max(self.ridge, MIN_CURVATURE)
        diagonal = 1 / (self.curvatures + ridge)
        ratios = (self.levels[0] // 2 == np.arange(self.feature_count)[:, None]) * (
            self.curvatures * diagonal
        )
        return Preconditioner(diagonal, -ratios, ridge * ratios.sum(axis=1))


def fit_sharded(
    df: DataFrame,
    block_count: int,
    intercept: float,
    slope_ridges: list[float],
    ridge: float,
) -> tuple[list[float], DataFrame]:
    """Return the fitted intercept and slopes, and a stored table of ``factor_no``, ``level_value`` and ``effect``.

    ``df`` must have a 0/1 label, one numeric column per entry of ``slope_ridges`` and then bigint factors. It must have
    ``block_count`` partitions whose rows are deterministic under recomputation. Optimisation starts from ``intercept``.
    """
    spark = df.sparkSession
    feature_count = len(df.columns) - 1
    ship_package(spark)
    chunks = df.mapInArrow(
        lambda batches: _serialize_block(batches, len(slope_ridges), block_count),
        "chunk binary",
    )
    blocks = chunks.rdd.mapPartitions(_deserialize_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    requested_levels = _shuffle_messages(
        blocks, lambda block: enumerate(block.levels if block else ())
    )
    persisted = shards = requested_levels.map(
        partial(_Shard.of, feature_count=feature_count, ridge=ridge)
    )
    ridges = np.array([0.0, *slope_ridges])
    dense = Trail([np.append(intercept, np.zeros(len(slope_ridges)))], [])
    best_loss = math.inf
    checkpoint_dir = get_shared_dir(spark).new_scratch_folder()
    try:
        for iteration in range(1, MAX_PASSES + 1):
            if iteration % PASSES_PER_CHECKPOINT == 0:
                shards = _checkpoint_partitions(shards, f"{checkpoint_dir}/{iteration}")
            previous, persisted = persisted, _compute_gradients(
                blocks, shards, dense.points[-1]
            ).persist(StorageLevel.MEMORY_AND_DISK)
            totals, products = zip(*persisted.map(_Shard.report).collect(), strict=True)
            previous.unpersist()

            loss, *sums = sum(totals)
            loss += ridges @ dense.points[-1] ** 2 / 2
            gradient, cross_terms, curvatures = np.reshape(sums, (3, -1))
            dense = dense.with_gradient(gradient + ridges * dense.points[-1])
            precond = _build_dense_preconditioner(
                cross_terms, curvatures + ridges, feature_count
            )
            step = InnerProducts(
                *map(sum, zip(dense.products(precond), *products, strict=True))
            ).next_move(loss, best_loss)
            dense, shards = dense.moved(step, precond), persisted.map(
                partial(_Shard.moved, move=step)
            )
            if isinstance(step, BacktrackStep):
                continue
            logger.info(
                "Ridge pass %d: loss %.6f, %.1e promised", iteration, loss, step.promise
            )
            if not math.isfinite(step.promise):
                break
            if step.promise <= TOLERANCE:
                schema = "factor_no int, level_value bigint, effect double"
                effects_df = spark.createDataFrame(
                    shards.flatMap(_Shard.rows), schema, verifySchema=False
                )
                return dense.points[-1].tolist(), materialize(effects_df)
            best_loss = loss
        raise RuntimeError(f"The ridge model did not converge in {iteration} passes")
    finally:
        blocks.unpersist()
        persisted.unpersist()
        checkpoint_dir.remove()


def _compute_gradients(blocks: RDD, shards: RDD, dense_coefs: np.ndarray) -> RDD:
    """Run one pass over the blocks and return the shards with gradients evaluated at their current effects."""
    inputs = blocks.zip(_shuffle_messages(shards, _Shard.effects_by_block))
    sums = _shuffle_messages(
        inputs,
        lambda pair: enumerate(pair[0].sums(dense_coefs, pair[1]) if pair[0] else ()),
    )
    return shards.zip(sums).map(lambda pair: pair[0].with_sums(pair[1]))


def _shuffle_messages(rdd: RDD, get_messages: Callable[..., Iterable[tuple]]) -> RDD:
    """Shuffle each element's ``(partition, message)`` pairs into one dict per partition, keyed and sorted by sender."""

    def emit_messages(sender: int, items: Iterable) -> Iterator[tuple]:
        return (
            (target, (sender, message))
            for item in items
            for target, message in get_messages(item)
        )

    shuffled = rdd.mapPartitionsWithIndex(emit_messages).partitionBy(
        rdd.getNumPartitions(), int
    )
    return shuffled.mapPartitions(
        lambda pairs: [dict(sorted(sender_message for _, sender_message in pairs))]
    )


def _checkpoint_partitions(rdd: RDD, path: str) -> RDD:
    """Write the RDD to ``path`` and read it back to truncate its lineage, keeping each element in its partition."""
    rdd.mapPartitionsWithIndex(
        lambda index, items: ((index, item) for item in items)
    ).saveAsPickleFile(path, 1)
    return (
        rdd.context.pickleFile(path).partitionBy(rdd.getNumPartitions(), int).values()
    )


def _build_dense_preconditioner(
    cross_terms: np.ndarray, curvatures: np.ndarray, feature_count: int
) -> Preconditioner:
    """Build the dense part, which with the shards' part gives each feature-intercept pair's exact inverse Hessian."""
    diagonal = 1 / np.maximum(curvatures, MIN_CURVATURE)
    directions = np.zeros((feature_count, len(diagonal)))
    directional_curvatures = np.zeros(feature_count)
    slope_rows = slice(feature_count + 1 - len(diagonal), None)
    ratios = (cross_terms * diagonal)[1:]
    directions[:, 0], directions[slope_rows, 1:] = 1, -np.diag(ratios)
    directional_curvatures[slope_rows] = np.maximum(
        curvatures[0] - cross_terms[1:] * ratios, MIN_CURVATURE
    )
    # Every feature's direction also updates the intercept, but the intercept's own step must be applied only once.
    diagonal[0] *= 1 - feature_count
    return Preconditioner(diagonal, directions, directional_curvatures)


def _serialize_block(
    batches: Iterator[pa.RecordBatch], numeric_count: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        payload = pickle.dumps(
            _Block.of(pa.Table.from_batches(batches), numeric_count, shard_count)
        )
        for start in range(0, len(payload), CHUNK_BYTES):
            yield pa.RecordBatch.from_pydict(
                {"chunk": [payload[start : start + CHUNK_BYTES]]}
            )


def _deserialize_block(chunks: Iterable[Row]) -> list[_Block | None]:
    payload = b"".join(row.chunk for row in chunks)
    return [pickle.loads(payload) if payload else None]
