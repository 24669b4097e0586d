"""Deterministic k-means that runs to convergence and produces no empty clusters.

Spark deduplicates the points and aggregates them into a bounded-size grid summary. The initial centroids, and k if it
is not given, are computed from that summary on the driver, where iterations are cheap. Lloyd's algorithm then runs on
Spark over all points until it converges, which takes few passes from that initialization.

Coordinates are given as column names or SQL expressions. Rows with a null coordinate are excluded.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import array_literal
from clicklens.storage import cached

MAX_SUMMARY_CELLS = 1 << 16
MAX_ITERATIONS = 1_000
KMEANS_PLUS_PLUS_RESTARTS = 10


@dataclass(frozen=True)
class Clusters:
    """Fitted centroids in ascending order, one per row. Cluster ids are their 1-based positions."""

    coordinates: Sequence[str]
    centres: np.ndarray

    def cluster_id(self) -> Column:
        """Return the id of the nearest centroid, or null if a coordinate is null. Ties go to the lower id."""
        distances = _squared_distances_sql(self.coordinates, self.centres)
        return F.expr(f"int(array_position({distances}, array_min({distances})))")

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``centre``, the first coordinate of that cluster's centroid."""
        centroid = F.get(
            array_literal(centroid[0] for centroid in self.centres),
            F.col("cluster_id") - 1,
        )
        return rows.withColumn("cluster_id", self.cluster_id()).withColumn(
            "centre", centroid
        )


def fit_kmeans(
    rows: DataFrame,
    coordinates: Sequence[str],
    k: int,
    *,
    tolerance: float = 0,
    seed: int = 1,
) -> Clusters:
    """Fit k clusters, or one per distinct point if there are fewer than k.

    The fit has converged when no centroid moves by more than ``tolerance`` along any axis.
    """
    if k < 1:
        raise ValueError(f"There must be at least one cluster, got {k}")
    with _distinct_points(rows, coordinates) as points:
        if not points.size:
            return Clusters(coordinates, np.empty(0))
        summary = points.summary()
        rng = np.random.default_rng(seed)
        inits = [
            summary.even_start(k),
            *(
                summary.spread_out_start(k, rng)
                for _ in range(KMEANS_PLUS_PLUS_RESTARTS)
            ),
        ]
        best_fit = min(
            (_run_lloyd(summary, init, k, tolerance) for init in inits),
            key=lambda fit: fit.squared_error,
        )
        return Clusters(
            coordinates, _run_lloyd(points, best_fit.means, k, tolerance).means
        )


def fit_kmeans_auto_k(
    rows: DataFrame,
    coordinates: Sequence[str],
    *,
    max_k: int = 12,
    max_unexplained: float = 0.5,
) -> Clusters:
    """Fit k-means, choosing k at the first local maximum of the Calinski-Harabasz index, starting from 2.

    The search continues past any k whose within-cluster fraction of the variance exceeds ``max_unexplained``.
    """
    with _distinct_points(rows, coordinates) as points:
        if not points.size:
            return Clusters(coordinates, np.empty(0))
        summary = points.summary()
        best_fit, best_score = _run_lloyd(summary, summary.even_start(1), 1), 0.0
        total_sum_squares = best_fit.squared_error
        for k in range(2, min(max_k, summary.size) + 1):
            fit = _run_lloyd(summary, summary.even_start(k), k)
            numerator = (
                (total_sum_squares - fit.squared_error)
                / (k - 1)
                * (summary.weights.sum() - k)
            )
            score = numerator / max(fit.squared_error, total_sum_squares * 1e-15)
            if (
                score <= best_score
                and best_fit.squared_error <= max_unexplained * total_sum_squares
            ):
                break
            best_fit, best_score = fit, score
        return Clusters(
            coordinates, _run_lloyd(points, best_fit.means, len(best_fit.means)).means
        )


class _Assignment(NamedTuple):
    """The result of assigning every point to its nearest centroid. ``means`` omits empty clusters."""

    means: np.ndarray
    squared_error: float
    find_farthest_point: Callable[[], np.ndarray]


@dataclass(frozen=True)
class _GridSummary:
    """The mean and total weight of the points in each non-empty grid cell, sorted by ascending coordinate sum."""

    points: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return len(self.points)

    def assign(self, centroids: np.ndarray) -> _Assignment:
        distances = self._distances(centroids)
        min_distances = distances.min(axis=1)
        means = self._means(distances.argmin(axis=1))
        return _Assignment(
            means,
            float((self.weights * min_distances).sum()),
            lambda: self.points[min_distances.argmax()],
        )

    def even_start(self, k: int) -> np.ndarray:
        """Initialize centroids as the means of k contiguous groups of cells with roughly equal weight."""
        preceding_weight = np.cumsum(self.weights) - self.weights
        return self._means((preceding_weight * k // self.weights.sum()).astype(int))

    def spread_out_start(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Initialize centroids with k-means++, sampling by weighted squared distance to the nearest one chosen."""
        centroids, sampling_weights = [], self.weights
        while len(centroids) < k and sampling_weights.sum() > 0:
            centroids.append(
                self.points[
                    rng.choice(self.size, p=sampling_weights / sampling_weights.sum())
                ]
            )
            sampling_weights = self.weights * self._distances(np.array(centroids)).min(
                axis=1
            )
        return np.array(centroids)

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        return sum(
            (self.points[:, [axis]] - centroids[:, axis]) ** 2
            for axis in range(centroids.shape[1])
        )

    def _means(self, labels: np.ndarray) -> np.ndarray:
        weights = np.bincount(labels, self.weights)
        sums = np.column_stack(
            [np.bincount(labels, self.weights * axis) for axis in self.points.T]
        )
        return sums[weights > 0] / weights[weights > 0, None]


class _WeightedPoints:
    """All distinct points and their ``weight``, distributed across the executors."""

    def __init__(self, points_df: DataFrame, axes: Sequence[str]):
        self._points, self._axes = points_df, axes
        self._mean = F.expr(
            f"array({', '.join(f'sum({axis} * weight) / sum(weight)' for axis in axes)}) AS mean"
        )
        stats = points_df.agg(
            F.count("*"), F.array(*map(F.min, axes)), F.array(*map(F.max, axes))
        ).first()
        self.size, self._lows, self._highs = stats

    def summary(self) -> _GridSummary:
        steps_per_axis = int(MAX_SUMMARY_CELLS ** (1 / len(self._axes))) - 1
        cell_indices = [
            F.floor((F.col(axis) - low) / (high - low or 1.0) * steps_per_axis)
            for axis, low, high in zip(self._axes, self._lows, self._highs, strict=True)
        ]
        cells = (
            self._points.groupBy(*cell_indices)
            .agg(self._mean, F.sum("weight").alias("weight"))
            .toArrow()
        )
        means = np.stack(cells["mean"].to_numpy())
        order = np.lexsort([*means.T, means.sum(axis=1)])
        return _GridSummary(
            means[order], cells["weight"].to_numpy()[order].astype(float)
        )

    def assign(self, centroids: np.ndarray) -> _Assignment:
        distances_df = self._points.selectExpr(
            "*", f"{_squared_distances_sql(self._axes, centroids)} AS distances"
        )
        distances_df = distances_df.selectExpr("*", "array_min(distances) AS gap")
        cluster_id = F.expr("array_position(distances, gap)")
        squared_error = F.expr("sum(gap * weight) AS squared_error")
        clusters = sorted(
            distances_df.groupBy(cluster_id).agg(self._mean, squared_error).collect()
        )
        return _Assignment(
            np.array([cluster.mean for cluster in clusters]),
            sum(cluster.squared_error for cluster in clusters),
            lambda: np.array(
                distances_df.orderBy(F.desc("gap"), *self._axes)
                .select(*self._axes)
                .first()
            ),
        )


@contextmanager
def _distinct_points(
    rows: DataFrame, coordinates: Sequence[str]
) -> Iterator[_WeightedPoints]:
    axes = [f"x{axis}" for axis in range(len(coordinates))]
    coordinates_df = (
        rows.selectExpr(*(f"double({expr})" for expr in coordinates))
        .toDF(*axes)
        .dropna()
    )
    with cached(
        coordinates_df.groupBy(*axes).agg(F.count("*").alias("weight"))
    ) as points_df:
        yield _WeightedPoints(points_df, axes)


def _run_lloyd(
    points: _WeightedPoints | _GridSummary,
    centroids: np.ndarray,
    k: int,
    tolerance: float = 0,
) -> _Assignment:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the point farthest from its centroid."""
    for _ in range(MAX_ITERATIONS):
        centroids = np.unique(centroids, axis=0)
        fit = points.assign(centroids)
        if len(fit.means) < min(k, points.size):
            centroids = np.vstack([fit.means, fit.find_farthest_point()])
        elif fit.means.shape == centroids.shape and np.allclose(
            fit.means, centroids, rtol=1e-12, atol=tolerance
        ):
            return fit
        else:
            centroids = fit.means
    raise RuntimeError(f"k-means did not converge in {MAX_ITERATIONS} iterations")


def _squared_distances_sql(coordinates: Sequence[str], centroids: np.ndarray) -> str:
    """Build the SQL expression for an array of squared distances from a point to each centroid."""

    def squared_distance(centroid: np.ndarray) -> str:
        deltas = [
            f"(({expr}) - double('{value}'))"
            for expr, value in zip(coordinates, centroid, strict=True)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return (
        f"cast(array({', '.join(map(squared_distance, centroids))}) AS array<double>)"
    )
