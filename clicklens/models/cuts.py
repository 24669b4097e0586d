"""Candidate tree split thresholds for a numeric feature: its quantiles, plus the exact best split of the labels.

Neither requires sorting the rows. The first pass counts labels in fine log-scale bins. Later passes refine only the
ranges that contain a quantile or could contain a better split, so that each pass shuffles only a small
histogram.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import (
    array_literal,
    fill_missing,
    is_finite,
    log_bin_index,
)
from clicklens.operators.metrics import label_counts
from clicklens.storage import create_small_dataframe

# Number of quantiles to split at, over all rows and separately over clicks, which concentrate in sparse regions.
QUANTILES = 32
# Stop refining a quantile once its range contains at most this fraction of the rows.
QUANTILE_PRECISION = 0.002
# Subrange budget per pass, divided among the ranges that still need refinement.
RANGES_PER_PASS = 1 << 18


def entropy(clicks: np.ndarray, non_clicks: np.ndarray) -> np.ndarray:
    """Return the count-weighted entropy. Minimizing this impurity maximizes a split's information gain."""

    def n_log_n(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.where(count > 0, count, 1))

    return n_log_n(clicks + non_clicks) - n_log_n(clicks) - n_log_n(non_clicks)


class _Histogram(NamedTuple):
    """Label counts for one feature over ascending value ranges. Missing values get their own range at -inf."""

    low: np.ndarray
    high: np.ndarray
    clicks: np.ndarray
    non_clicks: np.ndarray

    def cuts(self) -> list[float]:
        is_threshold = self._holds_quantile()
        parent_loss = entropy(self.clicks.sum(), self.non_clicks.sum())
        for losses in self._losses(0, 0):
            if losses.min(initial=parent_loss) < parent_loss:
                is_threshold[losses.argmin()] = True
        return [*self.high[is_threshold & np.isfinite(self.high)].tolist(), math.inf]

    def is_open(self) -> np.ndarray:
        """Return a mask of the ranges that need further refinement.

        Entropy is concave, so putting all of a range's clicks on one side and all its non-clicks on the other gives a
        lower bound on the loss of any split inside it.
        """
        loss_bound = np.minimum(
            self._losses(self.clicks, 0), self._losses(0, self.non_clicks)
        )
        can_improve = (
            loss_bound < self._losses(0, 0).min(axis=1, keepdims=True, initial=math.inf)
        ).any(axis=0)
        row_counts = self.clicks + self.non_clicks
        is_coarse = self._holds_quantile() & (
            row_counts > QUANTILE_PRECISION * row_counts.sum()
        )
        return (self.low < self.high) & (can_improve | is_coarse)

    def refined(self, subranges: "_Histogram") -> "_Histogram":
        ranges = np.hstack([np.array(self)[:, ~self.is_open()], subranges])
        return _Histogram(*ranges[:, ranges[0].argsort()])

    def _holds_quantile(self) -> np.ndarray:
        """Flag the ranges that contain a quantile, or all of them if there are no more ranges than quantiles."""
        has_quantile = np.full(len(self.low), len(self.low) <= 2 * QUANTILES)
        for weights in np.array(
            [self.clicks + self.non_clicks, self.clicks]
        ) * np.isfinite(self.low):
            has_quantile |= (
                np.diff(
                    weights.cumsum() * QUANTILES // max(weights.sum(), 1), prepend=0
                )
                > 0
            )
        return has_quantile

    def _losses(
        self, excluded_clicks: np.ndarray | int, excluded_non_clicks: np.ndarray | int
    ) -> np.ndarray:
        """Return the entropy of a split after each range, with missing values sent left (row 0) or right (row 1)."""
        counts = np.array([self.clicks, self.non_clicks])
        left = np.array(
            [
                self.clicks.cumsum() - excluded_clicks,
                self.non_clicks.cumsum() - excluded_non_clicks,
            ]
        )
        total = counts.sum(axis=1, keepdims=True)
        missing = counts[:, np.isinf(self.low)].sum(axis=1, keepdims=True)
        return np.array(
            [
                entropy(*side) + entropy(*(total - side))
                for side in (left, left - missing)
            ]
        )


def find_cuts(
    rows: DataFrame, label: str, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return each feature's ascending split thresholds, ending with infinity. The result depends only on the data."""
    if not features:
        return {}
    feature_values = F.array(
        *(fill_missing(F.col(name).cast("double"), -math.inf) for name in features)
    )
    values_df = rows.select(
        label, F.posexplode(feature_values).alias("feature_no", "value")
    )
    value = F.col("value")

    def build_histograms(df: DataFrame, *bucket_cols: Column | str) -> list[_Histogram]:
        counts_df = df.groupBy("feature_no", *bucket_cols).agg(
            F.min(value), F.max(value), *label_counts(label)
        )
        table = np.array(counts_df.toArrow().columns, float)
        table = table[:, table[-4].argsort()]
        return [
            _Histogram(*table[-4:, table[0] == feature_index])
            for feature_index in range(len(features))
        ]

    def build_join_key(value_col: Column) -> Column:
        """Pack the feature index and log bin into one integer. A non-nullable join key is evaluated only once per row."""
        return F.coalesce(
            log_bin_index(value_col) * len(features) + F.col("feature_no"), F.lit(0)
        )

    histograms = build_histograms(
        values_df, F.when(is_finite(value), log_bin_index(value))
    )
    while open_ranges := [
        (feature_index, *bounds)
        for feature_index, histogram in enumerate(histograms)
        for bounds in np.column_stack(histogram[:2])[histogram.is_open()].tolist()
    ]:
        ranges_df = create_small_dataframe(
            rows.sparkSession, open_ranges, "feature_no int, low double, high double"
        )
        lows = array_literal(
            histogram.low[histogram.is_open()].min(initial=math.inf)
            for histogram in histograms
        )
        highs = array_literal(
            histogram.high[histogram.is_open()].max(initial=-math.inf)
            for histogram in histograms
        )
        candidates_df = values_df.where(
            value.between(F.get(lows, "feature_no"), F.get(highs, "feature_no"))
        )
        keyed_ranges_df = ranges_df.select(
            build_join_key(F.col("low")).alias("step"), "low", "high"
        )
        joined_df = candidates_df.withColumn("step", build_join_key(value)).join(
            F.broadcast(keyed_ranges_df), "step"
        )
        subrange_index = F.expr(
            f"floor((value - low) / (high - low) * {max(2, RANGES_PER_PASS // len(open_ranges))})"
        )
        subrange_histograms = build_histograms(
            joined_df.where("value BETWEEN low AND high"), "low", subrange_index
        )
        histograms = list(map(_Histogram.refined, histograms, subrange_histograms))
    return {
        name: histogram.cuts()
        for name, histogram in zip(features, histograms, strict=True)
    }
