"""Feature binning for tree models, which only need each row's bin indices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import call

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import fill_missing
from clicklens.models.cuts import find_cuts
from clicklens.operators.encoding import Features, encode_level
from clicklens.session import run_concurrently
from clicklens.storage import create_small_dataframe

# Up to this many levels, a per-row linear search is cheaper than a join.
MAX_SEARCHED_LEVELS = 128


@dataclass(frozen=True)
class Bins:
    """Bin definitions. Numeric bin b ends at ``thresholds[b - 1]``, the last at infinity; bin 0 holds missing values.

    For a categorical feature, bin b is ``levels[b - 1]``; bin 0 holds nulls and unseen levels.
    """

    thresholds: dict[str, list[float]]
    levels: dict[str, list[int]]

    @property
    def features(self) -> list[str]:
        return [*self.thresholds, *self.levels]

    @property
    def columns(self) -> list[str]:
        """The names of the bin columns added by :meth:`add_to`."""
        return [f"_bin_{name}" for name in self.features]

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add an integer bin index column for each feature."""
        # Bucketizer's buckets are left-closed and bins are right-closed. Missing values become -inf, alone in bucket 0.
        values = {
            f"_value_{name}": fill_missing(F.col(name), -math.inf)
            for name in self.thresholds
        }
        bounds = [
            np.unique(np.nextafter([-math.inf, *edges], math.inf)).tolist()
            for edges in self.thresholds.values()
        ]
        numeric_columns = self.columns[: len(values)]
        bucketizer = Bucketizer(
            splitsArray=[[-math.inf, *splits] for splits in bounds],
            inputCols=list(values),
            outputCols=numeric_columns,
        )
        binned_df = bucketizer.transform(rows.withColumns(values))
        for name, levels in self.levels.items():
            if len(levels) <= MAX_SEARCHED_LEVELS:
                binned_df = binned_df.withColumn(
                    f"_bin_{name}", encode_level(F.col(name), levels)
                )
            else:
                lookup_df = create_small_dataframe(
                    rows.sparkSession,
                    enumerate(levels, 1),
                    f"`_bin_{name}` int, _level bigint",
                )
                binned_df = binned_df.join(
                    lookup_df, F.col(name) == F.col("_level"), "left"
                ).drop("_level")
        return binned_df.select(
            *rows.columns,
            *(F.zeroifnull(name).cast("int").alias(name) for name in self.columns),
        )


def fit_bins(rows: DataFrame, label: str, features: Features) -> Bins:
    """Fit bins from counts over all rows, so that the result is independent of storage layout and partitioning."""
    find_thresholds = partial(find_cuts, rows, label, features.numeric)
    find_levels = partial(_collect_factor_levels, rows, features.factors)
    return Bins(
        *run_concurrently(rows.sparkSession, call, [find_thresholds, find_levels])
    )


def _collect_factor_levels(
    rows: DataFrame, factors: Sequence[str]
) -> dict[str, list[int]]:
    if not factors:
        return {}
    distinct_levels = rows.agg(
        *(F.collect_set(F.col(name).cast("bigint")) for name in factors)
    ).first()
    return dict(zip(factors, map(sorted, distinct_levels), strict=True))
