"""Approximate aggregations with error bounds, for logs that are too large to rank or deduplicate exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import sum_columns
from clicklens.functions.numbers import array_literal, is_finite, log_bin_index, total
from clicklens.operators.joins import union_all
from clicklens.operators.metrics import (
    area_under_curve,
    label_counts,
    score_metrics,
    with_cumulative_positives,
)
from clicklens.storage import materialize

# 2^14 registers give a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The count error of a frequent-items sketch that tracks m items is less than this multiple of N / m.
FREQUENT_ITEMS_ERROR = 3.5

# Sketches are merged in two stages so that no task receives one per input partition. This is the second stage's fan-in.
MERGE_BUCKETS = 256


def approx_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Return exact ``clicks`` and ``non_clicks`` per group, with an ``auc`` within ``max_error`` of the exact value.

    Labels are counted in one pass over score bins that are 0.3% wide. Only pairs within a bin of unequal scores can be
    miscounted, each by 0.5, so the bins also give an error bound. Groups whose bound exceeds ``max_error`` fall back to
    the exact AUC.
    """
    bins = df.groupBy(*by, log_bin_index(F.col(score)).alias("threshold")).agg(
        *label_counts(label), (F.min(score) < F.max(score)).alias("is_mixed")
    )
    ambiguous_pairs = total(
        F.when(F.col("is_mixed"), F.col("clicks").cast("double") * F.col("non_clicks"))
    )
    max_ambiguous_pairs = 2 * max_error * F.sum("clicks") * F.sum("non_clicks")
    estimates = materialize(
        with_cumulative_positives(bins, by)
        .groupBy(*by)
        .agg(
            *sum_columns("clicks", "non_clicks"),
            area_under_curve().alias("auc"),
            (ambiguous_pairs <= max_ambiguous_pairs).alias("is_close"),
        )
    )
    accepted_estimates = estimates.where("is_close").drop("is_close")
    fallback_groups = estimates.where(~F.col("is_close")).select(
        F.struct(*by).alias("_group")
    )
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_rows = df.join(
        fallback_groups, F.struct(*by) == F.col("_group"), "left_semi"
    )
    return accepted_estimates.union(
        score_metrics(fallback_rows, label, score, by).select(
            *accepted_estimates.columns
        )
    )


def approx_distinct_with_total(
    df: DataFrame, by: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_count`` and approximate distinct counts per group, plus a grand total row flagged by ``is_total``.

    The total is the union of the groups' HyperLogLog sketches, so the input is read once.
    """
    sketch_aggs = [
        F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
        for name, value in columns.items()
    ]
    merge_aggs = [
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    ]
    partial_sketches = (
        _with_merge_bucket(df)
        .groupBy(by, "_part")
        .agg(F.count("*").alias("row_count"), *sketch_aggs)
    )
    sketches = partial_sketches.groupBy(by).agg(*merge_aggs)
    overall = sketches.agg(*merge_aggs)
    combined = union_all(
        [
            sketches.withColumn("is_total", F.lit(False)),
            overall.withColumn("is_total", F.lit(True)),
        ]
    )
    return combined.withColumns({name: F.hll_sketch_estimate(name) for name in columns})


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``value_count`` and an approximate ``quantile_value`` per ``feature``, group and ``percentile``.

    Only finite values are included. Each quantile is an input value whose rank error is at most
    ``rank_error * value_count``.
    """
    values = (
        df.select(*by, *(F.col(name).cast("double") for name in features))
        .unpivot(list(by), list(features), "feature", "value")
        .where(is_finite(F.col("value")))
    )
    # Summarize each bucket by evenly spaced quantiles. Spacing and approximation error each take half the error bound.
    steps = math.ceil(2 / rank_error)
    quantiles = F.percentile_approx(
        "value",
        array_literal(step / steps for step in range(1, steps + 1)),
        accuracy=steps,
    )
    group_window = Window.partitionBy("feature", *by)
    running_window = Window.partitionBy("feature", *by).orderBy("value")
    return (
        _with_merge_bucket(values)
        .groupBy("feature", *by, "_part")
        .agg(F.count("*").alias("part_size"), F.explode(quantiles).alias("value"))
        .withColumns(
            {
                "weight": F.sum("part_size").over(running_window),
                "all_weight": F.sum("part_size").over(group_window),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where("weight / all_weight >= percentile / 100")
        .groupBy(
            "feature",
            *by,
            "percentile",
            F.expr(f"all_weight div {steps} AS value_count"),
        )
        .agg(F.min("value").alias("quantile_value"))
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the most frequent non-null keys, with ``estimated_rows`` and exact ``total_rows``.

    The result includes every key with at least ``min_share`` of the rows and none below ``min_share / 2``. The count
    error is less than ``min_share / 4`` of the rows. Fixed-size sketches are shuffled instead of the long tail of keys.
    """
    max_items_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 4))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    candidates = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(key), F.lit(max_items_tracked)
    )
    return (
        _with_merge_bucket(df.where(F.col(key).isNotNull()))
        .groupBy("_part")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        # Unlike a global aggregation, grouping by a constant returns no rows when there are no sketches to merge.
        .groupBy(F.lit(True))
        .agg(candidates.alias("candidates"), *sum_columns("total_rows"))
        .select(F.inline("candidates").alias(key, "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_part", F.spark_partition_id() % MERGE_BUCKETS)
