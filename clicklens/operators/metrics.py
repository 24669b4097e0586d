"""Evaluation metrics for click prediction. Inputs must have a 0/1 ``label_col`` and a finite ``score_col``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_rate, cross_entropy
from clicklens.functions.numbers import bin_lower_edge, bin_index, log_bin_index
from clicklens.operators.ordering import number_rows, running_totals
from clicklens.storage import create_small_dataframe


def _row_and_click_counts(label_col: str) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col(label_col) == 1).alias("clicks"),
    ]


def label_counts(label_col: str) -> list[Column]:
    """Return aggregate expressions that count ``clicks`` and ``non_clicks``."""
    return [
        F.count_if(F.col(label_col) == 1).alias("clicks"),
        F.count_if(F.col(label_col) == 0).alias("non_clicks"),
    ]


def log_loss(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``clicks`` and ``log_loss``, the mean cross-entropy of the clipped score in nats."""
    return df.groupBy(*by).agg(
        *_row_and_click_counts(label_col),
        F.avg(cross_entropy(F.col(label_col), F.col(score_col))).alias("log_loss"),
    )


def regression_metrics(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``rmse`` and ``r_squared`` (squared correlation, null if score or label is constant)."""
    both_vary = (F.min(score_col) < F.max(score_col)) & (
        F.min(label_col) < F.max(label_col)
    )
    correlation = F.try_divide(
        F.covar_pop(score_col, label_col),
        F.stddev_pop(score_col) * F.stddev_pop(label_col),
    )
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.sqrt(F.avg((F.col(score_col) - F.col(label_col)) ** 2)).alias("rmse"),
        F.when(both_vary, correlation**2).alias("r_squared"),
    )


def confusion_matrix(
    df: DataFrame, label_col: str, score_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return four rows with ``actual``, ``predicted`` (score above the threshold), ``row_count`` and ``class_error``."""

    def cell_count(actual: int, predicted: int) -> Column:
        return F.count_if(
            (F.col(label_col) == actual)
            & ((F.col(score_col) > threshold) == bool(predicted))
        )

    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            cell_count(actual, predicted).alias("row_count"),
            F.try_divide(
                cell_count(actual, 1 - actual),
                cell_count(actual, 0) + cell_count(actual, 1),
            ).alias("class_error"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def calibration_bins(
    df: DataFrame,
    label_col: str,
    score_col: str,
    width: float,
    origin: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean score and observed click-through rate for each fixed-width score bin."""
    bins_df = df.groupBy(
        *by, bin_index(F.col(score_col), width, origin).alias("bin_no")
    ).agg(*_row_and_click_counts(label_col), F.avg(score_col).alias("mean_score"))
    lower_edge = bin_lower_edge(F.col("bin_no"), width, origin).alias("bin_lower")
    ctr = click_rate("row_count").alias("click_rate")
    return bins_df.select(
        *by, "bin_no", lower_edge, "row_count", "clicks", "mean_score", ctr
    )


def _count_labels_by_score(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count labels per distinct score. This suffices for ranking and collapses frequent scores before the shuffle."""
    return df.groupBy(*by, F.col(score_col).cast("double").alias("threshold")).agg(
        *label_counts(label_col)
    )


def _positive_count_columns() -> dict[str, Column]:
    return {"true_positives": F.col("clicks"), "false_positives": F.col("non_clicks")}


def with_cumulative_positives(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Given label counts per ``threshold``, add the ``true_positives`` and ``false_positives`` at or above each one."""
    return running_totals(
        counts_df, [F.desc("threshold")], _positive_count_columns(), by
    )


def area_under_curve() -> Column:
    """Return an aggregate expression for ROC AUC over the output of :func:`with_cumulative_positives`.

    AUC is the fraction of (click, non-click) pairs that are ranked correctly, with ties counting as half.
    """
    concordant_pairs = F.sum(
        F.col("non_clicks") * (F.col("true_positives") - F.col("clicks") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("clicks").cast("double") * F.sum("non_clicks")
    )


def roc_points(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return label counts and cumulative positives per distinct score, plus an origin with a null ``threshold``."""
    origin_df = create_small_dataframe(
        df.sparkSession,
        [(None, 0, 0)],
        "threshold double, clicks bigint, non_clicks bigint",
    )
    counts_df = _count_labels_by_score(df, label_col, score_col).union(origin_df)
    totals = {
        "point_no": F.col("threshold").isNotNull().cast("int"),
        **_positive_count_columns(),
    }
    return running_totals(
        counts_df, [F.desc_nulls_first("threshold")], totals, grand_totals="overall"
    )


def roc_curve_from_points(points_df: DataFrame) -> DataFrame:
    """Compute :func:`roc_curve` from the output of :func:`roc_points`."""
    return points_df.select(
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "overall.true_positives").alias("tpr"),
        F.try_divide("false_positives", "overall.false_positives").alias("fpr"),
    )


def roc_curve(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute the full ROC curve: point 0 at the origin, then one point per distinct score in descending order."""
    return roc_curve_from_points(roc_points(df, label_col, score_col))


def score_metrics(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``clicks``, ``non_clicks``, ``log_loss``, exact ``auc`` and ``rmse`` per group.

    Scores are ranked within narrow buckets and then across buckets, so the ranking is never materialized. A bucket is
    the intersection of a logarithmic bin and a range partition, so it stays small even if scores are tightly clustered.
    """
    counts_df = _count_labels_by_score(df, label_col, score_col, by).repartitionByRange(
        "threshold", *by
    )
    bucket_cols = {
        "_step": log_bin_index(F.col("threshold")),
        "_slice": F.spark_partition_id(),
    }

    def clicks_above(*partition_cols: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc("threshold"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("clicks").over(running_window) - F.col("clicks")

    concordant_in_bucket = F.expr("sum(non_clicks * (_above + clicks / 2)) AS _within")
    ranked_df = counts_df.withColumns(bucket_cols).withColumn(
        "_above", clicks_above(*bucket_cols, *by)
    )
    buckets_df = ranked_df.groupBy(*bucket_cols, *by).agg(
        F.max("threshold").alias("threshold"), concordant_in_bucket, *_error_sums()
    )

    # The window below processes only one row per bucket.
    total_pairs = F.sum("clicks").cast("double") * F.sum("non_clicks")
    auc = F.try_divide(
        F.expr("sum(_within + double(non_clicks) * _above)"), total_pairs
    ).alias("auc")
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("clicks", "non_clicks", "_loss", "_squares")
    )
    return _metrics_from_sums(
        buckets_df.withColumn("_above", clicks_above(*by))
        .groupBy(*by)
        .agg(auc, *sum_exprs),
        by,
    )


def score_metrics_from_points(
    points_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`score_metrics` from already ranked scores, such as the output of :func:`roc_points`."""
    return _metrics_from_sums(
        points_df.groupBy(*by).agg(area_under_curve().alias("auc"), *_error_sums()), by
    )


def _error_sums() -> list[Column]:
    """Return aggregates that sum clicks, non-clicks, log loss and squared error over label counts per ``threshold``."""
    clicks = F.col("clicks")
    non_clicks = F.col("non_clicks")
    score = F.col("threshold")
    return [
        F.sum(clicks).alias("clicks"),
        F.sum(non_clicks).alias("non_clicks"),
        F.sum(
            clicks * cross_entropy(F.lit(1), score)
            + non_clicks * cross_entropy(F.lit(0), score)
        ).alias("_loss"),
        F.sum(clicks * (1 - score) ** 2 + non_clicks * score**2).alias("_squares"),
    ]


def _metrics_from_sums(sums_df: DataFrame, by: Sequence[str]) -> DataFrame:
    row_count = F.col("clicks") + F.col("non_clicks")
    return sums_df.select(
        *by,
        F.coalesce(row_count, F.lit(0)).alias("row_count"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("clicks", "non_clicks")),
        F.try_divide("_loss", row_count).alias("log_loss"),
        "auc",
        F.sqrt(F.try_divide("_squares", row_count)).alias("rmse"),
    )


def gains_table(
    df: DataFrame, label_col: str, score_col: str, key: str, num_groups: int = 10
) -> DataFrame:
    """Compute cumulative click share and lift for equal-sized groups by descending score, breaking ties by ``key``."""
    ranked_df = number_rows(
        df.orderBy(F.desc(score_col), key).select(label_col, score_col), "rank"
    )
    group_no = (
        F.call_function(
            "div",
            (F.col("rank") - 1) * num_groups,
            ranked_df.agg(F.count("*")).scalar(),
        )
        + 1
    )
    gains_df = ranked_df.groupBy(group_no.cast("int").alias("group_no")).agg(
        *_row_and_click_counts(label_col), F.min(score_col).alias("min_score")
    )

    # These unpartitioned windows process only one row per group.
    full_window = Window.orderBy("group_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = full_window.rowsBetween(Window.unboundedPreceding, 0)
    total_clicks = F.sum("clicks").over(full_window)
    return gains_df.select(
        "*",
        F.try_divide(F.sum("clicks").over(running_window), total_clicks).alias(
            "cumulative_share"
        ),
        F.try_divide(
            click_rate("row_count"), total_clicks / F.sum("row_count").over(full_window)
        ).alias("lift"),
    )
