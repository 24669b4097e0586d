"""Evaluate historical click-through rate (``hist_ctr``) as the baseline predictor of contextual clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import metrics
from clicklens.operators.sketches import approx_auc
from clicklens.plans.features import KEY, LABEL
from clicklens.plans.inputs import impressions_with_ctr
from clicklens.sources.tables import Tables
from clicklens.storage import create_small_dataframe

SCORE = "hist_ctr"


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions_with_ctr(Tables(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss (mean cross-entropy in nats), with scores clipped away from 0 and 1."""
    return metrics.log_loss(_rows(spark, data_dir), LABEL, SCORE)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true- and false-positive rates at every distinct score."""
    return metrics.roc_curve(_rows(spark, data_dir), LABEL, SCORE)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve; null if only one class is present."""
    return metrics.score_metrics(_rows(spark, data_dir), LABEL, SCORE).select(
        "clicks", "non_clicks", "auc"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and squared correlation between the score and the label."""
    return metrics.regression_metrics(_rows(spark, data_dir), LABEL, SCORE)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and per-class error rates, predicting a click for scores above ``threshold``."""
    return metrics.confusion_matrix(_rows(spark, data_dir), LABEL, SCORE, threshold)


def calibration_bins(
    spark: SparkSession, data_dir: str, *, width: float = 1 / 64, origin: float = 0.0
) -> DataFrame:
    """Compare the score with the observed click-through rate in fixed-width bins at each page position."""
    return metrics.calibration_bins(
        _rows(spark, data_dir), LABEL, SCORE, width, origin, by=["position"]
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and exact AUC by search category and position."""
    searches = Tables(spark, data_dir)["searches"].select(
        "search_id", F.col("category_id").alias("search_category_id")
    )
    segment_columns = ["search_category_id", "position"]
    metrics_df = metrics.score_metrics(
        _rows(spark, data_dir).join(searches, "search_id", "left"),
        LABEL,
        SCORE,
        segment_columns,
    )
    return metrics_df.select(*segment_columns, "row_count", "clicks", "log_loss", "auc")


def targeting_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of all clicks captured by the top-scoring deciles of impressions."""
    return metrics.gains_table(
        _rows(spark, data_dir), LABEL, SCORE, KEY
    ).withColumnRenamed("group_no", "decile")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate the AUC to within ``max_error`` in one pass, both per page position and overall (scope 'all')."""
    scoped_df = _rows(spark, data_dir).withColumn(
        "scope", F.explode(F.lit(["all", "position"]))
    )
    scoped_df = scoped_df.withColumn(
        "position", F.when(F.col("scope") == "position", F.col("position"))
    )
    estimates = approx_auc(scoped_df, LABEL, SCORE, ["scope", "position"], max_error)
    if estimates.isEmpty():
        return create_small_dataframe(
            spark, [("all", None, 0, 0, None)], estimates.schema.toDDL()
        )
    return estimates
