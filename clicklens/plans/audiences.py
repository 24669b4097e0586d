"""Audience analytics: user profiles, targeting segments, and CTR by device, region and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_rate, is_clicked, is_labelled, sum_columns
from clicklens.operators.clustering import fit_kmeans
from clicklens.operators.sketches import approx_distinct_with_total
from clicklens.plans.features import activity_counts
from clicklens.plans.inputs import (
    contextual_impressions,
    count_impressions_by,
    labelled_impressions,
)
from clicklens.sources.tables import Tables
from clicklens.storage import materialize

# The category_id of a search with no category filter.
ALL_CATEGORIES = 0

AUDIENCE_DIMENSIONS = ("browser_id", "os_id", "device_id", "is_logged_on")
BEHAVIOUR_COUNTS = ("search_count", "clicks", "view_count", "phone_count")
# K-means has converged once no centroid's counts change by more than 0.5% in an iteration.
SEGMENT_TOLERANCE = 0.005


def _count_labelled_per_search(tables: Tables) -> DataFrame:
    return count_impressions_by(tables["impressions"].where(is_labelled()), "search_id")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every known user: searches, labelled impressions, clicks, activity and most searched category."""
    tables = Tables(spark, data_dir)
    category = F.nullif(F.col("category_id"), F.lit(ALL_CATEGORIES))
    category_sort_key = F.when(
        category.isNotNull(), F.struct(-F.col("search_count"), category)
    )
    search_stats = (
        tables["searches"]
        .join(_count_labelled_per_search(tables), "search_id", "left")
        .groupBy("user_id", "category_id")
        .agg(
            F.count("*").alias("search_count"),
            *sum_columns("shown", "clicks"),
            F.max("search_ts").alias("search_ts"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("search_count", "shown", "clicks"),
            F.max("search_ts").alias("last_search_ts"),
            F.min_by(category, category_sort_key).alias("top_category_id"),
        )
    )
    return (
        tables["users"]
        .join(search_stats, "user_id", "left")
        .join(activity_counts(tables), "user_id", "left")
        .fillna(0, ["shown", *BEHAVIOUR_COUNTS])
        .select(
            "user_id",
            "search_count",
            "shown",
            "clicks",
            click_rate().alias("click_rate"),
            "view_count",
            "phone_count",
            "last_search_ts",
            "top_category_id",
        )
    )


def segment_users(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment users using k-means on ln(1 + count) of searches, clicks, views and phone requests."""
    users = materialize(
        user_profiles(spark, data_dir).select("user_id", *BEHAVIOUR_COUNTS)
    )
    model = fit_kmeans(
        users,
        [f"log1p({name})" for name in BEHAVIOUR_COUNTS],
        segments,
        tolerance=SEGMENT_TOLERANCE,
    )
    return users.withColumn("segment_id", model.cluster_id())


def click_rate_by_audience(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = AUDIENCE_DIMENSIONS
) -> DataFrame:
    """Compute contextual ad CTR and exact user counts by browser, operating system, device and login state."""
    tables = Tables(spark, data_dir)
    user_stats = (
        count_impressions_by(labelled_impressions(tables), "search_id")
        .join(tables["searches"], "search_id")
        .groupBy("user_id", "is_logged_on")
        .agg(*sum_columns("shown", "clicks"))
        .join(tables["users"], "user_id")
    )
    return (
        user_stats.unpivot(
            ["user_id", "shown", "clicks"], list(dimensions), "dimension", "member"
        )
        .groupBy("dimension", "member", "user_id")
        .agg(*sum_columns("shown", "clicks"))
        .groupBy("dimension", F.col("member").cast("bigint").alias("member"))
        .agg(
            *sum_columns("shown", "clicks"),
            (F.sum("clicks") / F.sum("shown")).alias("click_rate"),
            F.count("*").alias("user_count"),
            F.count_if(F.col("clicks") > 0).alias("clicking_users"),
        )
    )


def click_rate_by_region_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks and CTR by search region, login state and hour of day. Each click is counted once."""
    tables = Tables(spark, data_dir)
    return (
        _count_labelled_per_search(tables)
        .join(tables["searches"], "search_id")
        .join(tables["locations"], "location_id")
        .groupBy("region_id", "is_logged_on", F.hour("search_ts").alias("search_hour"))
        .agg(*sum_columns("shown", "clicks"))
        .withColumn("click_rate", click_rate())
    )


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users who saw and who clicked contextual ads, per ad category and overall (scope 'all')."""
    tables = Tables(spark, data_dir)
    impressions = (
        contextual_impressions(tables)
        .join(tables["ads"].select("ad_id", "category_id"), "ad_id")
        .join(
            tables["searches"]
            .select("search_id", "user_id")
            .where(F.col("user_id").isNotNull()),
            "search_id",
        )
    )
    user_cols = {
        "reached_users": F.col("user_id"),
        "clicking_users": F.when(is_clicked(), F.col("user_id")),
    }
    scope = F.when(F.col("is_total"), "all").otherwise("category").alias("scope")
    reach = approx_distinct_with_total(impressions, "category_id", user_cols)
    return reach.select(
        scope, "category_id", F.col("row_count").alias("shown"), *user_cols
    )
