"""Contextual ad performance by ad, category and position, including post-click conversions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_rate, is_clicked, sum_columns
from clicklens.functions.numbers import parse_decimal
from clicklens.operators.clustering import fit_kmeans
from clicklens.operators.sketches import approx_quantiles, heavy_hitters
from clicklens.operators.timelines import flag_following_events
from clicklens.plans.features import activity_events
from clicklens.plans.inputs import (
    categorised_ads,
    contextual_impressions,
    count_impressions_by,
    labelled_impressions,
)
from clicklens.sources.tables import Tables
from clicklens.storage import materialize


def click_rate_by_category_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up CTR by parent category, category and position, with ``grain`` identifying the aggregation level."""
    tables = Tables(spark, data_dir)
    grain = (
        F.when(F.grouping("position") == 0, "position")
        .when(F.grouping("category_id") == 0, "category")
        .when(F.grouping("parent_category_id") == 0, "parent")
        .otherwise("total")
    )
    rollup_cols = ["parent_category_id", "category_id", "position"]
    return (
        count_impressions_by(labelled_impressions(tables), "ad_id", "position")
        .join(categorised_ads(tables), "ad_id")
        .rollup(*rollup_cols)
        .agg(grain.alias("grain"), *sum_columns("shown", "clicks"))
        .select(
            "grain", *rollup_cols, "shown", "clicks", click_rate().alias("click_rate")
        )
    )


def search_ad_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per search category and ad category, and its lift over the search category's overall CTR."""
    tables = Tables(spark, data_dir)
    impressions = (
        labelled_impressions(tables)
        .join(
            tables["ads"].select("ad_id", F.col("category_id").alias("ad_category_id")),
            "ad_id",
        )
        .join(
            tables["searches"].select(
                "search_id", F.col("category_id").alias("search_category_id")
            ),
            "search_id",
        )
    )
    category_window = Window.partitionBy("search_category_id")
    baseline_ctr = F.sum("clicks").over(category_window) / F.sum("shown").over(
        category_window
    )
    return count_impressions_by(
        impressions, "search_category_id", "ad_category_id"
    ).withColumns(
        {"click_rate": click_rate(), "lift": F.try_divide(click_rate(), baseline_ctr)}
    )


def top_ads_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each category's most clicked ads with their share of its clicks, breaking ties by ad ID."""
    tables = Tables(spark, data_dir)
    clicked_ads = count_impressions_by(labelled_impressions(tables), "ad_id").where(
        F.col("clicks") > 0
    )
    ads = materialize(clicked_ads.join(categorised_ads(tables), "ad_id"))
    # Spark applies the top-N limit within each task before this window's shuffle. A window sum would disable that
    # optimization and send all ads of a category to one task, so the category totals are joined instead.
    rank_window = Window.partitionBy("category_id").orderBy(F.desc("clicks"), "ad_id")
    top_ads = ads.withColumn("ad_rank", F.row_number().over(rank_window)).where(
        F.col("ad_rank") <= count
    )
    category_totals = ads.groupBy("category_id").agg(
        F.sum("clicks").alias("category_clicks")
    )
    return top_ads.join(category_totals, "category_id").select(
        "category_id",
        "ad_rank",
        "ad_id",
        "shown",
        "clicks",
        click_rate("category_clicks").alias("click_share"),
    )


def cluster_ads_by_clicks(
    spark: SparkSession, data_dir: str, tiers: int = 5
) -> DataFrame:
    """Cluster all ads with contextual impressions into ascending tiers using k-means on their total clicks."""
    impressions = contextual_impressions(Tables(spark, data_dir)).where(
        F.col("ad_id").isNotNull()
    )
    ads = materialize(count_impressions_by(impressions, "ad_id").drop("shown"))
    return fit_kmeans(ads, ["clicks"], tiers).label(ads)


def click_to_phone_funnel(
    spark: SparkSession, data_dir: str, within_minutes: float = 60
) -> DataFrame:
    """Count clicks followed by an ad view or phone request within the time window, per ad category and position."""
    tables = Tables(spark, data_dir)
    searches = tables["searches"].select("search_id", "user_id", "search_ts").dropna()
    clicks = materialize(
        contextual_impressions(tables)
        .where(is_clicked())
        .join(tables["ads"].select("ad_id", "category_id"), "ad_id")
        .join(searches, "search_id")
        .select("user_id", "ad_id", "search_ts", "category_id", "position")
    )
    visits, phone_requests = activity_events(tables)
    steps = {"viewed": visits, "phoned": phone_requests}
    return (
        flag_following_events(
            clicks,
            "search_ts",
            ["user_id", "ad_id"],
            steps,
            timedelta(minutes=within_minutes),
        )
        .groupBy("category_id", "position")
        .agg(
            F.count("*").alias("clicks"),
            *(F.count_if(step).alias(step) for step in steps)
        )
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of historical CTR and price for clicked and unclicked impressions."""
    tables = Tables(spark, data_dir)
    prices = tables["ads"].select("ad_id", parse_decimal(F.col("price")).alias("price"))
    impressions = labelled_impressions(tables).join(prices, "ad_id")
    return approx_quantiles(
        impressions, ["hist_ctr", "price"], ["is_click"], percentiles
    )


def approx_heavy_ads(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find ads with at least ``min_share`` of all impressions. May include false positives above half that share."""
    return heavy_hitters(Tables(spark, data_dir)["impressions"], "ad_id", min_share)
