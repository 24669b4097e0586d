"""User sessionization and per-user ad recommendations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import is_clicked, is_contextual_ad, is_labelled
from clicklens.functions.numbers import fraction_sort_key
from clicklens.functions.times import truncate_to_second
from clicklens.operators.joins import join_summary, union_all
from clicklens.operators.ordering import running_totals
from clicklens.operators.timelines import sessionize
from clicklens.plans.features import activity_events
from clicklens.plans.inputs import contextual_impressions, count_impressions_by
from clicklens.sources.tables import Tables
from clicklens.storage import materialize

# Pseudo-counts that smooth each ad's CTR, so that an ad with few impressions does not rank first by chance.
PRIOR_CLICKS = 1
PRIOR_IMPRESSIONS = 20

SESSION_COUNTS = ("search_count", "view_count", "phone_count", "shown", "clicks")


def user_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1_800
) -> DataFrame:
    """Sessionize each user's searches, page views and phone requests, counting contextual impressions and clicks.

    A session ends only after more than ``gap_seconds`` of inactivity. Events without a user id or a parseable
    timestamp are dropped.
    """
    tables = Tables(spark, data_dir)
    searches = tables["searches"].join(
        count_impressions_by(contextual_impressions(tables), "search_id"),
        "search_id",
        "left",
    )
    logs = [
        searches.withColumn("event_ts", truncate_to_second(F.col("search_ts"))),
        *activity_events(tables),
    ]
    events = union_all(
        log.withColumn(column, F.lit(1))
        for log, column in zip(logs, SESSION_COUNTS, strict=False)
    )
    return sessionize(
        events.fillna(0, SESSION_COUNTS),
        "user_id",
        "event_ts",
        SESSION_COUNTS,
        gap_seconds,
    )


def target_ads_to_users(
    spark: SparkSession, data_dir: str, ads_per_user: int = 5
) -> DataFrame:
    """Return the top contextual ads for each known user, excluding ads they have already clicked.

    An ad's score is its smoothed CTR times its category's share of the user's searches; the lowest ad id breaks ties.
    Ads within a category rank the same for every user, so users need not be joined to every ad in their categories.
    Candidates are limited to the top ``ads_per_user`` per category, plus one for each ad the user has clicked in it.
    """
    tables = Tables(spark, data_dir)
    ads = tables["ads"].where(is_contextual_ad()).select("ad_id", "category_id")
    impressions = tables["impressions"].where(is_labelled())
    searches = tables["searches"]
    smoothed_clicks = F.col("clicks") + PRIOR_CLICKS
    smoothed_impressions = F.col("shown") + PRIOR_IMPRESSIONS
    ad_stats = count_impressions_by(impressions, "ad_id").join(ads, "ad_id")
    ctr_order = [
        fraction_sort_key(smoothed_clicks, smoothed_impressions).desc(),
        "ad_id",
    ]
    ranked_ads = running_totals(
        ad_stats, ctr_order, {"place": F.lit(1)}, by=["category_id"]
    )

    user_clicks = impressions.where(is_clicked()).join(
        searches.select("search_id", "user_id"), "search_id"
    )
    clicked = materialize(
        user_clicks.join(ads, "ad_id")
        .select("user_id", "category_id", "ad_id")
        .distinct()
    )
    # Both windows process a bounded number of rows per user and category, regardless of the user's search count.
    user_window = Window.partitionBy("user_id")
    interests = (
        searches.groupBy("user_id", "category_id")
        .agg(F.count("*").alias("searches"))
        .withColumn("all_searches", F.sum("searches").over(user_window))
        .join(tables["users"], "user_id", "left_semi")
    )
    candidate_ranks = F.explode(
        F.sequence(F.lit(1), ads_per_user + F.zeroifnull("count"))
    )
    score_sort_key = fraction_sort_key(
        F.col("searches").cast("decimal(19, 0)") * smoothed_clicks, smoothed_impressions
    )
    return (
        join_summary(
            interests,
            clicked.groupBy("user_id", "category_id").count(),
            ["user_id", "category_id"],
            "left",
        )
        .withColumn("place", candidate_ranks)
        .join(ranked_ads, ["category_id", "place"])
        .join(clicked, ["user_id", "ad_id"], "left_anti")
        .withColumn(
            "ad_rank",
            F.row_number().over(user_window.orderBy(score_sort_key.desc(), "ad_id")),
        )
        .where(F.col("ad_rank") <= ads_per_user)
        .withColumn(
            "score",
            F.col("searches")
            / F.col("all_searches")
            * smoothed_clicks
            / smoothed_impressions,
        )
        .select("user_id", "ad_rank", "ad_id", "category_id", "score")
    )
