"""Data quality checks to run on the stored tables before reporting or modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import (
    is_contextual_impression,
    is_contextual_ad,
    is_labelled,
)
from clicklens.operators.joins import (
    find_hot_keys,
    salted_join,
    join_summary,
    union_all,
)
from clicklens.operators.profiling import count_orphans
from clicklens.operators.sampling import complement
from clicklens.session import run_concurrently
from clicklens.sources.tables import Tables
from clicklens.storage import store

# (table, foreign key column, referenced table). The key column has the same name in both tables.
FOREIGN_KEYS = (
    ("impressions", "search_id", "searches"),
    ("impressions", "ad_id", "ads"),
    ("scoring_impressions", "search_id", "searches"),
    ("scoring_impressions", "ad_id", "ads"),
    ("searches", "user_id", "users"),
    ("searches", "location_id", "locations"),
    ("searches", "category_id", "categories"),
    ("ads", "category_id", "categories"),
    ("ads", "location_id", "locations"),
    ("visits", "user_id", "users"),
    ("phone_requests", "user_id", "users"),
)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each extract or model join would drop because of null or orphaned foreign keys."""
    tables = Tables(spark, data_dir)
    return union_all(
        count_orphans(tables[table], column, tables[referenced_table]).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, referenced_table in FOREIGN_KEYS
    )


def validate_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate contextual impressions and write them to ``sound_impressions`` or ``quarantined_impressions``.

    Returns the id of each rejected row with its first failed check. If a required column is missing from an input
    table or has the wrong type, the job fails before anything is written.
    """
    tables = Tables(spark, data_dir)
    target = Tables.for_output(spark, output_dir)
    impressions = tables.checked("impressions").where(is_contextual_impression())
    users = tables.checked("users", ["user_id"]).withColumn("has_user", F.lit(True))
    searches = tables.checked("searches", ["search_id", "user_id"]).withColumn(
        "has_search", F.lit(True)
    )
    ads = tables.checked("ads", ["ad_id", "is_context"]).withColumn(
        "has_ad", F.lit(True)
    )

    dedup_columns = [name for name in impressions.columns if name != "impression_id"]
    duplicate_groups = (
        impressions.groupBy(*dedup_columns)
        .agg(F.min("impression_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    checks = {
        "bad_label": is_labelled(),
        "bad_ctr": F.col("hist_ctr").between(0, 1),
        "no_position": F.col("position").isNotNull(),
        "unknown_search": F.col("has_search"),
        "unknown_user": F.col("has_user"),
        "unknown_ad": F.col("has_ad"),
        "not_context_ad": is_contextual_ad(),
        "repeat": F.col("impression_id") == F.coalesce("first_id", "impression_id"),
    }
    reason = F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
    join_inputs = [
        (impressions, ["ad_id"]),
        (impressions, ["search_id"]),
        (searches, ["user_id"]),
    ]
    hot_ad_ids, hot_search_ids, hot_user_ids = run_concurrently(
        spark, lambda args: find_hot_keys(*args), join_inputs
    )
    searches = salted_join(searches, users, "user_id", hot_user_ids, ["search_id"])
    joined = join_summary(impressions, duplicate_groups, dedup_columns, "left")
    joined = salted_join(joined, ads, "ad_id", hot_ad_ids, ["impression_id"])
    joined = salted_join(
        joined, searches, "search_id", hot_search_ids, ["impression_id"]
    )
    rejected = joined.select(*impressions.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    quarantined = store(rejected, target.path("quarantined_impressions"))
    store(
        complement(impressions, quarantined, "impression_id"),
        target.path("sound_impressions"),
    )
    return quarantined.select("impression_id", "reason")
