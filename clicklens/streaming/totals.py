"""Incremental log aggregates. Each job is resumable and counts every row exactly once, however late it arrives.

The streaming jobs process all available data in ``landing_dir`` or, given an ``interval``, run until stopped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import is_contextual_impression, is_labelled
from clicklens.functions.times import truncate_to_hour, parse_time
from clicklens.operators.joins import union_all
from clicklens.plans.inputs import categorised_ads, count_impressions_by
from clicklens.sources.merged_table import COUNT, LATEST_TIME, MergedTable
from clicklens.sources.tables import Tables
from clicklens.storage import Scratch, store
from clicklens.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_log_stream,
    run_streams,
)

USER_SHARDS = 16
# Sentinel shard for rows with a null date; no valid date has this epoch day.
UNDATED_SHARD = 1 << 40


def click_totals_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the target table of :func:`maintain_click_totals`."""
    key = {"category_id": "bigint", "position": "int", "parent_category_id": "bigint"}
    return MergedTable(
        spark,
        f"{output_dir}/click_totals",
        key,
        {"shown": COUNT, "clicks": COUNT},
        shard=F.lit(0),
    )


def user_activity_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the target table of :func:`maintain_user_activity`."""
    aggregates = {
        "view_count": COUNT,
        "phone_count": COUNT,
        "last_activity_ts": LATEST_TIME,
    }
    shard = F.pmod(F.xxhash64("user_id"), USER_SHARDS)
    return MergedTable(
        spark, f"{output_dir}/user_activity", {"user_id": "bigint"}, aggregates, shard
    )


def hourly_visits_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the target table of :func:`maintain_hourly_visits`."""
    aggregates = {"view_count": COUNT, "user_count": COUNT}
    shard = F.year("hour_start")
    return MergedTable(
        spark,
        f"{output_dir}/hourly_visits",
        {"hour_start": "timestamp_ntz"},
        aggregates,
        shard,
    )


def daily_clicks_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the target table of :func:`load_daily_clicks`, sharded by day."""
    key = {"search_date": "date", "search_category_id": "bigint", "position": "int"}
    shard = F.coalesce(F.unix_date("search_date"), F.lit(UNDATED_SHARD))
    return MergedTable(
        spark,
        f"{output_dir}/daily_clicks",
        key,
        {"shown": COUNT, "clicks": COUNT},
        shard,
    )


def maintain_click_totals(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update contextual impression and click counts per ad category and position from the impression stream.

    Each batch is pre-aggregated by ad before joining to the ads in ``data_dir``, so a hot ad does not skew the join.
    """
    table = click_totals_table(spark, output_dir)
    ads = categorised_ads(Tables(spark, data_dir))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            count_impressions_by(batch_df, "ad_id", "position").join(ads, "ad_id"),
            batch_id,
        )

    impressions = read_log_stream(
        spark, landing_dir, "impressions", files_per_batch
    ).where(is_contextual_impression())
    writer = impressions.select(
        "ad_id", "position", "is_click"
    ).writeStream.foreachBatch(merge_batch)
    run_streams(spark, {"click_totals": writer}, output_dir, interval)
    return table.read()


def maintain_user_activity(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's page views, phone requests and latest activity as the two activity logs stream in."""

    def read_log(log_name: str, date_column: str, count_column: str) -> DataFrame:
        return read_log_stream(spark, landing_dir, log_name, files_per_batch).select(
            "user_id",
            F.lit(1).alias(count_column),
            parse_time(F.col(date_column)).alias("last_activity_ts"),
        )

    logs = [
        read_log("visits", "view_date", "view_count"),
        read_log("phone_requests", "request_date", "phone_count"),
    ]
    updates = (
        union_all(logs)
        .where(F.col("user_id").isNotNull())
        .fillna(0, ["view_count", "phone_count"])
    )
    table = user_activity_table(spark, output_dir)
    run_streams(
        spark,
        {"user_activity": updates.writeStream.foreachBatch(table.merge)},
        output_dir,
        interval,
    )
    return table.read()


def maintain_hourly_visits(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact counts of distinct page views and viewers per calendar hour, handling duplicate and late visits.

    Visits without a parseable date go to the ``quarantined_visits`` table. There is no watermark, so the on-disk
    streaming state grows with the log.
    """
    visits = read_log_stream(spark, landing_dir, "visits", files_per_batch)
    parsed_visits = visits.withColumn("view_ts", parse_time(F.col("view_date")))
    has_valid_ts = F.col("view_ts").isNotNull()
    updates = _deduplicate_views_and_viewers(parsed_visits.where(has_valid_ts)).select(
        truncate_to_hour(F.col("view_ts")).alias("hour_start"),
        F.col("is_view").cast("int").alias("view_count"),
        (~F.col("is_view")).cast("int").alias("user_count"),
    )
    invalid_visits = parsed_visits.where(~has_valid_ts).select(*visits.columns)

    table = hourly_visits_table(spark, output_dir)
    quarantine_path = Tables(spark, output_dir).path("quarantined_visits")
    writers = {
        "hourly_visits": updates.writeStream.foreachBatch(table.merge),
        "quarantined_visits": invalid_visits.writeStream.format("parquet").option(
            "path", quarantine_path
        ),
    }
    run_streams(spark, writers, output_dir, interval)
    return table.read()


def _deduplicate_views_and_viewers(visits: DataFrame) -> DataFrame:
    """Emit one row per distinct view (``is_view``: user, ad and second) and per distinct viewer (user and hour)."""
    is_view = F.col("is_view")
    hour = truncate_to_hour(F.col("view_ts"))
    dedup_keys = _deduplicate_within_batches(
        visits.withColumn("is_view", F.explode(F.lit([True, False])))
        .where(is_view | F.col("user_id").isNotNull())
        .select(
            "is_view",
            "user_id",
            F.when(is_view, F.col("ad_id")).alias("ad_id"),
            F.when(is_view, F.col("view_ts")).otherwise(hour).alias("view_ts"),
        )
    )
    return dedup_keys.dropDuplicates()


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side combine, so all duplicates of a heavily repeated row would go to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def load_daily_clicks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    impressions: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load counts of labelled contextual impressions per search date, category and position.

    Late rows update the date of their search, and unaffected dates are not rewritten. Processed impression ids are
    stored alongside the table, so loads are idempotent and may overlap or arrive out of order. ``impressions``
    defaults to the full stored log.
    """
    tables = Tables(spark, data_dir)
    table = daily_clicks_table(spark, output_dir)
    source = (tables["impressions"] if impressions is None else impressions).where(
        is_contextual_impression() & is_labelled()
    )
    batch_id = (table.last_batch or 0) + 1
    # Ids count as processed only once the table commits their batch; ids from an interrupted attempt are overwritten.
    *committed_id_paths, current_id_path = (
        f"{output_dir}/counted_ids/{i}" for i in range(1, batch_id + 1)
    )
    if committed_id_paths:
        processed_ids = spark.read.schema("impression_id bigint").parquet(
            *committed_id_paths
        )
        source = source.join(
            _filter_to_key_range(processed_ids, source, "impression_id"),
            "impression_id",
            "left_anti",
        )
    with Scratch() as scratch:
        new_rows = scratch.store(
            source.select("impression_id", "search_id", "position", "is_click")
        )
        if not new_rows.isEmpty():
            store(
                new_rows.select("impression_id").sortWithinPartitions("impression_id"),
                current_id_path,
            )
            searches = _filter_to_key_range(
                tables["searches"], new_rows, "search_id"
            ).selectExpr(
                "search_id",
                "date(search_ts) AS search_date",
                "category_id AS search_category_id",
            )
            table.merge(
                count_impressions_by(new_rows, "search_id", "position").join(
                    searches, "search_id", "left"
                ),
                batch_id,
            )
    return table.read()


def _filter_to_key_range(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the key range of ``batch_df``. Ids increase in arrival order, so scans can skip most files."""
    return df.where(F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first()))
