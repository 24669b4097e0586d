"""Streaming enrichment jobs that append to tables with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import is_clicked, is_contextual_ad
from clicklens.models.logistic import LogisticModel
from clicklens.operators.joins import union_all
from clicklens.sources.csv_files import as_predictions, read_predictions
from clicklens.sources.tables import Tables, to_ddl
from clicklens.storage import Scratch, SharedPath, create_small_dataframe
from clicklens.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_log_stream,
    run_streams,
)

CLICK_COLUMNS = {
    "impression_id": "bigint",
    "search_id": "bigint",
    "ad_id": "bigint",
    "position": "int",
}
SEARCH_COLUMNS = {
    "user_id": "bigint",
    "search_ts": "timestamp_ntz",
    "search_category_id": "bigint",
    "is_logged_on": "int",
}


def score_impression_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    model_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score streaming contextual ad impressions with a saved logistic model and write CSV to ``predictions``."""
    contextual_ads = Tables(spark, data_dir)["ads"].where(is_contextual_ad())
    impressions = read_log_stream(
        spark, landing_dir, "scoring_impressions", files_per_batch
    )
    scored = LogisticModel.load(spark, model_dir).score(
        impressions.join(contextual_ads, "ad_id", "left_semi")
    )
    path = f"{output_dir}/predictions"
    writer = (
        as_predictions(scored).writeStream.format("csv").options(path=path, header=True)
    )
    run_streams(spark, {"predictions": writer}, output_dir, interval)
    return read_predictions(spark, path)


class ClickSearchJoinTable:
    """An append-only table of clicks joined to searches, plus pending clicks that arrived before their search.

    Each micro-batch makes a single write to its own partition, then commits it with a marker file. A click is written
    as 'joined' if its search has arrived, or else as 'waiting' and again in a later batch as 'released'. Committed
    data is never rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = SharedPath(spark, f"{output_dir}/clicks_with_searches")

    def read(self) -> DataFrame:
        """Return the joined clicks from all committed batches."""
        return self._read("joined", "released")

    def add_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Join new and pending clicks to the batch's searches. Skip the write if the batch is already committed."""
        with Scratch() as scratch:
            # Replayed batches must be evaluated too, because evaluation is what advances the state store.
            batch_df = scratch.store(updates)
            marker = self._folder / f"commits/{batch_id}"
            if marker.exists():
                return
            searches = batch_df.where("has_arrived").selectExpr(
                "search_id", *SEARCH_COLUMNS, "'joined' AS status"
            )
            new_clicks = batch_df.where("impression_id IS NOT NULL").select(
                *CLICK_COLUMNS
            )
            unreleased_searches = searches.join(
                self._read("released"), "search_id", "left_anti"
            )
            released = (
                self._read("waiting")
                .select(*CLICK_COLUMNS)
                .join(unreleased_searches, "search_id")
            )
            dfs = [
                new_clicks.join(searches, "search_id", "left"),
                released.withColumn("status", F.lit("released")),
            ]
            writer = union_all(dfs).fillna("waiting", "status").write
            writer.parquet(
                f"{self._folder}/rows/batch={batch_id}",
                mode="overwrite",
                partitionBy="status",
            )
        marker.commit_text("")

    def _read(self, *statuses: str) -> DataFrame:
        columns = CLICK_COLUMNS | SEARCH_COLUMNS
        committed_ids = [
            int(name)
            for name in (self._folder / "commits").entry_names()
            if name.isdigit()
        ]
        if not committed_ids:
            return create_small_dataframe(self._spark, [], to_ddl(columns))
        schema = f"{to_ddl(columns)}, batch bigint, status string"
        df = self._spark.read.schema(schema).parquet(f"{self._folder}/rows")
        return df.where(
            (F.col("batch") <= max(committed_ids)) & F.col("status").isin(*statuses)
        ).select(*columns)


def join_clicks_with_searches(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Join the click stream to the search stream, regardless of arrival order or lateness.

    A stream-stream join would send all clicks for a hot search id to one task. To avoid this skew, a streaming
    aggregation keeps one state row per search id, which every click updates. Clicks are partially aggregated before
    the shuffle, and the state update re-emits the search into the micro-batch, where a regular batch join is used.
    """
    impressions, searches = (
        read_log_stream(spark, landing_dir, log, files_per_batch)
        for log in ("impressions", "searches")
    )
    clicks = impressions.where(is_clicked() & F.col("search_id").isNotNull())
    searches = searches.withColumnRenamed("category_id", "search_category_id")
    click_keys = clicks.select("search_id", F.lit(True).alias("is_clicked"))
    events = union_all(
        [
            click_keys,
            searches.select(
                "search_id", *SEARCH_COLUMNS, F.lit(True).alias("has_arrived")
            ),
        ]
    )
    state = events.groupBy("search_id").agg(
        *(F.max(name).alias(name) for name in events.columns[1:])
    )
    updates = union_all(
        [clicks.select(*CLICK_COLUMNS), state.where("is_clicked AND has_arrived")]
    )
    table = ClickSearchJoinTable(spark, output_dir)
    writer = updates.writeStream.outputMode("update").foreachBatch(table.add_batch)
    run_streams(spark, {"clicks_with_searches": writer}, output_dir, interval)
    return table.read()
