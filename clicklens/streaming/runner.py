"""Helpers for reading logs as streams and running checkpointed, resumable streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clicklens.session import default_settings
from clicklens.sources.tables import COLUMNS, Tables, to_ddl

DEFAULT_FILES_PER_BATCH = 1_000
# By default Spark ignores files more than a week older than the newest one, which would drop late-arriving data.
MAX_FILE_AGE = "36500d"
FAILURE_CHECK_SECONDS = 1

# State retained for late data can outgrow memory, so RocksDB keeps it on disk. Session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_log_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from the ``<name>.parquet`` directory using the table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(to_ddl(COLUMNS[name])).parquet(
        Tables(spark, landing_dir).path(name)
    )


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    interval: str | None,
) -> None:
    """Run named queries over all available data or, given a trigger ``interval`` such as "1 minute", until one stops.

    Checkpoints are stored under ``output_dir`` so that progress and results are kept, moved and restored together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        with default_settings(spark, STATE_STORE_CONF):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{output_dir}/checkpoints/{name}"
                    )
                )
        should_stop = any if interval else all
        while not should_stop(
            [query.awaitTermination(FAILURE_CHECK_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()
