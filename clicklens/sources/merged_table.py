"""A keyed Parquet table with exactly-once upserts, tracked by batch ID."""

import json
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.tables import to_ddl
from clicklens.storage import SharedPath, create_small_dataframe

# Compact pending changes once they reach this fraction of the affected shards' rows, or this many batches.
REWRITE_FRACTION = 0.1
MAX_WAITING_BATCHES = 50


class Measure(NamedTuple):
    """A value column's data type and the aggregate function that merges its existing and incoming values."""

    data_type: str
    combine: Callable[[str], Column]


COUNT = Measure("bigint", F.sum)
LATEST_TIME = Measure("timestamp_ntz", F.max)


class _Commit(NamedTuple):
    """Snapshot metadata: the merge count, each shard's active slot and the directories of pending changes."""

    merges: int
    slots: dict[int, int]
    waiting: list[str]


class MergedTable:
    """A table partitioned into shards (e.g. by day), where a merge rewrites only the affected shards.

    Each shard alternates between two directories, or slots. A merge writes to the inactive slots and then commits a
    small manifest of the active ones, so a failure before the commit leaves the table unchanged. Batches that are small
    relative to their shards are merged on read and compacted later, which keeps write cost proportional to batch size
    regardless of table size. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Mapping[str, str],
        values: Mapping[str, Measure],
        shard: Column,
    ):
        """``key`` maps the key columns to their data types.

        ``shard`` derives a non-null integer from the key. It is a partition column, so it must have low cardinality.
        """
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._key, self._values = key, values
        self._shard = shard.cast("bigint")

    @property
    def last_batch(self) -> int | None:
        """The ID of the latest committed batch, or None if there are no commits."""
        return max(
            (
                int(file.name.removesuffix(".json"))
                for file in (self._folder / "commits").files()
            ),
            default=None,
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result remains valid until two more merges have started."""
        commit = self._load_commit(self.last_batch)
        df = self._read([*_shard_folders(commit.slots, commit.slots), *commit.waiting])
        return self._combined(df) if commit.waiting else df

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, aggregating values for existing keys. Batches with a non-increasing ID are ignored."""
        last_batch_id = self.last_batch
        merge_count, slots, pending_dirs = self._load_commit(last_batch_id)

        # Write replayed batches too, because a stream's state only advances when the batch is evaluated.
        staging_dir = f"changes/{merge_count % (MAX_WAITING_BATCHES + 1)}"
        self._combined(changes_df).write.parquet(
            f"{self._folder}/{staging_dir}", mode="overwrite"
        )
        if last_batch_id is not None and batch_id <= last_batch_id:
            return

        pending_dirs = [*pending_dirs, staging_dir]
        pending_df = self._read(pending_dirs)
        change_counts = dict(pending_df.groupBy(self._shard).count().collect())
        base_df = self._read(_shard_folders(slots, change_counts))
        if (
            len(pending_dirs) >= MAX_WAITING_BATCHES
            or sum(change_counts.values()) >= REWRITE_FRACTION * base_df.count()
        ):
            inactive_slots = {shard: 1 - slots.get(shard, 1) for shard in change_counts}
            self._write(base_df.union(pending_df), inactive_slots)
            slots, pending_dirs = slots | inactive_slots, []
        self._commit_file(batch_id).commit_text(
            json.dumps(_Commit(merge_count + 1, slots, pending_dirs)._asdict())
        )

    def _commit_file(self, batch_id: int) -> SharedPath:
        return self._folder / f"commits/{batch_id}.json"

    def _load_commit(self, batch_id: int | None) -> _Commit:
        if batch_id is None:
            return _Commit(merges=0, slots={}, waiting=[])
        commit = _Commit(**json.loads(self._commit_file(batch_id).read_text()))
        return commit._replace(
            slots={int(shard): slot for shard, slot in commit.slots.items()}
        )

    def _read(self, subdirs: list[str]) -> DataFrame:
        schema = to_ddl(
            {
                **self._key,
                **{name: measure.data_type for name, measure in self._values.items()},
            }
        )
        if not subdirs:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{subdir}" for subdir in subdirs)
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            measure.combine(name).alias(name) for name, measure in self._values.items()
        ]
        return df.groupBy(*self._key).agg(*agg_exprs)

    def _write(self, df: DataFrame, slots: Mapping[int, int]) -> None:
        (
            self._combined(df)
            .withColumn("shard", self._shard)
            .withColumn(
                "slot",
                F.col("shard")
                .isin([shard for shard, slot in slots.items() if slot])
                .cast("int"),
            )
            # Rebalance so that a small shard is written as one file and a large shard is split across tasks.
            .hint("rebalance", "shard")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                f"{self._folder}/rows", mode="overwrite", partitionBy=["shard", "slot"]
            )
        )


def _shard_folders(slots: Mapping[int, int], shards: Iterable[int]) -> list[str]:
    return [
        f"rows/shard={shard}/slot={slots[shard]}" for shard in shards if shard in slots
    ]
