"""Joins that handle skewed keys.

A plain join of a log to a lookup table needs no special handling: adaptive query execution (AQE) broadcasts the table
if it is small and otherwise splits the log's skewed partitions. This module covers the cases AQE cannot handle.
"""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.members import all_not_null
from clicklens.functions.numbers import total
from clicklens.session import default_settings, task_count
from clicklens.storage import create_small_dataframe

TILES_PER_TASK = 4
MAX_TILES = 400_000
# Tile sizes in output rows. Below SMALL_TILE, splitting is not worthwhile; above LARGE_TILE, the join uses extra tasks.
SMALL_TILE = 5_000
LARGE_TILE = 10_000_000

# A key is hot if its rows exceed one salt bucket. Sampling SAMPLED_ROWS_PER_SALT rows per bucket detects such keys.
ROWS_PER_PIECE = 100_000
SAMPLED_ROWS_PER_SALT = 100
MAX_HOT_KEYS = 100_000

# Approximate number of lookup table rows in each task's hash table.
HASHED_ROWS_PER_TASK = 500_000
_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefer_hash_joins(largest_lookup_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that prefers shuffled hash joins for tables up to the size of ``largest_lookup_df``.

    AQE uses a hash join if all of a table's partitions are small and otherwise falls back to a sort-merge join. It also
    splits the log's skewed partitions at a lower threshold. Explicit session settings are not overridden.
    """
    spark = largest_lookup_df.sparkSession
    settings = dict(_HASH_JOIN_SETTINGS)
    if (
        num_tasks := math.ceil(largest_lookup_df.count() / HASHED_ROWS_PER_TASK)
    ) > task_count(spark):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_tasks
        )
    return default_settings(spark, settings)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary grouped by the join keys. Null keys never match.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but a plain join would reuse the
    summary's partitioning. Null-safe equality hashes the keys differently, which forces the required shuffle on the
    summary side.
    """
    key_aliases = {key: f"_summary_{key}" for key in on}
    aliased_df = summary_df.where(all_not_null(on)).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(aliased_df, join_conditions, how).drop(*key_aliases.values())


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a small, static DataFrame of hot keys, including null, with their salt bucket counts in ``_pieces``.

    The counts are estimated from a sample, so they may determine partitioning but must never affect results.
    """
    sample_fraction = min(SAMPLED_ROWS_PER_SALT / ROWS_PER_PIECE, 1.0)
    salt_count = F.ceil(F.count("*") / (sample_fraction * ROWS_PER_PIECE)).alias(
        "_pieces"
    )
    hot_keys_df = (
        df.select(*on)
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(*on)
        .agg(salt_count)
        .where("_pieces > 1")
    )
    top_keys = hot_keys_df.orderBy(F.desc("_pieces")).limit(MAX_HOT_KEYS).collect()
    return create_small_dataframe(df.sparkSession, top_keys, hot_keys_df.schema.toDDL())


def with_salt(
    df: DataFrame, on: str, hot_keys_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the salt column ``_piece``: a hash bucket of ``by`` for keys from :func:`find_hot_keys`, otherwise 0."""
    return _with_salt_count(df, on, hot_keys_df).select(
        *df.columns, F.pmod(F.xxhash64(*by), "_pieces").alias("_piece")
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: str, hot_keys_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to ``table``, salting the keys from :func:`find_hot_keys` with a hash of the ``by`` columns.

    AQE splits a partition only once it reaches hundreds of compressed megabytes, and sorting that many narrow rows
    takes several times as much memory.
    """
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias(
        "_piece"
    )
    replicated_df = _with_salt_count(table, on, hot_keys_df).select(
        *table.columns, exploded_salt
    )
    return (
        with_salt(df, on, hot_keys_df, by)
        .join(replicated_df, [on, "_piece"], "left")
        .drop("_piece")
    )


def _with_salt_count(df: DataFrame, on: str, hot_keys_df: DataFrame) -> DataFrame:
    salt_counts_df = F.broadcast(hot_keys_df.withColumnRenamed(on, "_busy"))
    return df.join(salt_counts_df, F.col(on).eqNullSafe(F.col("_busy")), "left").fillna(
        1, "_pieces"
    )


def merge_with_suffixes(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Run :func:`join_many_to_many`, putting the join key first and adding suffixes to other overlapping columns."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    merged_df = join_many_to_many(left, right, on)
    return merged_df.select(on, *(name for name in merged_df.columns if name != on))


def join_many_to_many(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join two DataFrames that both have duplicate keys, balancing the output across tasks.

    Both inputs are read twice, so materialize expensive ones first.
    """
    return _tiled_join(
        left, right.withColumnRenamed(on, "_right_key"), on, "_right_key", "inner"
    ).drop("_right_key")


def full_outer_join(
    left: DataFrame, right: DataFrame, on: str, suffix: str = "_right"
) -> DataFrame:
    """Run a full outer join that keeps both keys, adding ``suffix`` to overlapping right columns, including the key.

    Both sides may have duplicate keys. An unmatched or null-key row appears once, with nulls for the other side.
    """
    right = right.withColumnsRenamed(
        {name: name + suffix for name in right.columns if name in left.columns}
    )
    return _tiled_join(left, right, on, on + suffix, "full")


def _tiled_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str
) -> DataFrame:
    """Run a fragment-and-replicate join that partitions each hot key's output into a grid of tiles.

    AQE detects skew from input bytes, so it misses keys with few input rows but high fan-out, and it cannot split a
    full outer join at all. Here each left row of a hot key is assigned to one row of the key's grid and each right row
    to one column, so every match is produced in exactly one tile. All other keys use a single tile.
    """
    key_sizes_df = _count_output_per_key(
        left.select(left_key), right.select(right_key), keeps_null_keys=how == "full"
    )
    grids_df, num_tasks = _plan_grids(key_sizes_df)
    tiled_left = _replicate_to_tiles(
        left, left_key, grids_df, "left", own="row", other="column"
    )
    tiled_right = _replicate_to_tiles(
        right, right_key, grids_df, "right", own="column", other="row"
    )
    left_join_cols = [left_key, "_left_row", "_left_column"]
    right_join_cols = [right_key, "_right_row", "_right_column"]
    joined_df = tiled_left.repartition(num_tasks, *left_join_cols).join(
        tiled_right.repartition(num_tasks, *right_join_cols),
        [
            F.col(left_col) == F.col(right_col)
            for left_col, right_col in zip(left_join_cols, right_join_cols, strict=True)
        ],
        how,
    )
    if how == "full":
        # Drop spurious unmatched rows: a tile can be empty on one side even though its key matches in other tiles.
        is_matched = F.col(left_key).isNotNull() & F.col(right_key).isNotNull()
        joined_df = joined_df.where(
            is_matched
            | ~F.coalesce("_left_has_partners", "_right_has_partners", F.lit(False))
        )
    return joined_df.select(*left.columns, *right.columns)


def _count_output_per_key(
    left_keys_df: DataFrame, right_keys_df: DataFrame, keeps_null_keys: bool
) -> DataFrame:
    """Count each key's input rows (``lefts``, ``rights``) and ``output`` rows: their product, or sum if unmatched."""
    tagged_dfs = [
        keys_df.toDF("key").withColumn("is_left", F.lit(is_left))
        for keys_df, is_left in ((left_keys_df, True), (right_keys_df, False))
    ]
    left_count = F.col("lefts").cast("double")
    right_count = F.col("rights")
    return (
        union_all(tagged_dfs)
        .where(F.col("key").isNotNull() | F.lit(keeps_null_keys))
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .withColumn(
            "has_partners", F.col("key").isNotNull() & (left_count * right_count > 0)
        )
        .withColumn(
            "output",
            F.when(F.col("has_partners"), left_count * right_count).otherwise(
                left_count + right_count
            ),
        )
    )


def _plan_grids(key_sizes_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the grid dimensions for each key whose output exceeds one tile, and the number of tasks for the join."""
    spark = key_sizes_df.sparkSession
    total_output = total("output")
    balanced_size = total_output / (TILES_PER_TASK * task_count(spark))
    # Fewer than MAX_TILES keys can each exceed 1 / MAX_TILES of the output, which bounds the rows sent to the driver.
    tile_size = F.greatest(
        F.least(balanced_size, F.lit(LARGE_TILE)),
        F.lit(SMALL_TILE),
        total_output / MAX_TILES,
    )
    summary_df = key_sizes_df.agg(
        tile_size.alias("tile"), total_output.alias("all_output")
    )
    hot_keys = key_sizes_df.where(F.col("output") > summary_df.select("tile").scalar())
    # Collect in a single action so that all three uses of key_sizes_df reuse one shuffle.
    summary, *hot_keys = sorted(
        union_all([summary_df, hot_keys]).collect(), key=lambda row: row.tile is None
    )

    grids = []
    for hot_key in hot_keys:
        num_tiles = math.ceil(hot_key.output / summary.tile)
        # Square tiles minimize row replication.
        grid_rows = min(
            num_tiles,
            max(
                1, round(math.sqrt(num_tiles * hot_key.lefts / max(hot_key.rights, 1)))
            ),
        )
        shape = (
            (grid_rows, math.ceil(num_tiles / grid_rows))
            if hot_key.has_partners
            else (num_tiles, num_tiles)
        )
        grids.append((hot_key.key, hot_key.has_partners, *shape))
    schema = f"_key {dict(key_sizes_df.dtypes)['key']}, _has_partners boolean, _rows int, _columns int"
    return create_small_dataframe(spark, grids, schema), max(
        2, round(summary.all_output / summary.tile / TILES_PER_TASK)
    )


def _replicate_to_tiles(
    df: DataFrame, key: str, grids_df: DataFrame, side: str, own: str, other: str
) -> DataFrame:
    """Hash each row to one index on the ``own`` grid axis and replicate it along the ``other`` axis."""

    def axis_size(axis: str) -> Column:
        return F.coalesce(f"_{axis}s", F.lit(1))

    # Hashing a row id distributes even duplicate rows. Sorting first keeps the ids deterministic across task retries.
    indexed_df = df.sortWithinPartitions(*df.columns).withColumn(
        "_turn", F.monotonically_increasing_id()
    )
    num_replicas = F.when(F.col("_has_partners"), axis_size(other)).otherwise(1)
    return indexed_df.join(
        F.broadcast(grids_df), F.col(key).eqNullSafe(F.col("_key")), "left"
    ).select(
        *df.columns,
        F.pmod(F.xxhash64("_turn"), axis_size(own)).cast("int").alias(f"_{side}_{own}"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(f"_{side}_{other}"),
        F.col("_has_partners").alias(f"_{side}_has_partners"),
    )
