"""Operations that need a global ordering, implemented without moving all rows into a single partition."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicklens.sources.tables import quote_identifier
from clicklens.storage import materialize, create_small_dataframe

ALL_ROWS = -1

HISTOGRAM_BITS = 12
MAX_HISTOGRAM_ROWS = 1 << 20

# Up to this limit, the cheapest approach is to merge each partition's top rows in a single final task.
MAX_MERGED_LIMIT = 2_000

# Number of low bits in which monotonically_increasing_id stores a row's index within its partition.
ROW_INDEX_BITS = 33
MAX_BROADCAST_PARTITIONS = 1_000_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    grand_totals: str | None = None,
) -> DataFrame:
    """Add running sums of non-null values, up to and including the current row, within each ``by`` group.

    Each sum replaces any existing column of the same name. If set, ``grand_totals`` names an additional struct column
    that holds the totals for the row's whole group.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned by group and sort order,
    the window runs within each partition, and the group's sums from preceding partitions are added as offsets. The
    partitions are materialized because Spark would sample different range boundaries on each recomputation. Rows that
    tie on ``by`` and ``order_by`` stay in one partition, so pre-aggregate frequent ties to avoid skew.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *by)

    # Only a partition's first and last groups can span partitions, so offsets_df has at most two rows per partition.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", *by)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            join_key.alias("_part"),
            F.count("*").over(group_window).alias("_slices"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_earlier"),
            F.struct(
                *(
                    (F.sum(name).over(group_window) - F.col(name)).alias(name)
                    for name in totals
                )
            ).alias("_others"),
        )
        .where(F.col("_slices") > 1)
    )

    def sums_with_offset(window: WindowSpec, offset_col: str) -> list[Column]:
        return [
            (
                F.sum(value).over(window) + F.coalesce(f"{offset_col}.{name}", F.lit(0))
            ).alias(name)
            for name, value in totals.items()
        ]

    local_window = Window.partitionBy("_slice", *by)
    sum_exprs = sums_with_offset(
        local_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0),
        "_earlier",
    )
    if grand_totals:
        sum_exprs.append(
            F.struct(*sums_with_offset(local_window, "_others")).alias(grand_totals)
        )
    return (
        partitioned_df.repartitionById(
            max(len(partitioned_df.inputFiles()), 2), "_slice"
        )
        .join(F.broadcast(offsets_df), join_key == F.col("_part"), "left")
        .select(*(name for name in df.columns if name not in totals), *sum_exprs)
    )


def number_rows(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Prepend a column of consecutive row numbers from 1, following any existing sort order, without shuffling rows.

    A row's number is its position in its partition plus the row count of all preceding partitions. The positions are
    materialized with the rows, so the numbers are stable across downstream task retries.
    """
    materialized_df = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    indexed_df = materialized_df.withColumn(
        "_partition", F.shiftright("_id", ROW_INDEX_BITS)
    )
    row_number = F.col("_before") + F.col("_id") % (1 << ROW_INDEX_BITS) + 1
    offsets_df = _compute_partition_offsets(indexed_df.groupBy("_partition").count())
    return indexed_df.join(offsets_df, "_partition").select(
        row_number.alias(name), *df.columns
    )


def number_stored_rows(stored: DataFrame, name: str = "row_no") -> DataFrame:
    """Number a whole Parquet table like :func:`number_rows`, using file row indexes to avoid materializing a copy."""
    metadata = stored.metadataColumn("_metadata")
    indexed_df = stored.select(
        F.struct("*"), metadata.file_path, metadata.row_index
    ).toDF("_row", "_partition", "_index")
    joined_df = indexed_df.join(
        _compute_partition_offsets(indexed_df.groupBy("_partition").count()),
        "_partition",
    )
    return joined_df.selectExpr(
        f"_before + _index + 1 AS {quote_identifier(name)}", "_row.*"
    )


def _compute_partition_offsets(sizes_df: DataFrame) -> DataFrame:
    row_counts = dict(sorted(sizes_df.limit(MAX_BROADCAST_PARTITIONS + 1).collect()))
    if len(row_counts) > MAX_BROADCAST_PARTITIONS:
        end_offsets_df = running_totals(
            sizes_df, ["_partition"], {"_end": F.col("count")}
        )
        return end_offsets_df.selectExpr("_partition", "_end - count AS _before")
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0), strict=False)
    return F.broadcast(
        create_small_dataframe(
            sizes_df.sparkSession,
            offsets,
            f"_partition {sizes_df.dtypes[0][1]}, _before bigint",
        )
    )


class _Bucket(NamedTuple):
    low: int
    high: int
    size: int


class _RankSearch(NamedTuple):
    """Search state: the target is the ``rank``-th smallest value between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    rank: int


def find_values_at_ranks(
    df: DataFrame,
    value: Column,
    group: Column,
    select_ranks: Callable[[dict[Hashable, int]], Iterable[tuple[Hashable, int]]],
) -> dict[tuple[Hashable, int], int]:
    """Find the exact n-th smallest 64-bit ``value`` in each of a few groups, without sorting or shuffling rows.

    ``select_ranks`` receives the size of each group and returns the ``(group, rank)`` pairs to find. Ranks are 1-based.
    Each pass builds a histogram of the range containing a rank, narrowing that range by a factor of about 4,000.
    """
    values_df = df.select(group.alias("group"), value.cast("bigint").alias("value"))
    top_bits = F.shiftright("value", 64 - HISTOGRAM_BITS)
    histograms = _collect_histograms(
        values_df.select(F.col("group").alias("of"), top_bits.alias("bucket"), "value")
    )
    group_sizes = {
        group_key: sum(bucket.size for bucket in buckets)
        for group_key, buckets in histograms.items()
    }
    searches = {
        (group_key, rank): _narrow_search(histograms[group_key], rank)
        for group_key, rank in select_ranks(group_sizes)
    }

    while unresolved := [
        target for target, search in searches.items() if search.low < search.high
    ]:
        conditions, buckets = [], []
        for group_key, rank in unresolved:
            low, high, _ = searches[group_key, rank]
            conditions.append(
                F.col("group").eqNullSafe(group_key) & F.col("value").between(low, high)
            )
            shift = max(0, (high - low).bit_length() - HISTOGRAM_BITS)
            buckets.append(F.when(conditions[-1], F.shiftright("value", shift)))
        histograms = _collect_histograms(
            values_df.where(reduce(or_, conditions))
            .select(F.posexplode(F.array(*buckets)).alias("of", "bucket"), "value")
            .where(F.col("bucket").isNotNull())
        )
        for index, target in enumerate(unresolved):
            searches[target] = _narrow_search(histograms[index], searches[target].rank)
    return {target: search.low for target, search in searches.items()}


def _collect_histograms(bucketed_df: DataFrame) -> dict[Hashable, list[_Bucket]]:
    stats_df = (
        bucketed_df.groupBy("of", "bucket")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("bucket")
    )
    table = stats_df.limit(MAX_HISTOGRAM_ROWS + 1).toArrow()
    if len(table) > MAX_HISTOGRAM_ROWS:
        raise ValueError(
            "Too many groups to search by histogram; rank the rows with running_totals instead"
        )
    histograms = defaultdict(list)
    for histogram_key, *bucket in zip(*table.to_pydict().values(), strict=True):
        histograms[histogram_key].append(_Bucket(*bucket))
    return histograms


def _narrow_search(buckets: list[_Bucket], rank: int) -> _RankSearch:
    for low, high, size in sorted(buckets):
        if rank == 1:
            return _RankSearch(low, low, 1)
        if rank == size:
            return _RankSearch(high, high, 1)
        if 1 < rank < size:
            return _RankSearch(low, high, rank)
        rank -= size
    raise ValueError("A rank must lie between 1 and the size of its group")


def limit_by_key(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest unique integer keys, or all rows for ``ALL_ROWS``.

    A large limit is applied as a filter on the cutoff key, so the result stays distributed across the cluster.
    """
    if count == ALL_ROWS:
        return df
    if count < 0:
        raise ValueError(
            f"A row cap must be {ALL_ROWS} (all rows) or at least 0, got {count}"
        )
    if count <= MAX_MERGED_LIMIT:
        return df.orderBy(key).limit(count)
    cutoff_keys = find_values_at_ranks(
        df,
        F.col(key),
        F.lit(0),
        lambda sizes: [
            (group_key, count) for group_key, size in sizes.items() if size > count
        ],
    )
    return df.where(F.col(key) <= cutoff_keys[0, count]) if cutoff_keys else df
