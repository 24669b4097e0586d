"""Exact deduplication using most-significant-digit (MSD) radix partitioning on raw bytes instead of hashes."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.joins import union_all
from clicklens.storage import Scratch, materialize

# Bytes per radix digit. Most texts differ in the first; the rest are likely duplicates, so later digits are much wider.
INITIAL_DIGIT_BYTES = 256
DIGIT_GROWTH_FACTOR = 16
MAX_DIGIT_BYTES = 1 << 20


def collapse_white_space(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space, without trimming. Null becomes an empty string."""
    # Skip single spaces: they need no replacement and are by far the most common case.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def group_exact_copies(
    docs: DataFrame,
    payload: Column | None = None,
    first_digit: int = INITIAL_DIGIT_BYTES,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are equal after :func:`collapse_white_space`.

    Returns one row per input row with ``doc_id``, the ``payload`` expression, a ``group`` key, ``group_size``,
    ``keep_id`` (the group's minimum id) and ``kept`` (whether the row has that id). A null id is kept only if all ids
    in its group are null. Identical input rows are counted separately and get the same result.

    Each pass splits the unresolved buckets by the next radix digit. A bucket is resolved once it has a single row or
    its texts are fully consumed, and only the remaining bytes of unresolved buckets carry over to the next pass.
    Bucket sizes are computed with partial aggregation and joined back, so no task has to hold a whole duplicate group.
    """
    pending_rows = docs.select(
        "doc_id",
        (F.lit(0) if payload is None else payload).alias("payload"),
        F.lit(0).cast("bigint").alias("part"),
        collapse_white_space("text").cast("binary").alias("unread"),
    )
    resolved_dfs, digit_bytes = [], first_digit
    with Scratch() as scratch:
        for depth in count():
            bucketed_rows = _split_by_digit(pending_rows, digit_bytes, scratch)
            # Bucket ids can collide across passes and between single-row and multi-row buckets, so use a composite key.
            group_key = F.struct(
                F.lit(depth).alias("depth"), F.expr("group_size > 1 AS shared"), "part"
            ).alias("group")
            resolved_dfs.append(
                bucketed_rows.where("settled").select(
                    "doc_id", "payload", group_key, "group_size", "keep_id"
                )
            )
            pending_rows = bucketed_rows.where("NOT settled").select(
                *pending_rows.columns
            )
            if pending_rows.isEmpty():
                break
            digit_bytes = min(digit_bytes * DIGIT_GROWTH_FACTOR, MAX_DIGIT_BYTES)
        groups = materialize(union_all(resolved_dfs))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _split_by_digit(df: DataFrame, digit_bytes: int, scratch: Scratch) -> DataFrame:
    """Split each bucket (``part``) by the next ``digit_bytes`` bytes. A shorter digit marks the end of the text."""
    df = df.withColumn("digit", F.substring("unread", 1, digit_bytes))
    shared_digits = scratch.store(
        df.groupBy("part", "digit")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("smallest_id"))
        .where(F.col("size") > 1)
        .withColumn("subpart", F.monotonically_increasing_id())
    )
    is_resolved = F.col("size").isNull() | (F.length("digit") < digit_bytes)
    bucketed_rows = scratch.store(
        df.join(shared_digits, ["part", "digit"], "left").select(
            "doc_id",
            "payload",
            F.coalesce("subpart", F.monotonically_increasing_id()).alias("part"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce("smallest_id", "doc_id").alias("keep_id"),
            is_resolved.alias("settled"),
            F.when(~is_resolved, F.substr("unread", F.lit(digit_bytes + 1))).alias(
                "unread"
            ),
        )
    )
    scratch.free(shared_digits)
    return bucketed_rows
