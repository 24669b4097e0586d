"""Deduplicate documents by keeping one row per duplicate group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_group(
    docs: DataFrame, group_duplicates: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each ``group`` assigned by ``group_duplicates``.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. If several rows share that id, one is kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text"),
    )
    keys_to_keep = (
        group_duplicates(docs, row_key)
        .groupBy("group")
        .agg(F.min("payload").alias("key"))
        .select("key")
    )
    # Match the stored key type exactly so that deduplication and the join share a single shuffle of the texts.
    row_key = row_key.cast(keys_to_keep.schema["key"].dataType)
    keyed_docs = docs.select(
        row_key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(keys_to_keep, "key").select("row.*")
