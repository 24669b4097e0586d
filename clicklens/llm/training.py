"""Fold assignment and stratified sampling of training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.storage import create_small_dataframe

MAX_LABELS = 10_000
# Per-row overhead added to the text size, so that a byte budget also bounds the row count.
ROW_BYTES = 64


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of ``doc_id`` as a string. Null ids get -1 (no fold)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))


def sample_per_label(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample whole rows from ``df`` (``doc_id``, ``label``, ``text``), splitting ``sample_bytes`` evenly across labels.

    Each label's rows are taken in hash order until its budget is exhausted, so it gets at least one row and exceeds the
    budget by at most one. Rows with a null label are dropped. Adds ``place``, each row's 1-based rank in that order.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    keyed_df = df.where(F.col("label").isNotNull()).select(
        "label", "text", size.alias("size"), sample_key.alias("draw")
    )
    label_stats = (
        keyed_df.groupBy("label")
        .agg(F.sum("size"), F.min("draw"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(
            f"More than {MAX_LABELS} distinct labels; this does not look like a label column"
        )

    # Downsample each label to about twice its budget to keep the window partitions small.
    label_budget = sample_bytes / max(len(label_stats), 1)
    cutoffs = [
        (label, max(2 * label_budget / total_bytes, min_key))
        for label, total_bytes, min_key in label_stats
    ]
    cutoffs_df = create_small_dataframe(
        df.sparkSession, cutoffs, f"label {dict(df.dtypes)['label']}, cut double"
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    preceding_bytes = F.sum("size").over(
        label_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return (
        keyed_df.join(F.broadcast(cutoffs_df), "label")
        .where(F.col("draw") <= F.col("cut"))
        .distinct()
        .withColumns(
            {"used": preceding_bytes, "place": F.row_number().over(label_window)}
        )
        .where(F.col("used") < label_budget)
        .select("label", "text", "place")
    )
