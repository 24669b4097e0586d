"""Many-to-many joins with sequential row numbers, without shuffling or materializing the joined rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import total
from clicklens.operators.joins import union_all
from clicklens.operators.ordering import running_totals
from clicklens.session import task_count
from clicklens.storage import Scratch

ROWS_PER_BUNCH = 256
MIN_PAIRS_PER_TASK = 50_000
MAX_PAIRS_PER_TASK = 5_000_000


def build_numbered_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    row_key: str,
    enrich_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join on the ``on`` column and assign each pair a consecutive ``row_no`` starting at 1.

    On both sides, the rows of each join key are hashed by ``row_key`` into chunks of bounded size. A left and a right
    chunk form a block, whose row numbers are offset by the cumulative size of the preceding blocks. Only the blocks are
    materialized, and a skewed key is spread over as many tasks as its pair count requires.

    ``enrich_right`` adds columns to the matched right rows before they are replicated. Both inputs are read twice, so
    materialize them first if they are expensive to compute.
    """
    with Scratch() as scratch:
        keys = union_all(
            [
                left.select(on, F.lit(1).alias("lefts")),
                right.select(on, F.lit(1).alias("rights")),
            ]
        )
        key_counts = keys.groupBy(on).agg(
            *(F.sum(side).alias(side) for side in ("lefts", "rights"))
        )
        matched_counts = scratch.store(key_counts.dropna())
        (pair_count,) = matched_counts.agg(
            total(F.col("lefts") * F.col("rights"))
        ).first()
        block_keys = [on, "lefts_no", "rights_no"]
        blocks = _build_chunks(
            left, matched_counts, on, row_key, "lefts", "rights"
        ).join(
            _build_chunks(right, matched_counts, on, row_key, "rights", "lefts"),
            block_keys,
        )
        block_size = F.size("lefts").cast("bigint") * F.size("rights")
        blocks = running_totals(blocks, block_keys, {"_end": block_size}).withColumn(
            "_start", F.col("_end") - block_size
        )

    pairs_per_task = min(
        max(pair_count // task_count(left.sparkSession) + 1, MIN_PAIRS_PER_TASK),
        MAX_PAIRS_PER_TASK,
    )
    right_rows = (
        blocks.repartitionById(
            pair_count // pairs_per_task + 1,
            F.expr(f"int(_start div {pairs_per_task})"),
        )
        .select(on, "_start", "lefts", F.posexplode("rights").alias("_place", "_row"))
        .selectExpr(on, "_start + _place * size(lefts) AS _start", "lefts", "_row.*")
    )
    pairs = enrich_right(right_rows).select(
        "*", F.posexplode("lefts").alias("_place", "_row")
    )
    return pairs.selectExpr("_start + _place + 1 AS row_no", "*", "_row.*").drop(
        "_start", "_place", "_row", "lefts"
    )


def _build_chunks(
    df: DataFrame, key_counts: DataFrame, on: str, row_key: str, own: str, other: str
) -> DataFrame:
    """Group one side's rows into arrays (chunks), replicating each once per chunk of that key on the other side."""

    def chunk_count(side: str) -> Column:
        return F.ceil(F.col(side) / ROWS_PER_BUNCH)

    chunk_id = F.pmod(F.xxhash64(row_key), chunk_count(own)).alias(f"{own}_no")
    return (
        df.join(key_counts, on)
        .groupBy(on, chunk_id, other)
        .agg(F.collect_list(F.struct(*df.drop(on, row_key).columns)).alias(own))
        .withColumn(
            f"{other}_no", F.explode(F.sequence(F.lit(0), chunk_count(other) - 1))
        )
        .drop(other)
    )
