"""Detect evaluation benchmark contamination in training documents using word-level Wu-Manber search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.arrays import (
    Ragged,
    to_list_array,
    ranges_to_mask,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
)
from clicklens.llm.texts import (
    LOWERCASE_PUNCTUATION_BYTE_MAP,
    Words,
    apply_text_udf,
    to_utf8_bytes,
)
from clicklens.llm.wu_manber import PatternSet
from clicklens.operators.joins import union_all
from clicklens.operators.ordering import running_totals
from clicklens.storage import Scratch, materialize

WINDOW = 10
BATCH_BYTES = 2 << 20
# Bytes of benchmark text per broadcast. The search tables are about 20x this size.
SHARD_BYTES = 4 << 20


class BenchmarkIndex:
    """Index of benchmark n-grams, with separate tables per length so short items don't reduce shift distances."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_indices = encoded_ids.indices.fill_null(
            len(encoded_ids.dictionary)
        ).to_numpy()
        words = Words.split(
            items["text"].combine_chunks(), LOWERCASE_PUNCTUATION_BYTE_MAP
        )
        encoded_words = words.spelled.to_binary().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        self.vocabulary = encoded_words.dictionary
        self.pattern_sets: list[tuple[PatternSet, Ragged]] = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.offsets[:-1][lengths == length],
                words.offsets[1:][lengths == length] - length + 1,
            )
            windows = encoded_words.indices.to_numpy()[
                starts[:, None] + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            pattern_items = _distinct_per_row(
                pattern_ids,
                item_indices[positions_to_rows(words.offsets, starts)],
                len(patterns),
            )
            self.pattern_sets.append((PatternSet(patterns), pattern_items))

    def search(self, texts: pa.Array) -> tuple:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.split(texts, LOWERCASE_PUNCTUATION_BYTE_MAP)
        word_ids = (
            pc.index_in(words.spelled.to_binary(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        hit_mask = np.zeros(len(words), bool)
        matched_items = [set() for _ in range(len(texts))]
        for patterns, pattern_items in self.pattern_sets:
            starts, pattern_ids = patterns.search(word_ids)
            row_indices = positions_to_rows(words.offsets, starts)
            in_bounds = starts + patterns.length <= words.offsets[row_indices + 1]
            hit_mask |= ranges_to_mask(
                starts[in_bounds], starts[in_bounds] + patterns.length, len(words)
            )
            for row, pattern in set(
                zip(
                    row_indices[in_bounds].tolist(),
                    pattern_ids[in_bounds].tolist(),
                    strict=True,
                )
            ):
                matched_items[row].update(
                    pattern_items.values[
                        pattern_items.offsets[pattern] : pattern_items.offsets[
                            pattern + 1
                        ]
                    ].tolist()
                )
        hit_words = Ragged(
            concat_ranges(np.zeros_like(words.counts), words.counts), words.offsets
        ).where(hit_mask)
        item_indices = pa.array(
            [sorted(items - {len(self.item_ids)}) for items in matched_items],
            pa.list_(pa.int32()),
        )
        return (
            words.counts,
            hit_words.to_lists(),
            to_list_array(
                self.item_ids.take(item_indices.values), item_indices.offsets
            ),
        )


def _distinct_per_row(rows: np.ndarray, values: np.ndarray, row_count: int) -> Ragged:
    pairs, _ = np.unique(rows.astype(np.int64) << 32 | values, return_counts=True)
    return Ragged(
        (pairs & 0xFFFFFFFF).astype(np.int32),
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=row_count)),
    )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing the overlap of ``text`` with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every sequence of
    ``window`` consecutive words in an item is a search pattern. A shorter item is a single pattern, and an item with
    no words is ignored. The struct contains ``n_words``, ``hit_words`` (the sorted, zero-based positions of words
    covered by a match) and the sorted, distinct ``item_ids`` that matched. Items with a null id contribute to
    ``hit_words`` but are omitted from ``item_ids``.

    A benchmark of up to ``shard_bytes`` is broadcast in full, which avoids shuffling the documents. A larger one is
    processed one shard at a time, and the matches are merged per document.
    """
    items = benchmark.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
    item_bytes = F.length("text") + F.coalesce(
        F.octet_length(F.col("item_id").cast("string")), F.lit(1)
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= shard_bytes:
        return docs.withColumn(output_col, _find_overlap(items, window, F.col("text")))

    indexed_docs = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")
        )
    )
    shard_overlaps = union_all(
        indexed_docs.select(
            "row", _find_overlap(shard, window, F.col("doc.text")).alias("found")
        ).select("row", "found.*")
        for shard in _split_into_shards(items, item_bytes, shard_bytes)
    )
    overlaps = shard_overlaps.groupBy("row").agg(
        F.struct(
            F.max("n_words").alias("n_words"),
            _array_union_agg("hit_words"),
            _array_union_agg("item_ids"),
        ).alias("found")
    )
    return (
        indexed_docs.join(overlaps, "row")
        .select(F.col("doc").withField(output_col, F.col("found")).alias("doc"))
        .select("doc.*")
    )


def _split_into_shards(
    items: DataFrame, item_bytes: Column, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield shards that exceed ``shard_bytes`` by at most one item. Consume each shard before requesting the next."""
    with Scratch() as scratch:
        items_with_offsets = running_totals(
            items, ["item_id", "text"], {"end": item_bytes}
        )
        sharded_items = scratch.store(
            items_with_offsets.withColumn("shard", F.floor(F.col("end") / shard_bytes))
        )
        for (shard_id,) in sharded_items.select("shard").distinct().collect():
            yield sharded_items.where(F.col("shard") == shard_id).select(*items.columns)


def _find_overlap(items: DataFrame, window: int, text: Column) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window)
    )
    schema = f"n_words bigint, hit_words array<bigint>, item_ids array<{dict(items.dtypes)['item_id']}>"
    return apply_text_udf(
        text, schema, lambda: broadcast_index.value.search, BATCH_BYTES
    )


def _array_union_agg(array_col: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(array_col)))).alias(
        array_col
    )
