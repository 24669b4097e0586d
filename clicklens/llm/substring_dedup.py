"""Deduplicate substrings using relative Lempel-Ziv parsing against indexed reference blocks.

Factorizing every document against every block of the corpus would take quadratic time. Two passes find the same
factors:

1. Documents are packed into blocks, and each is factorized against the preceding text in its own block.
2. Unmatched text can only duplicate text in another block with the same *anchor* (minimizer): the minimum hash of the
   short word n-grams in a window. Spans whose anchor occurs in multiple blocks are therefore repartitioned by anchor
   into reference blocks, in corpus order, and factorized against those.

Anchors only determine partitioning. Duplicates are always confirmed by comparing words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.arrays import (
    Ragged,
    to_list_array,
    ranges_to_mask,
    reduce_windows,
    factorize,
    lengths_to_offsets,
    positions_to_rows,
    find_runs,
)
from clicklens.llm.blocks import pack_blocks, unpack_block
from clicklens.llm.relative_lz import find_long_factors, valid_window_mask
from clicklens.llm.texts import (
    WHITE_SPACE_BYTE_MAP,
    BATCH_BYTES,
    SPANS_TYPE,
    Words,
    rebatch,
)
from clicklens.session import task_count
from clicklens.storage import LARGE_ROW_PARQUET_OPTIONS, Scratch, materialize

WINDOW = 20
# Fraction of a window covered by its anchor. Longer anchors have fewer spurious matches but change more often.
ANCHOR_FRACTION = 0.4
# An anchor with more windows than this is too hot for one block, so each of its windows is keyed by its full hash.
HOT_ANCHOR_THRESHOLD = 4_096
BLOCKS_PER_BUCKET = 4

_SPAN_SCHEMA = "block bigint, row bigint, start bigint, stop bigint"
_ANCHOR_LISTS_SCHEMA = (
    "bucket bigint, anchors array<bigint>, windows array<bigint>, block bigint"
)
_SHARED_ANCHORS_SCHEMA = "block bigint, anchors array<bigint>, crowded array<boolean>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BATCH_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every run of ``window`` words in ``docs`` (``doc_id``, ``text``) that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Null ids sort last, and rows that share an id keep
    their stored order, so one of two duplicate rows has its text removed. Words are split on ASCII whitespace and
    compared without normalization; nothing is removed from a text with fewer than ``window`` words.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word indices, and the remaining
    words joined by single spaces as ``text``.
    """
    id_field = f"doc_id {dict(docs.dtypes)['doc_id']}"
    blocks = materialize(pack_blocks(docs, block_bytes), **LARGE_ROW_PARQUET_OPTIONS)
    bucket_count = max(
        task_count(docs.sparkSession), blocks.count() // BLOCKS_PER_BUCKET
    )
    shared_anchors = (
        blocks.mapInArrow(
            partial(_list_anchors, window, bucket_count), _ANCHOR_LISTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda anchor_lists: _find_shared_anchors(hot_threshold, anchor_lists),
            _SHARED_ANCHORS_SCHEMA,
        )
    )
    with Scratch() as scratch:
        block_spans = scratch.store(
            blocks.groupBy("block")
            .cogroup(shared_anchors.groupBy("block"))
            .applyInArrow(
                lambda block, block_anchors: _factorize_documents(
                    window, block, block_anchors
                ),
                f"{_SPAN_SCHEMA}, {id_field}, anchor bigint, words binary",
            )
        )
        cross_block_spans = (
            block_spans.where("anchor IS NOT NULL")
            .repartition("anchor")
            .sortWithinPartitions(
                "anchor", F.asc_nulls_last("doc_id"), "block", "row", "start"
            )
            .mapInArrow(
                partial(_factorize_candidate_spans, window, block_bytes), _SPAN_SCHEMA
            )
        )
        spans = materialize(
            block_spans.where("anchor IS NULL")
            .select(cross_block_spans.columns)
            .union(cross_block_spans)
        )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(
            _remove_spans,
            f"{id_field}, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text binary",
        )
        .withColumn("text", F.col("text").cast("string"))
    )


def _compute_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at each position. An anchor depends only on the words in its window."""
    width = max(1, round(window * ANCHOR_FRACTION))
    return _pad_to_word_count(
        reduce_windows(
            reduce_windows(word_hashes, width), window - width + 1, np.minimum
        ),
        word_hashes,
    )


def _pad_to_word_count(
    window_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return np.pad(window_hashes, (0, len(word_hashes) - len(window_hashes))).view(
        np.int64
    )


def _group_by_key(key_column: str, keys: np.ndarray, **values: np.ndarray) -> dict:
    """Return columns with one row per distinct key, collecting each key's values into lists."""
    order = np.argsort(keys)
    distinct, counts = np.unique(keys, return_counts=True)
    return {key_column: distinct} | {
        column: to_list_array(array[order], lengths_to_offsets(counts))
        for column, array in values.items()
    }


def _to_ragged(lists: pa.ChunkedArray) -> Ragged:
    return Ragged.from_arrow(lists.combine_chunks())


def _list_anchors(
    window: int, bucket_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct anchors and their window counts, hash-partitioned into buckets."""
    for batch in batches:
        for block, content in zip(batch["block"], batch["content"], strict=True):
            words = Words.split(
                unpack_block(content.as_py())["text"], WHITE_SPACE_BYTE_MAP
            )
            anchors = _compute_anchors(words.hashes(), window)[
                valid_window_mask(words.offsets, window)
            ]
            anchors, window_counts = (
                column.to_numpy()
                for column in pa.array(anchors).value_counts().flatten()
            )
            anchor_lists = _group_by_key(
                "bucket", anchors % bucket_count, anchors=anchors, windows=window_counts
            )
            yield pa.record_batch(
                anchor_lists | {"block": pa.repeat(block, len(anchor_lists["bucket"]))}
            )


def _find_shared_anchors(hot_threshold: int, anchor_lists: pa.Table) -> pa.Table:
    """Return the anchors in one bucket that occur in multiple blocks, grouped by block, with hot anchors flagged."""
    anchors = _to_ragged(anchor_lists["anchors"])
    codes, _ = factorize(anchors.values)
    is_shared = np.bincount(codes)[codes] > 1
    is_hot = (
        np.bincount(codes, _to_ragged(anchor_lists["windows"]).values)[codes]
        > hot_threshold
    )
    blocks = np.repeat(anchor_lists["block"].to_numpy(), anchors.lengths)[is_shared]
    return pa.table(
        _group_by_key(
            "block",
            blocks,
            anchors=anchors.values[is_shared],
            crowded=is_hot[is_shared],
        )
    )


def _factorize_documents(
    window: int, block: pa.Table, shared_anchors: pa.Table
) -> pa.Table:
    """Return a block's local factors (null anchor) and its candidate cross-block duplicates (with anchor and words)."""
    docs = unpack_block(block["content"][0].as_py())
    words = Words.split(docs["text"], WHITE_SPACE_BYTE_MAP)
    factor_starts, factor_stops = find_long_factors(
        Ragged(words.numbered(), words.offsets), window
    )
    is_unmatched = valid_window_mask(words.offsets, window) & ~ranges_to_mask(
        factor_starts, factor_stops - window + 1, len(words)
    )

    hashes = words.hashes()
    anchors = _compute_anchors(hashes, window)
    shared_indices = (
        pc.index_in(anchors, pa.array(_to_ragged(shared_anchors["anchors"]).values))
        .fill_null(-1)
        .to_numpy()
    )
    is_hot = np.append(_to_ragged(shared_anchors["crowded"]).values, False)[
        shared_indices
    ]
    anchors = np.where(
        is_hot, _pad_to_word_count(reduce_windows(hashes, window), hashes), anchors
    )
    starts, stops = find_runs(
        is_unmatched & (shared_indices >= 0),
        anchors + Ragged(anchors, words.offsets).rows(),
    )
    stops += window - 1
    span_bytes = Ragged.from_slices(
        words.spelled.values,
        words.spelled.offsets[starts],
        words.spelled.offsets[stops],
    )

    def build_spans(starts: np.ndarray, stops: np.ndarray) -> dict:
        rows = positions_to_rows(words.offsets, starts)
        bounds = {
            "start": starts - words.offsets[rows],
            "stop": stops - words.offsets[rows],
        }
        columns = {
            "block": pa.repeat(block["block"][0], len(rows)),
            "row": rows,
            **bounds,
        }
        return columns | {"doc_id": docs["doc_id"].take(rows)}

    candidates = build_spans(starts, stops) | {
        "anchor": anchors[starts],
        "words": span_bytes.to_binary().cast(pa.binary()),
    }
    return pa.concat_tables(
        [pa.table(candidates), pa.table(build_spans(factor_starts, factor_stops))],
        promote_options="default",
    )


def _factorize_candidate_spans(
    window: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Batch candidate spans, already sorted by anchor and corpus order, into reference blocks and factorize each block.

    A block's last anchor may continue into the next block, so its spans with any unmatched window are carried over.
    """
    carryover = []
    for batch in rebatch(batches, "words", block_bytes):
        candidates = pa.concat_batches([*carryover, batch])
        words = Words.split(candidates["words"], WHITE_SPACE_BYTE_MAP)
        starts, stops = find_long_factors(
            Ragged(words.numbered(), words.offsets), window
        )
        rows = positions_to_rows(words.offsets, starts)
        matches = candidates.select(["block", "row", "start"]).take(rows)
        shift = matches["start"].to_numpy() - words.offsets[rows]
        yield matches.set_column(2, "start", pa.array(starts + shift)).append_column(
            "stop", pa.array(stops + shift)
        )

        repeated_windows = Ragged(
            ranges_to_mask(starts, stops - window + 1, len(words)), words.offsets
        ).sums()
        anchors = candidates["anchor"].to_numpy()
        carryover = [
            candidates.filter(
                (anchors == anchors[-1]) & (repeated_windows <= words.counts - window)
            )
        ]


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    docs = unpack_block(block["content"][0].as_py())
    words = Words.split(docs["text"], WHITE_SPACE_BYTE_MAP)
    doc_offsets = words.offsets[spans["row"].to_numpy()]
    is_removed = ranges_to_mask(
        doc_offsets + spans["start"].to_numpy(),
        doc_offsets + spans["stop"].to_numpy(),
        len(words),
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": Ragged(is_removed, words.offsets).sums(),
            "removed": words.spans(is_removed),
            "text": words.joined(~is_removed).cast(pa.binary()),
        }
    )
