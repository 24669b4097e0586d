"""The log-frequency Bloom filter of Talbot and Osborne (2007), built and queried on Spark.

Each count is quantized down to a log-scale level, and its key is inserted once for every level up to that one.
A lookup probes successive levels until the first miss. Levels are therefore never underestimated, and the probability
of overestimating by ``d`` decays exponentially in ``d``.
"""

import math
import mmap
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.arrays import Ragged, to_list_array, combine, lengths_to_offsets
from clicklens.storage import LARGE_ROW_PARQUET_OPTIONS, Scratch

LEVELS_PER_DOUBLING = 2
# An entry's bits share one 64-bit word, so a probe needs one memory read. The false positive rate is about 1%.
BITS_PER_ENTRY = 12
BITS_SET = 5

# The minimum count for levels 1, 2, ..., and the estimated count (geometric midpoint) for levels 0, 1, ...
_LEVEL_LOWER_BOUNDS = np.array(
    sorted(
        {
            math.ceil(2 ** (step / LEVELS_PER_DOUBLING))
            for step in range(60 * LEVELS_PER_DOUBLING)
        }
    )
)
COUNT_BY_LEVEL = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1.0)),
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)

KEY_COUNTS_SCHEMA = "shard int, keys binary, counts binary"
# Broadcast layout: these magic bytes, then the shard count, shard offsets and shard data as 64-bit words.
_MAGIC_BYTES = b"LOGBLOOM"


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


def get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition 64-bit keys into shards, so that sorted keys are grouped by shard."""
    return ((keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)).astype(
        np.int32
    )


def _group_by_shard(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty shards and their offsets into ``sorted_keys``."""
    shard_ids = get_shard_ids(sorted_keys, shard_count)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    return shard_ids[offsets[:-1]], offsets


def _get_bloom_positions(
    keys: np.ndarray, level: int, word_counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = combine(keys, level)
    bit_masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_SET, 6):
        bit_masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(33)).astype(np.int64) * word_counts >> 31, bit_masks


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter sized for the given distinct keys and counts, as an array of 64-bit words."""
    levels = quantize_counts(counts)
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_bloom_positions(keys, level, len(words)))
    return words


def probe(shards: Ragged, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in a filter stored as one row of words per shard."""
    shard_ids = get_shard_ids(keys, len(shards))
    word_offsets = shards.offsets[shard_ids]
    word_counts = shards.lengths[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(word_counts)
    for level in range(1, len(COUNT_BY_LEVEL)):
        word_indices, bit_masks = _get_bloom_positions(
            keys[active], level, word_counts[active]
        )
        active = active[
            shards.values[word_offsets[active] + word_indices] & bit_masks == bit_masks
        ]
        if not len(active):
            break
        levels[active] = level
    return levels


def count_keys(keys: np.ndarray, shard_count: int) -> pa.RecordBatch:
    """Pre-aggregate a batch's keys into ``KEY_COUNTS_SCHEMA``, with one row per shard rather than per key."""
    keys, counts = np.unique(keys, return_counts=True)
    shard_ids, offsets = _group_by_shard(keys, shard_count)
    packed = [
        Ragged(values, offsets).to_binary().cast(pa.binary())
        for values in (keys, counts.astype(np.uint32))
    ]
    return pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])


def _unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        keys, key_indices = np.unique(
            np.concatenate([keys, _unpack_binary_column(batch["keys"], np.uint64)]),
            return_inverse=True,
        )
        counts = np.bincount(
            key_indices,
            np.concatenate([counts, _unpack_binary_column(batch["counts"], np.uint32)]),
        )
    words = build_bloom_filter(keys, counts)
    yield pa.record_batch(
        {"shard": pa.array(key), "word_count": [len(words)], "words": [words.tobytes()]}
    )


class ShardedFilter(NamedTuple):
    """A Bloom filter of arbitrary size, stored as a DataFrame with one row per shard."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls, key_counts_df: DataFrame, shard_count: int, scratch: Scratch
    ) -> "ShardedFilter":
        shards = key_counts_df.groupBy("shard").applyInArrow(
            _build_shard, "shard int, word_count bigint, words binary"
        )
        return cls(scratch.store(shards, **LARGE_ROW_PARQUET_OPTIONS), shard_count)

    def broadcast(self, max_bytes: int) -> Broadcast | None:
        """Broadcast the filter for :func:`load_broadcast_filter`, or return ``None`` if it exceeds ``max_bytes``."""
        if 8 * (self.shards.agg(F.sum("word_count")).first()[0] or 0) > max_bytes:
            return None
        word_counts = np.zeros(self.shard_count, np.int64)
        for shard, word_count in self.shards.select("shard", "word_count").collect():
            word_counts[shard] = word_count
        offsets = lengths_to_offsets(word_counts)
        header = _MAGIC_BYTES + np.append(self.shard_count, offsets).tobytes()
        payload = bytearray(header).ljust(len(header) + 8 * offsets[-1])
        byte_offsets = len(header) + 8 * offsets
        for shard, words in self.shards.select("shard", "words").toLocalIterator():
            payload[byte_offsets[shard] : byte_offsets[shard + 1]] = words
        return self.shards.sparkSession.sparkContext.broadcast(payload)

    def probe_remotely(
        self, blocks_df: DataFrame, keys_of: Callable[[bytes], np.ndarray]
    ) -> DataFrame:
        """Shuffle the keys in each ``block``'s ``content`` to their shards and return ``keys`` and ``levels`` rows."""
        requests_df = blocks_df.mapInArrow(
            partial(_build_probe_requests, keys_of, self.shard_count),
            "block bigint, shard int, keys binary",
        )
        return (
            requests_df.groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(
                _probe_shard, "block bigint, keys binary, levels array<smallint>"
            )
        )


def load_broadcast_filter(broadcast: Broadcast) -> Ragged:
    """Load a broadcast filter in the format expected by :func:`probe`.

    Spark delivers a broadcast to each executor as a file. Memory-mapping it lets the executor's workers share one copy.
    """
    if not getattr(broadcast, "_path", None):
        # There is no file to map when encryption is enabled.
        payload = broadcast.value
    else:
        with open(broadcast._path, "rb") as file:
            payload = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    start = payload.find(_MAGIC_BYTES) + len(_MAGIC_BYTES)
    words = np.frombuffer(payload, np.uint64, (len(payload) - start) // 8, start)
    offsets, values = np.split(words[1:], [int(words[0]) + 1])
    return Ragged(values, offsets.astype(np.int64))


def _build_probe_requests(
    keys_of: Callable, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, content in zip(batch["block"], batch["content"], strict=True):
            key_counts = count_keys(keys_of(content.as_py()), shard_count)
            yield key_counts.drop_columns("counts").add_column(
                0, "block", pa.repeat(block_id, len(key_counts))
            )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    words = _unpack_binary_column(shard["words"], np.uint64)
    keys = asked["keys"].combine_chunks()
    levels = probe(
        Ragged(words, np.array([0, len(words)])), _unpack_binary_column(keys, np.uint64)
    )
    level_lists = to_list_array(
        levels.astype(np.int16), Ragged.from_arrow(keys).offsets // 8
    )
    return pa.table({"block": asked["block"], "keys": keys, "levels": level_lists})


def build_level_lookup(results: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a key-to-level lookup function from one block's :meth:`ShardedFilter.probe_remotely` results."""
    keys = _unpack_binary_column(results["keys"], np.uint64)
    levels = results["levels"].combine_chunks().flatten().to_numpy()
    order = np.argsort(keys)
    return lambda query_keys: levels[
        order[np.searchsorted(keys, query_keys, sorter=order)]
    ]
