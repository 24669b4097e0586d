"""Near-duplicate detection using SimHash fingerprints and sharded BK-tree search."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicklens.llm.arrays import concat_ranges
from clicklens.llm.bk_trees import BkTrees
from clicklens.llm.components import connected_components, find_local_components
from clicklens.llm.texts import (
    LOWERCASE_WHITE_SPACE_BYTE_MAP,
    Words,
    prepare_workers,
    apply_text_udf,
)
from clicklens.operators.joins import join_summary
from clicklens.session import task_count
from clicklens.storage import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BATCH_BYTES = 1 << 20

# Target average number of fingerprints per cell, and the number above which a shard is split into parts.
CELL_SIZE = 64
PART_SIZE = 4_096
PROBE_BATCH_SIZE = 256
# A node takes 32 bytes, so this is 8 MB.
MAX_BROADCAST_NODES = 1 << 18

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_TREE_COLUMNS = ", ".join(f"{field} array<bigint>" for field in BkTrees._fields)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` is a single
    shingle. A null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        text,
        "bits bigint",
        lambda: partial(_compute_fingerprints, shingle_words),
        BATCH_BYTES,
    )["bits"]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    words = Words.split(texts, LOWERCASE_WHITE_SPACE_BYTE_MAP)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], words.offsets[:-1] + shingle_counts)
    starts = words.spelled.offsets[first_words].tolist()
    stops = (
        words.spelled.offsets[
            np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
        ]
        - 1
    ).tolist()
    content = words.spelled.values.tobytes()
    hashes = [
        xxh64_intdigest(content[start:stop], HASH_SEED)
        for start, stop in zip(starts, stops, strict=True)
    ]
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8"),
    )


def group_near_copies(
    docs: DataFrame,
    payload: Column | None = None,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) transitively linked by fingerprints within ``max_distance`` bits.

    Returns each row's ``doc_id``, the ``payload`` expression, its :func:`simhash` as ``fingerprint``, a ``group``
    label, and the group's minimum id as ``component_id``, which is null only if all its ids are null. Texts without
    words share a fingerprint and therefore form one group. Fingerprints are deduplicated before the search.
    """
    payload = (F.lit(0) if payload is None else payload).alias("payload")
    with Scratch() as scratch:
        hashed_docs = scratch.store(
            docs.select("doc_id", payload, simhash("text", shingle_words).alias("node"))
        )
        edges = link_fingerprints(
            hashed_docs.select(F.col("node").alias("fingerprint")),
            max_distance,
            scratch,
        )
        grouped = hashed_docs.join(
            connected_components(edges, scratch), "node", "left"
        ).select(
            "doc_id",
            "payload",
            F.col("node").alias("fingerprint"),
            F.coalesce("root", "node").alias("group"),
        )
        component_ids = grouped.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        return materialize(join_summary(grouped, component_ids, ["group"]))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    part_size: int = PART_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    Each such pair matches on all bits of at least one mask, so it shares a *cell*: a bucket keyed by mask and masked
    value. Cells are hash-partitioned into shards, oversized shards are split into parts, and each part is indexed as a
    set of BK-trees. The trees are broadcast to the parts of their shard and probed with those parts' fingerprints.
    Above ``max_broadcast_nodes``, a sort-merge join replaces the broadcast.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    distinct = scratch.store(fingerprints.distinct())
    fingerprint_count = distinct.count()
    masks = build_cell_masks(fingerprint_count, max_distance)
    shard_count = max(
        task_count(spark), math.ceil(2 * fingerprint_count * len(masks) / part_size)
    )
    cells = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    entries = distinct.withColumn("cell", F.explode(cells)).withColumn(
        "shard", F.pmod("cell", F.lit(shard_count))
    )
    part_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    trees = scratch.store(
        join_summary(entries, part_counts, ["shard"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("shard", "part", "parts")
        .applyInArrow(
            _build_trees, f"shard bigint, part bigint, parts bigint, {_TREE_COLUMNS}"
        )
    )

    # Hamming distance is symmetric, so replicate a part's trees only to that part and later ones.
    target_part = F.explode(F.sequence("part", F.col("parts") - 1))
    replicas = trees.select("shard", target_part.alias("part"), *BkTrees._fields)
    node_count = (
        trees.agg(F.sum(F.size("cells") * (F.col("parts") - F.col("part")))).first()[0]
        or 0
    )
    probes = trees.select(
        "shard",
        "part",
        F.col("cells").alias("probe_cells"),
        F.col("fingerprints").alias("probes"),
    )
    joined = probes.join(
        replicas.hint("broadcast" if node_count <= max_broadcast_nodes else "merge"),
        ["shard", "part"],
    )
    return joined.mapInArrow(
        partial(_probe_trees, max_distance), "node bigint, root bigint"
    )


def build_cell_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that any set of ``max_distance`` bits is excluded by at least one mask.

    Bits are assigned round-robin to blocks, and each mask omits ``max_distance`` blocks. Larger inputs use more blocks,
    giving more and wider masks, which keeps the cells small.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be 0 to 63 bits, got {max_distance}")
    for blocks_per_mask in (1, 2, 3):
        block_count = max_distance + blocks_per_mask
        if fingerprint_count <= CELL_SIZE << (64 * blocks_per_mask // block_count):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, block_count))
        for block in range(block_count)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_trees(entries: pa.Table) -> pa.Table:
    trees = BkTrees.build(entries["cell"].to_numpy(), entries["fingerprint"].to_numpy())
    keys = {key: entries[key][:1] for key in ("shard", "part", "parts")}
    return pa.table(
        keys
        | {
            field: pa.array([array], pa.list_(pa.int64()))
            for field, array in trees._asdict().items()
        }
    )


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            cells, probes, *tree_arrays = (
                batch[name][row].values.to_numpy()
                for name in ("probe_cells", "probes", *BkTrees._fields)
            )
            trees = BkTrees(*tree_arrays)
            edges = (probes[:0], probes[:0])
            for start in range(0, len(probes), PROBE_BATCH_SIZE):
                chunk = slice(start, start + PROBE_BATCH_SIZE)
                edges = find_local_components(
                    *np.hstack(
                        [edges, trees.search(cells[chunk], probes[chunk], radius)]
                    )
                )
            yield pa.record_batch(list(edges), ["node", "root"])
