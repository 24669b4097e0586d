"""Store a corpus as a single stream of token ids in Re-Pair-compressed shards, with random-access reads.

A store is a directory of two Parquet tables, so that Spark can commit it safely on any file system:

``shards``
    One row per shard of whole documents. ``terminals``, ``rules``, ``rule_lengths`` and ``sequence`` serialize its
    :class:`~clicklens.llm.repair.Grammar`, with arrays as little-endian binary; ``doc_ids`` and ``doc_lengths`` index
    its documents. A shard holds ``size`` ids starting at ``offset`` within its ``part``, the partition one task wrote.
``parts``
    The stream offset and size of each ``part``. This table is written last, so it doubles as the completion marker.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clicklens.llm.arrays import Ragged, to_list_array, lengths_to_offsets
from clicklens.llm.pretokenizing import WordwiseEncoder, find_word_starts
from clicklens.llm.repair import Grammar, compress, choose_symbol_dtype
from clicklens.llm.texts import BATCH_BYTES, prepare_workers, rebatch, to_utf8_bytes
from clicklens.storage import LARGE_ROW_PARQUET_OPTIONS

# Use large partitions, because a task's word cache hit rate improves the longer it runs.
TEXT_BYTES_PER_PART = 128 << 20
# The parts table is broadcast and its running total is computed in one task. Past this cap, partitions grow instead.
MAX_PARTS = 1_000_000
WORDS_PER_CALL = 256


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer, along with its token sizes in bytes if it pre-tokenizes with only the GPT-2 pattern.

    Cached per worker, because the library never frees the memory of a tokenizer's word cache.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return tokenizer, np.array(
            [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        )
    return tokenizer, None


class TextTokenizer:
    """Batch text encoder that matches the ``tokenizers`` library, treating special tokens as ordinary text."""

    def __init__(self, definition: str):
        self._library, self._token_sizes = _load_tokenizer(definition)
        self.vocabulary_size = self._library.get_vocab_size()
        self.encode = (
            self._encode_texts
            if self._token_sizes is None
            else WordwiseEncoder(self._encode_words)
        )

    def _encode_texts(self, texts: pa.Array) -> Ragged:
        # Encode one text per call so that the library stays on the task's own thread.
        encoded = [
            self._library.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )[0].ids
            for text in texts.to_pylist()
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets([len(ids) for ids in encoded]),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenated where pre-tokenization restores the boundary, then split the ids by byte size."""
        raw = Ragged.from_arrow(words)
        can_concat = np.isin(
            raw.offsets,
            find_word_starts(Ragged(raw.values, raw.offsets[:0])),
            kind="table",
        )
        can_concat[::WORDS_PER_CALL] = can_concat[-1] = False
        ids = self._encode_texts(
            Ragged(raw.values, raw.offsets[~can_concat]).to_binary()
        ).values
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), raw.offsets),
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_json: Path | str,
    end_id: int,
    shard_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id`` to each, and write them to a new store sorted by id.

    A null or empty text is encoded as just ``end_id``. Null ids sort last, and duplicate ids are ordered by text. Each
    shard holds about ``shard_bytes`` of text. Fails if a store already exists at ``path``.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_json).read_text(encoding="utf-8")
    )
    texts_df = docs_df.select(
        "doc_id", to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
    )
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = min(
        MAX_PARTS,
        max(spark.sparkContext.defaultParallelism, total_bytes // TEXT_BYTES_PER_PART),
    )
    sort_key = F.asc_nulls_last("doc_id")
    shard_schema = (
        f"offset bigint, size bigint, doc_ids array<{dict(docs_df.dtypes)['doc_id']}>, doc_lengths array<bigint>, "
        "terminals bigint, rules binary, rule_lengths binary, sequence binary"
    )
    (
        texts_df.repartitionByRange(num_partitions, sort_key)
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(
            partial(_compress_part, definition, end_id, shard_bytes), shard_schema
        )
        .withColumn("part", F.spark_partition_id())
        .write.options(**LARGE_ROW_PARQUET_OPTIONS)
        .parquet(f"{path}/shards", compression="none")
    )
    part_sizes_df = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("size").alias("part_size"))
    )
    part_start = F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")
    part_sizes_df.withColumn("part_start", part_start).write.parquet(f"{path}/parts")


def _compress_part(
    definition: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer, offset = None, 0
    for docs in rebatch(batches, "text", shard_bytes):
        tokenizer = tokenizer or TextTokenizer(definition.value)
        encoded = tokenizer.encode(docs["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        grammar = compress(ids, max(tokenizer.vocabulary_size, end_id + 1))
        yield pa.record_batch(
            {
                "offset": [offset],
                "size": [len(ids)],
                "doc_ids": to_list_array(docs["doc_id"], np.array([0, len(docs)])),
                "doc_lengths": [encoded.lengths + 1],
                "terminals": [grammar.terminals],
                "rules": [grammar.rules.tobytes()],
                "rule_lengths": [grammar.rule_lengths.astype("<u4").tobytes()],
                "sequence": [grammar.sequence.tobytes()],
            }
        )
        offset += len(ids)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    shards_df = _with_shard_starts(
        spark.read.parquet(f"{path}/shards"), spark.read.parquet(f"{path}/parts")
    )
    id_type = shards_df.schema["doc_ids"].dataType.elementType.simpleString()
    return shards_df.mapInArrow(
        _decode_documents,
        f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary",
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard, decoding only that range."""
    parts_df = spark.read.parquet(f"{path}/parts").where(
        f"part_start < {stop:d} AND part_start + part_size > {start:d}"
    )
    first, last = parts_df.agg(F.min("part"), F.max("part")).first()
    shards_df = _with_shard_starts(
        spark.read.parquet(f"{path}/shards").where(F.col("part").between(first, last)),
        parts_df,
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _read_grammars(batches):
            shard_start = shard["start"][0].as_py()
            ids = grammar.decode(start - shard_start, stop - shard_start).astype(
                np.int64
            )
            yield pa.record_batch({"start": [max(start, shard_start)], "ids": [ids]})

    overlapping_df = shards_df.where(
        f"greatest(start, {start:d}) < least(start + size, {stop:d})"
    )
    return overlapping_df.mapInArrow(decode, "start bigint, ids array<bigint>")


def _with_shard_starts(shards_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    prepare_workers(shards_df.sparkSession)
    return shards_df.join(F.broadcast(parts_df), "part").withColumn(
        "start", F.col("part_start") + F.col("offset")
    )


def _read_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            terminals, rules, lengths, sequence = (
                batch[name][row].as_py()
                for name in ("terminals", "rules", "rule_lengths", "sequence")
            )
            rules, sequence = (
                np.frombuffer(symbols, choose_symbol_dtype(terminals))
                for symbols in (rules, sequence)
            )
            yield batch.slice(row, 1), Grammar(
                terminals, rules.reshape(-1, 2), np.frombuffer(lengths, "<u4"), sequence
            )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _read_grammars(batches):
        offsets = lengths_to_offsets(shard["doc_lengths"].flatten().to_numpy())
        ids = Ragged(grammar.decode(0, len(grammar)).astype("<u4"), offsets)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].flatten(),
                "start": shard["start"][0].as_py() + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary().cast(pa.binary()),
            }
        )
