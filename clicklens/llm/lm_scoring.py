"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.arrays import (
    Ragged,
    to_list_array,
    combine,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)
from clicklens.llm.blocks import pack_blocks, unpack_block
from clicklens.llm.bloom_counts import (
    COUNT_BY_LEVEL,
    KEY_COUNTS_SCHEMA,
    ShardedFilter,
    build_level_lookup,
    count_keys,
    load_broadcast_filter,
    probe,
)
from clicklens.llm.texts import (
    LOWERCASE_WHITE_SPACE_BYTE_MAP,
    Words,
    prepare_workers,
    rebatch,
    to_utf8_bytes,
)
from clicklens.session import task_count
from clicklens.storage import LARGE_ROW_PARQUET_OPTIONS, Scratch, materialize

ORDER = 2
# Interpolation weight of a frequent context against the next lower order; halved at HALF_CONFIDENCE_COUNT occurrences.
CONTEXT_WEIGHT = 0.4
HALF_CONFIDENCE_COUNT = 2

TEXT_BYTES_PER_SHARD = 8 << 20
MAX_BROADCAST_FILTER_BYTES = 256 << 20
COMMON_WORDS_BYTES = 16 << 20
# Use small batches because a worker holding the entire filter has less memory for texts.
SCORED_BATCH_BYTES = 1 << 20

# Sentinel hash marking the start and end of a text.
_BOUNDARY_HASH = np.uint64(0x8000000000000001)


@dataclass(frozen=True)
class NgramModel:
    """Counts produced by :func:`fit_ngram_model`. Tokens are a text's lowercased words plus an end-of-text token."""

    order: int
    texts: int
    tokens: int
    distinct_tokens: int
    word_counts: DataFrame
    ngram_counts: ShardedFilter

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_FILTER_BYTES,
        common_words_bytes: int = COMMON_WORDS_BYTES,
    ) -> DataFrame:
        """Compute the log10 probability of the full text for each row of ``docs`` (``doc_id``, ``text``).

        ``score`` interpolates across n-gram orders using the filter's counts. ``base_score`` is an exact unigram
        baseline with add-one smoothing, and ``n_known`` is how many of the ``n_tokens`` were seen in training. A null
        or empty text has only the end-of-text token. Both scores are 0 if the model has no training texts.

        The filter is broadcast if it fits in ``max_broadcast_bytes``; otherwise the n-grams are shuffled to its shards,
        with the same result. Exact counts are broadcast for the most frequent words and joined for the rest.
        """
        denominator = self.tokens + self.distinct_tokens + 1
        scorer = _Scorer(
            self.order,
            self.texts,
            denominator,
            self._broadcast_common_words(common_words_bytes),
        )
        schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {_Scorer.COLUMNS}"
        with Scratch() as scratch:
            if broadcast_filter := self.ngram_counts.broadcast(max_broadcast_bytes):
                texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
                scored = texts.mapInArrow(
                    partial(scorer.with_whole_filter, broadcast_filter), schema
                )
            else:
                blocks = scratch.store(pack_blocks(docs), **LARGE_ROW_PARQUET_OPTIONS)
                probe_results = self.ngram_counts.probe_remotely(
                    blocks, scorer.keys_of_block
                )
                cogrouped = blocks.groupBy("block").cogroup(
                    probe_results.groupBy("block")
                )
                scored = cogrouped.applyInArrow(
                    lambda block, results: scorer.with_answers(block, results), schema
                )
            scored = scratch.store(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            for broadcast_var in filter(None, (broadcast_filter, scorer.common_words)):
                broadcast_var.destroy()
            return materialize(self._add_rare_words(scored, denominator))

    def _broadcast_common_words(self, max_bytes: int) -> Broadcast:
        """Broadcast word counts, using the lowest power-of-two frequency cutoff that fits in ``max_bytes``."""
        bucketed = self.word_counts.withColumn("power", F.floor(F.log2("count")))
        sizes = sorted(
            bucketed.groupBy("power").agg(F.sum(F.length("word") + 12)).collect(),
            reverse=True,
        )
        cumulative_sizes = np.cumsum([size for _, size in sizes])
        selected_powers = [
            power
            for (power, _), total in zip(sizes, cumulative_sizes, strict=True)
            if total <= max_bytes
        ]
        common_words = (
            bucketed.where(F.col("power").isin(selected_powers))
            .drop("power")
            .toArrow()
            .combine_chunks()
        )
        return self.word_counts.sparkSession.sparkContext.broadcast(common_words)

    def _add_rare_words(self, scored: DataFrame, denominator: int) -> DataFrame:
        rare_word_totals = (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
        return scored.join(rare_word_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(denominator)).alias(
                "base_score"
            ),
            "score",
        )


def fit_ngram_model(
    docs: DataFrame, scratch: Scratch, order: int = ORDER
) -> NgramModel:
    """Count all words and n-grams up to ``order`` in the ``text`` column, storing the model's tables in ``scratch``."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    text_count, total_bytes = texts.agg(
        F.count("*"), F.sum(F.length("text") + 1)
    ).first()
    shard_count = max(
        task_count(spark), math.ceil((total_bytes or 0) / TEXT_BYTES_PER_SHARD)
    )
    key_counts = texts.mapInArrow(
        partial(_count_ngrams, order, shard_count), KEY_COUNTS_SCHEMA
    )
    ngram_counts = ShardedFilter.build(key_counts, shard_count, scratch)
    partial_word_counts = texts.mapInArrow(_count_words, "word binary, count bigint")
    word_counts = scratch.store(
        partial_word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    distinct_words, total_words = word_counts.agg(F.count("*"), F.sum("count")).first()
    total_tokens = (total_words or 0) + text_count
    distinct_tokens = distinct_words + (text_count > 0)
    return NgramModel(
        order, text_count, total_tokens, distinct_tokens, word_counts, ngram_counts
    )


class _Tokens:
    """Word hashes for a batch of texts, with a boundary token before and after each text."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts, LOWERCASE_WHITE_SPACE_BYTE_MAP)
        lengths = self.words.counts + 2
        self.hashes = np.insert(
            self.words.hashes(), np.repeat(self.words.offsets, 2)[1:-1], _BOUNDARY_HASH
        )
        self.places = Ragged(
            concat_ranges(np.zeros_like(lengths), lengths), lengths_to_offsets(lengths)
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``, yield n-gram keys by end position and a mask of those within a single text."""
        keys = self.hashes
        for length in range(1, order + 1):
            yield keys, self.places.values >= length - 1
            keys = combine(np.roll(keys, 1), self.hashes)

    def events(self, order: int) -> np.ndarray:
        """Return the keys of all n-grams ending in a predicted token. The start boundary is used only as context."""
        return np.concatenate(
            [
                keys[is_valid & (self.places.values > 0)]
                for keys, is_valid in self.ngrams(order)
            ]
        )


def _count_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        yield count_keys(_Tokens(batch["text"]).events(order), shard_count)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        words, counts = (
            Words.split(batch["text"], LOWERCASE_WHITE_SPACE_BYTE_MAP)
            .spelled.to_binary()
            .value_counts()
            .flatten()
        )
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring logic."""

    COLUMNS = "n_tokens bigint, score double, n_known bigint, log_counts double, rare_words array<binary>"

    order: int
    ends: int
    denominator: int
    common_words: Broadcast

    def with_whole_filter(
        self, shards: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup_levels = partial(probe, load_broadcast_filter(shards))
        for batch in rebatch(batches, "text", SCORED_BATCH_BYTES):
            yield self._score(batch, lookup_levels)

    def keys_of_block(self, content: bytes) -> np.ndarray:
        return _Tokens(unpack_block(content)["text"]).events(self.order)

    def with_answers(self, block: pa.Table, probe_results: pa.Table) -> pa.Table:
        return pa.table(
            self._score(
                unpack_block(block["content"][0].as_py()),
                build_level_lookup(probe_results),
            )
        )

    def _score(
        self, docs: pa.RecordBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        tokens = _Tokens(docs["text"])
        scores = {
            "n_tokens": tokens.words.counts + 1,
            "score": self._log_probabilities(tokens, lookup_levels),
        }
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                **scores,
                **self._common_word_totals(tokens.words),
            }
        )

    def _log_probabilities(
        self, tokens: _Tokens, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        probs = lower_order_counts = None
        for keys, is_valid in tokens.ngrams(self.order):
            codes, first_indices = factorize(keys := keys[is_valid])
            counts = np.zeros(len(is_valid))
            counts[is_valid] = COUNT_BY_LEVEL[lookup_levels(keys[first_indices])][codes]
            if lower_order_counts is None:
                probs = np.minimum((counts + 1) / self.denominator, 1)
            else:
                # An n-gram cannot outnumber its prefix or suffix; this cap removes most Bloom filter false positives.
                context_counts = np.roll(lower_order_counts, 1) * is_valid
                counts = np.minimum(
                    counts, np.minimum(context_counts, lower_order_counts)
                )
                probs += (
                    CONTEXT_WEIGHT
                    * (counts - context_counts * probs)
                    / (context_counts + HALF_CONFIDENCE_COUNT)
                )
            lower_order_counts = counts
        return Ragged(
            np.log10(probs) * (tokens.places.values > 0), tokens.places.offsets
        ).sums()

    def _common_word_totals(self, words: Words) -> dict:
        """Return each text's baseline totals for common words and the end-of-text token, plus its remaining words."""
        common_words = self.common_words.value
        word_bytes = words.spelled.to_binary().cast(pa.binary())
        encoded = word_bytes.dictionary_encode()
        batch_indices = (
            pc.index_in(common_words["word"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros(len(encoded.dictionary))
        counts[batch_indices[batch_indices >= 0]] = common_words["count"].to_numpy()[
            batch_indices >= 0
        ]
        log_counts = Ragged(
            np.log10(counts + 1)[encoded.indices.to_numpy()], words.offsets
        )
        is_rare = log_counts.values == 0
        rare_per_text = Ragged(is_rare, words.offsets).sums()
        return {
            "n_known": words.counts - rare_per_text + (self.ends > 0),
            "log_counts": log_counts.sums() + math.log10(self.ends + 1),
            "rare_words": to_list_array(
                word_bytes.filter(is_rare), lengths_to_offsets(rare_per_text)
            ),
        }
