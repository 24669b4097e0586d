"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clicklens.llm.arrays import Ragged, reduce_windows, hash_rows, factorize
from clicklens.llm.texts import SPACE, extract_letter_runs

# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
UNIFORM_PROBABILITY = 2.0**-17


class SortedHashes(NamedTuple):
    """A map from 64-bit hashes to numeric values, with binary search lookups."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class NgramOrder(NamedTuple):
    """Tables for one n-gram order: ``P(c | context) = discounted[context + c] + backoff[context] * P(c | context[1:])``."""

    discounted: SortedHashes
    backoff: SortedHashes


class CharNgrams(NamedTuple):
    """The character n-grams of a batch of texts."""

    distinct: np.ndarray  # one row of code points per n-gram
    of_text: Ragged  # per text, the index into `distinct` of the n-gram ending at each character


def extract_char_ngrams(texts: pa.Array, order: int) -> CharNgrams:
    """Extract the n-gram ending at each character of the normalized texts, left-padding each text with spaces."""
    characters = extract_letter_runs(texts)
    pad_width = order - 1
    padded = np.insert(
        characters.values, np.repeat(characters.offsets[:-1], pad_width), SPACE
    )
    starts = np.arange(len(characters.values)) + pad_width * characters.rows()
    ngram_ids, first_indices = factorize(
        reduce_windows(padded.astype(np.uint64), order)[starts]
    )
    return CharNgrams(
        padded[starts[first_indices, None] + np.arange(order)],
        Ragged(ngram_ids, characters.offsets),
    )


def estimate_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramOrder]:
    """Estimate a model from the counts of its distinct highest-order n-grams and return its orders, lowest first.

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram. Each order's
    discount is estimated from the number of n-grams with counts of one and two.
    """
    orders = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        contexts, context_ids = np.unique(
            hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        context_totals = np.bincount(context_ids, counts)
        successor_counts = np.bincount(context_ids)
        keys, sort_indices = np.unique(hash_rows(ngrams), return_index=True)
        discounted = SortedHashes(
            keys,
            ((counts - discount) / context_totals[context_ids])[sort_indices].astype(
                np.float32
            ),
        )
        orders.append(
            NgramOrder(
                discounted,
                SortedHashes(
                    contexts,
                    (discount * successor_counts / context_totals).astype(np.float32),
                ),
            )
        )
        _, first_indices, counts = np.unique(
            hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return orders[::-1]


def compute_cross_entropies(
    models: Sequence[list[NgramOrder]], ngrams: CharNgrams
) -> Iterator[np.ndarray]:
    """Yield each model's per-text cross-entropies in bits per character. Empty texts score 0."""
    suffixes = [
        ngrams.distinct[:, -length:]
        for length in range(1, ngrams.distinct.shape[1] + 1)
    ]
    # Sort and deduplicate the keys to speed up the binary searches, and reuse them across all models.
    keys = [
        [
            np.unique(hash_rows(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    for model in models:
        probabilities = np.full(len(ngrams.distinct), UNIFORM_PROBABILITY)
        for order, ((ngram_keys, ngram_ids), (context_keys, context_ids)) in zip(
            model, keys, strict=True
        ):
            probabilities *= order.backoff.get(context_keys, 1)[context_ids]
            probabilities += order.discounted.get(ngram_keys, 0)[ngram_ids]
        neg_log_probs = Ragged(
            (-np.log2(probabilities)).take(ngrams.of_text.values),
            ngrams.of_text.offsets,
        )
        yield neg_log_probs.sums() / np.maximum(neg_log_probs.lengths, 1)
