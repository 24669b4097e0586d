"""Brute-force reference implementations of the corpus jobs. Documents are (id, text) pairs with non-null text."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.corpora import assign_fold


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def exact_copies(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return [
        (doc_id, min_doc_id(ids), len(ids), doc_id == min_doc_id(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def simhash(text: str) -> int:
    words = split_words(lower(text))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for node in nodes}
    for left, right in edges:
        if component[left] is not component[right]:
            merged = component[left] | component[right]
            component.update(dict.fromkeys(merged, merged))
    return component


def find_hamming_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_near_duplicates(docs) -> list[tuple]:
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in docs]
    fingerprints = [fp for _, fp in hashed_docs]
    component = components(fingerprints, find_hamming_pairs(fingerprints, 3))
    return [
        (
            doc_id,
            f"{fp:016x}",
            min_doc_id(
                other_id
                for other_id, other_fp in hashed_docs
                if other_fp in component[fp]
            ),
        )
        for doc_id, fp in hashed_docs
    ]


def unigram_scores(docs) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if assign_fold(doc_id, 7) != 2
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def find_benchmark_passages(docs, benchmark_items) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in word_ngrams(tokenize(text), min(10, len(tokenize(text)))):
            ngram_index[ngram].add(item_id)
    rows = []
    ngram_sizes = {len(ngram) for ngram in ngram_index} - {0}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= ngram_index[ngram] - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                bool(hit_positions),
            )
        )
    return rows


def without_repeats(docs, ngram_size: int = 20) -> list[tuple]:
    """Remove repeated n-grams and return each document's id, word count, removed word count and remaining text."""
    rows, seen = [], set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), remaining_text))
    return rows
