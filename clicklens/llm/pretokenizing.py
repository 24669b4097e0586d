"""Shared utilities for byte-level tokenizers: vocabulary file lookup and per-partition caching of word encodings."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicklens.llm.arrays import Ragged

# Memory limit for cached words and token ids. When it is exceeded, the newer half of the cache is evicted.
MEMORY_BYTES = 48 << 20

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MAY_START_WORD = bytes(byte in b" \n,." for byte in range(256))


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory) / name


def find_word_starts(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing GPT-2 pre-tokenization.

    No match of the GPT-2 pattern crosses from non-whitespace into whitespace or from a letter into punctuation, and it
    has no lookbehind. It is therefore safe to split at the start of a text, before each space or line feed that follows
    a character known not to be whitespace, and before each comma or period that follows a-z.
    """
    content = texts.values
    candidates = (
        np.flatnonzero(
            np.frombuffer(content[2:].tobytes().translate(_MAY_START_WORD), bool)
        )
        + 2
    )
    last = content[candidates - 1]
    penultimate = content[candidates - 2]
    after_space = (last <= 0x20) | (
        (last >= 0x80) & np.isin(penultimate, _MULTIBYTE_SPACE_PENULTIMATE_BYTES)
    )
    is_boundary = np.where(
        content[candidates] <= 0x20,
        ~after_space,
        (last >= ord("a")) & (last <= ord("z")),
    )
    is_start = np.zeros(len(content) + 1, bool)
    is_start[candidates[is_boundary]] = is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


class WordwiseEncoder:
    """Encode texts word by word, calling ``encode_words`` to map only uncached words to lists of token ids."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        memory_bytes: int = MEMORY_BYTES,
    ):
        self._encode_words = encode_words
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> Ragged:
        content = Ragged.from_arrow(texts)
        starts = find_word_starts(content)
        words = Ragged(content.values, starts).to_binary().dictionary_encode()
        ids = Ragged.from_arrow(self._look_up(words.dictionary).take(words.indices))
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, content.offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            # Keep the older half, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Keep the hash table small by building it from the batch's words rather than the much larger cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(new_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words).cast(self._ids.type)]
            )
        return self._ids.take(cache_indices)
