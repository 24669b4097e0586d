"""Pass whole texts to Python workers in size-bounded Arrow batches, and split them into words."""

import string
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicklens.llm.arrays import (
    Ragged,
    to_list_array,
    combine,
    lengths_to_offsets,
    find_runs,
)
from clicklens.storage import ship_package

BATCH_BYTES = 4 << 20
SPACE = 0x20
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Words up to this many bytes use a vectorized hash over 8-byte chunks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def _build_byte_map(separators: Iterable[int], lower_case: bool) -> bytes:
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables for word splitting, which map every separator to a space. Lowercasing only affects A-Z.
WHITE_SPACE_BYTE_MAP = _build_byte_map(string.whitespace.encode(), lower_case=False)
LOWERCASE_WHITE_SPACE_BYTE_MAP = _build_byte_map(
    string.whitespace.encode(), lower_case=True
)
LOWERCASE_PUNCTUATION_BYTE_MAP = _build_byte_map(
    [byte for byte in range(128) if not chr(byte).isalnum()], lower_case=True
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size, unless the session already sets it.

    With Spark's default, a batch of long texts can take tens of megabytes, with several copies held off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES * 7 // 8))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, to at most ``max_bytes`` of ``column`` per batch. An oversized row gets its own batch."""
    pending = []
    for batch in filter(len, batches):
        merged = pa.concat_batches([*pending, batch]) if pending else batch
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(merged[column]).to_numpy() + 1, max_bytes
        )
        yield from (merged[row_slice] for row_slice in full_slices)
        pending = [merged[last_slice]]
    yield from pending


def apply_text_udf(
    text: Column | str,
    schema_ddl: str,
    init_task: Callable[[], Callable[[pa.Array], Sequence]],
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow UDF to each whole text and return a struct column with the schema ``schema_ddl``.

    ``init_task`` runs once per task and returns a function that maps a batch of UTF-8 texts to one array per field.
    """
    prepare_workers(SparkSession.active())
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or init_task()
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield pa.record_batch(
                    list(batch_fn(texts[row_slice])), schema=arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(to_utf8_bytes(text))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. ``spelled`` holds one row of bytes per word, including a trailing space;
    ``offsets`` gives each text's range of word indices."""

    spelled: Ragged
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_map: bytes) -> Self:
        raw = Ragged.from_arrow(texts)
        padded = np.insert(raw.values, raw.offsets[1:], SPACE)
        translated = np.frombuffer(padded.tobytes().translate(byte_map), np.uint8)
        in_word = translated != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        word_bytes = translated[in_word | is_word_end]
        word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
        text_starts = raw.offsets + np.arange(len(raw) + 1)
        return cls(
            Ragged(word_bytes, word_offsets),
            np.searchsorted(np.flatnonzero(is_word_end), text_starts),
        )

    def __len__(self) -> int:
        return len(self.spelled)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words and return their ids, which are only comparable within this batch."""
        return self.spelled.to_binary().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        starts = self.spelled.offsets[:-1]
        lengths = self.spelled.lengths - 1
        buffer = self.spelled.values.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
        hashes = lengths.astype(np.uint64)
        pending = np.arange(len(self))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            hashes[pending] = combine(
                hashes[pending], uint64_view[starts[pending] + offset] << excess_bits
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh64_intdigest(
                buffer[starts[i] : starts[i] + lengths[i]]
            )
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``mask`` with single spaces."""
        lengths = self.spelled.lengths
        selected = Ragged(
            self.spelled.values[np.repeat(mask, lengths)],
            lengths_to_offsets(lengths * mask)[self.offsets],
        )
        return pc.binary_slice(selected.to_binary(), 0, -1)

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of words selected by ``mask`` as ``SPANS_TYPE``: half-open, 0-based word ranges."""
        text_indices = Ragged(mask, self.offsets).rows()
        starts, stops = find_runs(mask, text_indices)
        text_starts = self.offsets[text_indices[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "stop"]
        )
        return to_list_array(spans, np.searchsorted(starts, self.offsets))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase form (a space unless a letter or mark) and a letter mask."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    word_code_points = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase_map = np.full(len(categories), SPACE, np.uint32)
    lowercase_map[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points.tolist()
    ]
    return lowercase_map, categories == "L"


def extract_letter_runs(texts: pa.Array) -> Ragged:
    """Return the lowercased code points of each text's letter runs, with a space after each run."""
    lowercase_map, is_letter = _build_character_tables()
    decoded = [text.decode(errors="replace") + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    lengths = [len(text) for text in decoded]
    characters = Ragged(lowercase_map.take(code_points), lengths_to_offsets(lengths))
    has_letter = Ragged(is_letter.take(code_points), characters.offsets).sums() > 0
    in_word = characters.values != SPACE
    return characters.where(
        (in_word | np.roll(in_word, 1)) & np.repeat(has_letter, lengths)
    )
