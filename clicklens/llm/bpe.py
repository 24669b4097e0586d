"""Byte-level BPE encoding and decoding in SQL, run by an in-process DuckDB database in each partition."""

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.arrays import Ragged, to_list_array, lengths_to_offsets
from clicklens.llm.pretokenizing import WordwiseEncoder
from clicklens.llm.texts import prepare_workers, slice_by_size, apply_text_udf

# The GPT-2 pre-tokenization pattern. Each match is a *piece*, and tokens never cross piece boundaries.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ROWS_PER_QUERY = 1 << 18
# Merge time is quadratic in piece length, so pieces longer than two strides are merged in overlapping windows.
STRIDE = 64

# A token's id is its rank. Two tokens can merge if their concatenated bytes are in the vocabulary.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id::BIGINT << 32 | tail.id AS pair, cuts.id AS rank
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) cuts
JOIN vocabulary head ON head.digits = cuts.digits[:cut]
JOIN vocabulary tail ON tail.digits = cuts.digits[cut + 1:]
"""

# Each iteration merges one pair per word. A word with no mergeable pair is emitted once more, flagged as final.
CONTRACT_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, position, id, next_id, false AS final FROM byte_tokens
    UNION ALL (
        WITH open AS (SELECT * FROM tokens WHERE NOT final),
        best AS (
            SELECT word, min(rank::BIGINT << 32 | position) AS choice, (choice >> 32)::INT AS merged_id,
                (choice & 4294967295)::INT AS place
            FROM open JOIN merges ON merges.pair = (open.id::BIGINT << 32 | open.next_id)
            GROUP BY word
        )
        SELECT word,
            CASE WHEN position > place THEN position - 1 ELSE position END,
            CASE WHEN position = place + 1 THEN merged_id ELSE id END,
            CASE WHEN position = place - 1 THEN merged_id ELSE next_id END,
            place IS NULL
        FROM open LEFT JOIN best USING (word)
        WHERE position IS DISTINCT FROM place
    )
)
SELECT word, id FROM tokens WHERE final ORDER BY word, position
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS content, count(*) AS known
FROM placed_ids JOIN vocabulary USING (id)
GROUP BY text
"""


class BytePairCodec:
    """BPE column functions backed by a rank file, which has one Base64-encoded token and its rank per line.

    The file is read on the driver and broadcast, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, rank_file: Path | str):
        lines = [
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        ]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                f"{rank_file} is not a byte-level vocabulary: it lacks a single byte"
            )
        prepare_workers(spark)
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text returns an empty array."""

        def init_task():
            database = BytePairDatabase(self._ranks.value)
            return lambda texts: [database.encode(texts).to_lists()]

        return apply_text_udf(text, "ids array<int>", init_task)["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return empty bytes for a null array, and null if any id is null or unknown."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            database = BytePairDatabase(self._ranks.value)
            for id_lists in batches:
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                yield database.decode(
                    Ragged(
                        id_lists.flatten().fill_null(-1).to_numpy(),
                        lengths_to_offsets(lengths),
                    )
                )

        return F.arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token ``ids`` and their ``decoded`` bytes, using one Python UDF instead of two."""

        def init_task():
            database = BytePairDatabase(self._ranks.value)
            return lambda texts: [
                (ids := database.encode(texts)).to_lists(),
                database.decode(ids),
            ]

        return apply_text_udf(text, "ids array<int>, decoded binary", init_task)


class BytePairDatabase:
    """Per-task in-memory database holding the vocabulary and the merge table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_sizes = {rank: len(token) for token, rank in ranks.items()}
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = pa.table(
            {"id": self._ids, "digits": [token.hex() for token in ranks]}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(MERGE_TABLE_SQL)
        self.encode = WordwiseEncoder(self._encode_words)

    def _query(self, sql: str, view_name: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return pa.table(self._database.sql(sql))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        splits = [
            SPLIT_PATTERN.findall(word.decode(errors="replace"))
            for word in words.to_pylist()
        ]
        pieces = pa.array(
            [piece for split in splits for piece in split], pa.large_binary()
        ).dictionary_encode()
        ids = Ragged.from_arrow(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            ids.values,
            ids.offsets[lengths_to_offsets([len(split) for split in splits])],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces by vocabulary lookup, falling back to BPE merges (windowed for long pieces)."""
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > 2 * STRIDE
        in_vocab, short, long = map(
            np.flatnonzero,
            (vocab_idx >= 0, (vocab_idx < 0) & ~is_long, (vocab_idx < 0) & is_long),
        )
        encoded = [
            to_list_array(self._ids[vocab_idx[in_vocab]], np.arange(len(in_vocab) + 1)),
            *self._contract(pieces.take(short)),
            self._contract_in_windows(pieces.take(long).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab, short, long]), kind="stable")
        )

    def _contract(self, pieces: pa.Array) -> Iterator[pa.Array]:
        """Apply BPE merges to non-empty pieces until no pair can merge, yielding token ids in bounded batches."""
        for chunk in slice_by_size(pc.binary_length(pieces).to_numpy(), ROWS_PER_QUERY):
            piece_bytes = Ragged.from_arrow(pieces[chunk])
            ids = self._byte_ids[piece_bytes.values]
            next_ids = np.roll(ids, -1)
            next_ids[piece_bytes.offsets[1:] - 1] = -1
            words = piece_bytes.rows().astype(np.int32)
            positions = np.arange(len(ids), dtype=np.int32)
            merged = self._query(
                CONTRACT_SQL,
                "byte_tokens",
                word=words,
                position=positions,
                id=ids,
                next_id=next_ids,
            )
            yield to_list_array(
                merged["id"].to_numpy(),
                lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
            )

    def _contract_in_windows(self, pieces: list[bytes]) -> pa.Array:
        """Encode long pieces exactly by splicing the encodings of overlapping windows.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
        Two windows that have the same token at the same byte offset can therefore be spliced at that token without
        changing the result.
        """

        def encode_all(windows: list[bytes]) -> list[list[int]]:
            return [
                ids
                for batch in self._contract(pa.array(windows, pa.large_binary()))
                for ids in batch.to_pylist()
            ]

        aligned_windows = list(
            {
                piece[i : i + 2 * STRIDE]
                for piece in pieces
                for i in range(0, len(piece) - STRIDE, STRIDE)
            }
        )
        ids_by_window = dict(
            zip(aligned_windows, encode_all(aligned_windows), strict=True)
        )
        encode_unaligned = lru_cache(lambda window: encode_all([window])[0])

        def encode_with_offsets(
            piece: bytes, start: int, stop: int
        ) -> list[tuple[int, int]]:
            ids = ids_by_window.get(piece[start:stop]) or encode_unaligned(
                piece[start:stop]
            )
            return list(
                zip(
                    accumulate(map(self._token_sizes.get, ids), initial=start),
                    ids,
                    strict=False,
                )
            )

        encoded = []
        for piece in pieces:
            tokens = encode_with_offsets(piece, 0, 2 * STRIDE)
            for start in range(STRIDE, len(piece) - STRIDE, STRIDE):
                stop, lookback = start + 2 * STRIDE, 2
                # If token boundaries are misaligned, as in a long run of one character, retry from an earlier token.
                while not _splice_tokens(
                    tokens, encode_with_offsets(piece, start, stop)
                ):
                    start, lookback = (
                        tokens[-min(lookback, len(tokens))][0],
                        2 * lookback,
                    )
            encoded.append([token_id for _, token_id in tokens])
        return pa.array(encoded, pa.list_(pa.int32()))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes, or to null if it contains an unknown id."""
        parts = [[] for _ in range(len(ids))]
        known_counts = np.zeros(len(ids), np.int64)
        rows = ids.rows().astype(np.int32)
        for start in range(0, len(rows), ROWS_PER_QUERY):
            chunk = slice(start, start + ROWS_PER_QUERY)
            positions = np.arange(len(rows[chunk]), dtype=np.int32)
            decoded = self._query(
                DECODE_SQL,
                "placed_ids",
                text=rows[chunk],
                position=positions,
                id=ids.values[chunk],
            )
            for row, content, count in zip(*decoded.to_pydict().values(), strict=True):
                parts[row].append(content)
                known_counts[row] += count
        return pa.array(
            [b"".join(row_parts) for row_parts in parts],
            pa.binary(),
            mask=known_counts < ids.lengths,
        )


def _splice_tokens(
    tokens: list[tuple[int, int]], next_tokens: list[tuple[int, int]]
) -> bool:
    """Splice the next window's ``(offset, id)`` pairs into ``tokens`` in place and return whether it succeeded.

    Splicing requires that the two sequences share a pair or both start at offset 0.
    """
    index_by_token = {token: i for i, token in enumerate(next_tokens)}
    for index in reversed(range(len(tokens))):
        if (
            tokens[index] in index_by_token
            or tokens[index][0] == next_tokens[0][0] == 0
        ):
            tokens[index:] = next_tokens[index_by_token.get(tokens[index], 0) :]
            return True
        if tokens[index][0] <= next_tokens[0][0]:
            break
    return False
