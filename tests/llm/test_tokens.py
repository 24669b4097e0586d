"""Test byte-pair encoding and the token store using reference tokenizer libraries and round-trip checks."""

import base64
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clicklens.llm import jobs
from clicklens.llm.bpe import SPLIT_PATTERN, BytePairCodec, BytePairDatabase
from clicklens.llm.pretokenizing import WordwiseEncoder, resolve_tokenizer_file
from clicklens.llm.repair import compress
from clicklens.llm.token_store import TextTokenizer, read_range, write_token_store
from clicklens.storage import create_small_dataframe
from tests.llm.brute_force import sha256
from tests.support import sort_rows, collect_sorted_rows

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_TEXTS = st.lists(
    st.text(WHITESPACE_CHARS + "aes'tl1.,é€Ā日😀", max_size=30), min_size=1
)
REPEATED_UNITS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 60))
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = map(
        bytes.split,
        resolve_tokenizer_file(jobs.MULTILINGUAL_RANKS_FILE).read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(
    texts: list[str], filename: str = jobs.TRAINING_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(filename)))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def encode_all(encode, texts: list[str]) -> list[list[int]]:
    return encode(pa.array(texts, pa.binary())).to_lists().to_pylist()


def test_bpe_matches_tiktoken_and_round_trips(spark, corpus, ranks):
    encoded = build_tiktoken_encoding(ranks).encode_ordinary_batch(
        [text for _, text in corpus.texts]
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(corpus.texts, encoded, strict=True)
    ]
    assert collect_sorted_rows(
        jobs.encode_and_decode(spark, corpus.folder)
    ) == sort_rows(expected)


def test_unicode_whitespace_encoding_matches_reference_tokenizers(ranks):
    database = BytePairDatabase(ranks)
    tiktoken_encoding = build_tiktoken_encoding(ranks)
    tokenizer_json = resolve_tokenizer_file(jobs.TRAINING_TOKENIZER_FILE).read_text()
    tokenizer = TextTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None)
    @given(EDGE_CASE_TEXTS)
    def assert_encodings_match(texts):
        assert encode_all(database.encode, texts) == [
            tiktoken_encoding.encode_ordinary(text) for text in texts
        ]
        assert encode_all(tokenizer.encode, texts) == [
            reference_tokenizer.encode(text).ids for text in texts
        ]

    assert_encodings_match()


def test_bpe_matches_tiktoken_on_long_pretokens(ranks):
    rng = random.Random(5)
    units = ("-", "ha", "0", "\n", "日本")
    texts = [
        prefix + unit * count
        for prefix in ("", "x", " é")
        for unit in units
        for count in (129, 777)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("ab", "etaoinshr", ".-*")
    ]
    assert encode_all(BytePairDatabase(ranks).encode, texts) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(4))
def test_bpe_supports_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in (*range(12), 100, 400)]
    assert encode_all(BytePairDatabase(ranks).encode, texts) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_separate_encode_and_decode_handle_nulls_and_invalid_ids(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_file(jobs.MULTILINGUAL_RANKS_FILE))
    texts_df = create_small_dataframe(
        spark, [("Grüße,  world",), (None,)], "text string"
    )
    assert collect_sorted_rows(
        texts_df.select(codec.decode(codec.encode("text")).cast("string"))
    ) == [("",), ("Grüße,  world",)]
    token_ids_df = create_small_dataframe(
        spark,
        [(1, None), (2, [0, 10**6]), (3, [None]), (4, [0, 0])],
        "key int, ids array<int>",
    )
    assert collect_sorted_rows(token_ids_df.select("key", codec.decode("ids"))) == [
        (1, b""),
        (2, None),
        (3, None),
        (4, b"!!"),
    ]


def test_word_cache_eviction_does_not_change_token_ids():
    encode = WordwiseEncoder(
        lambda words: pa.array([list(word) for word in words.to_pylist()]),
        memory_bytes=100,
    )
    for text in ("one two three four", "four five one six", "six seven two one"):
        assert encode_all(encode, [text]) == [list(text.encode())]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = ["Two  Words, and more", ""]
    filename = "word_bpe_49k.json"
    assert encode_all(
        TextTokenizer(resolve_tokenizer_file(filename).read_text()).encode, texts
    ) == encode_with_reference_tokenizer(texts, filename)


def test_token_store_matches_reference_tokenizer(spark, corpus):
    docs = sort_rows(corpus.texts)
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer([text for _, text in docs])
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, offset in zip(docs, encoded, offsets)
    ]
    assert collect_sorted_rows(jobs.export_token_ids(spark, corpus.folder)) == expected


def test_token_store_reads_ranges_across_shards_and_rejects_overwrite(
    spark, odd, tmp_path
):
    docs = [doc for doc in sort_rows(odd.texts) if len(doc[1]) < 5_000]
    token_stream = [
        token
        for ids in encode_with_reference_tokenizer([text for _, text in docs])
        for token in (*ids, 70_000)
    ]
    docs_df = create_small_dataframe(spark, docs, "doc_id bigint, text string")
    write_args = (
        docs_df,
        str(tmp_path),
        resolve_tokenizer_file(jobs.TRAINING_TOKENIZER_FILE),
    )
    write_token_store(*write_args, end_id=70_000, shard_bytes=8_000)
    for start, stop in (
        (0, 1),
        (1_234, 30_000),
        (len(token_stream) - 5, len(token_stream) + 5),
        (7, 7),
        (10**9, 10**10),
    ):
        chunks = collect_sorted_rows(read_range(spark, str(tmp_path), start, stop))
        assert [token for _, ids in chunks for token in ids] == token_stream[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*write_args, end_id=2)


@settings(deadline=None)
@given(REPEATED_UNITS, st.sampled_from([4, 70_000]), st.data())
def test_grammar_decodes_arbitrary_ranges(repeats, num_terminals, data):
    ids = [token for unit, count in repeats for token in unit * count]
    grammar = compress(np.array(ids, np.int64), num_terminals)
    start, stop = (data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_repeats_are_compressed_by_nested_rules():
    grammar = compress(np.tile(np.arange(1_000), 200), 50_257)
    assert (
        len(grammar.sequence) < 20
        and len(grammar.rules) < 1_100
        and grammar.rule_lengths.max() >= 10_000
    )
