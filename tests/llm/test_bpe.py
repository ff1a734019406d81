"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

import base64
import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkcast.errors import InputError
from rinkcast.llm import bpe, queries
from tests.llm import made_up
from tests.support import get_physical_plan

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    entries = map(bytes.split, lines)
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


CHARACTERS = st.sampled_from(" \n\t'stedl1.é") | st.characters(
    exclude_categories=["Cs"]
)


@settings(deadline=None)
@given(st.lists(st.text(CHARACTERS)))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # The merges reveal whether a character is grouped with the preceding letter, digit or symbol.
    pairs = (
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    )
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    tokenizer = bpe.Tokenizer(ranks)
    reference = make_tiktoken_encoding(ranks)
    for plane in range(17):
        codes = (
            code
            for code in range(plane << 16, plane + 1 << 16)
            if code >> 11 != 0xD800 >> 11
        )
        text = "".join(
            f"a{character}1{character}!{character}" for character in map(chr, codes)
        )
        assert np.array_equal(
            tokenizer.encode([text]).values, reference.encode_ordinary(text)
        ), plane


def test_bucket_boundary_and_very_long_pieces_match_tiktoken(tokenizer, library):
    rng = random.Random(8)
    lengths = [2, 3, 4, 5, 16, 17, 1023, 1024, 1025, 40_000]
    alphabets = ["a", " ", "etna", "=-"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    assert tokenizer.encode(texts).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_supports_ranks_out_of_merge_order():
    rng = random.Random(9)
    tokens = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: 300 + n for n, token in enumerate(rng.sample(tokens, 30))
    }
    texts = [
        "".join(rng.choices("ab", k=rng.choice([3, 4, 5, 40, 1100])))
        for _ in range(200)
    ]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert bpe.Tokenizer(ranks).encode(texts).to_pylist() == expected


def test_round_trip_query_handles_edge_case_rows(spark, tmp_path, library):
    docs = made_up.make_edge_case_documents() + made_up.numbered(
        ["<|endoftext|> isn't special  \n\n here "]
    )
    expected = Counter()
    for row in docs:
        text = row.get("text") or ""
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        expected[row.get("doc_id"), len(ids), *digests] += 1
    result_df = queries.token_round_trip(
        spark, made_up.write_tables(tmp_path, documents=docs)
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_encode_then_decode_preserves_columns_without_shuffle(spark, tokenizer):
    docs_df = made_up.make_df(spark, made_up.make_edge_case_documents())
    input_df = made_up.with_clashing_columns(docs_df, "token_ids", "decoded")
    decoded_df = bpe.decode_tokens(bpe.encode_documents(input_df, tokenizer), tokenizer)
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and decoded_df.columns == input_df.columns
    )
    assert all(row.decoded.decode() == (row.text or "") for row in decoded_df.collect())
    assert bpe.encode_documents(docs_df.limit(0), tokenizer).collect() == []


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [None, [104, 105], [], [195], [104, None], [-1], [256]]
    tokens_df = spark.createDataFrame(
        list(zip(id_lists)), "token_ids array<int>"
    ).coalesce(1)
    decoded = bpe.decode_tokens(tokens_df, bpe.Tokenizer(SINGLE_BYTE_RANKS)).collect()
    assert [row.decoded for row in decoded] == [
        None,
        b"hi",
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(InputError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
