"""Byte-level BPE encoding and decoding of documents with a given vocabulary."""

import base64
import re
import sys
import unicodedata
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm.batches import BATCH_BYTES, with_computed_columns
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.pair_merges import PairMerger

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
# Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added in Unicode 15.1 and 16.0, which Python's `unicodedata` may lack.
_RECENT_CHARACTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D
    16130-16139 16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA 2EBF0-2EE5D
"""
_UNASSIGNED_CODE_POINT = 0xFFFF


class Tokenizer:
    """Byte-level BPE tokenizer defined by token ranks and a split pattern, without special tokens.

    Letters and numbers follow Unicode 16.0, as in tiktoken, even if `regex` supports a later version.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(pattern)
        self._hidden = dict.fromkeys(_find_newer_code_points(), _UNASSIGNED_CODE_POINT)
        bmp_chars = "".join(
            chr(code) for code in self._hidden if code < _UNASSIGNED_CODE_POINT
        )
        self._may_be_hidden = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")
        if self._pattern.match(""):
            raise InputError("the split pattern must not match an empty text")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Executors need no access to it."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        split_texts = [pa.array(self._pieces(text), pa.string()) for text in texts]
        pretokens = (
            pa.chunked_array(split_texts, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        unique_pretokens = (
            pretokens.dictionary.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids_per_pretoken = self._merger.merge(unique_pretokens).take(pretokens.indices)
        text_offsets = np.cumsum([0, *map(len, split_texts)])
        return pa.ListArray.from_arrays(
            ids_per_pretoken.offsets.take(text_offsets), ids_per_pretoken.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not self._may_be_hidden.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._hidden))
        return [text[match.start() : match.end()] for match in matches]


@cache
def _find_newer_code_points() -> set[int]:
    """Return code points unassigned in Unicode 16.0 that `regex` treats as letters or numbers."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", all_chars)
    code_points = {
        ord(char) for char in alphanumerics if unicodedata.category(char) == "Cn"
    }
    for bounds in (span.split("-") for span in _RECENT_CHARACTERS.split()):
        code_points -= set(range(int(bounds[0], 16), int(bounds[-1], 16) + 1))
    return code_points


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Add `token_ids` for each full text, without a shuffle. Null or empty text has no tokens.

    If `decode` is set, the same task also adds `decoded`, the ids decoded back to bytes. When pairs
    tie on rank, the leftmost merges first. A task needs up to about 70 bytes of memory per byte of
    its longest text, even if that text is a single pre-token. Duplicate rows are kept, as are other
    columns unless they share an output column's name. Empty input returns no rows.
    """

    def encode_chunk(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts.to_pylist())
        fields = {"token_ids": ids} | (
            {"decoded": tokenizer.decode(ids)} if decode else {}
        )
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "token_ids array<int>" + (", decoded binary" if decode else "")
    # Pre-tokens are deduplicated per chunk before merging, so process a whole batch at a time.
    return with_computed_columns(
        docs, text_or_empty(), encode_chunk, schema, BATCH_BYTES
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into `decoded`, which is null unless every id is in the vocabulary.

    Cast the column to a string to get the text. It is binary because a partial token sequence can
    end in the middle of a character.
    """
    return with_computed_columns(
        df,
        F.col("token_ids"),
        lambda ids: pa.StructArray.from_arrays([tokenizer.decode(ids)], ["decoded"]),
        "decoded binary",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add `n_tokens` and the SHA-256 of the comma-joined ids; replace `decoded` with its SHA-256."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")
