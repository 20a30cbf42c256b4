"""Test byte-level BPE against tiktoken IDs and ``tokenizers`` offsets, and for lossless round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from learnscope.llm.byte_bpe import (
    DEFAULT_VOCABULARY,
    ByteLevelCodec,
    decode_documents,
    encode_documents,
)
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_corpus_rows
from tests.support import assert_same_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text("   \n\t\r\x1c\x85\xa0 ᠎  　's a1.é€日😀", max_size=30)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def by_ranks(folder) -> tiktoken.Encoding:
    lines = (folder / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(folder) -> ByteLevelCodec:
    return ByteLevelCodec((folder / DEFAULT_VOCABULARY).read_text("utf-8"))


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / DEFAULT_VOCABULARY))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_word_splitting_preserves_tokens_and_offsets(codec, by_ranks, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [by_ranks.encode_ordinary(text) for text in texts]
    starts, ends = (array.to_pylist() for array in codec.offsets(pa.array(texts), ids))
    offsets = [list(zip(*bounds)) for bounds in zip(starts, ends)]
    assert offsets == [library.encode(text).offsets for text in texts]
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_edge_case_rows_and_special_token_text_round_trip(spark, by_ranks):
    rows = EDGE_CASE_ROWS + make_corpus_rows(["<|endoftext|>"])
    encoded = encode_documents(make_corpus(spark, rows), checksums=True)
    expected = []
    for doc_id, text, _ in rows:
        ids = by_ranks.encode_ordinary(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        expected.append(
            (doc_id, len(ids), ids, *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(encoded.drop("starts", "ends"), expected)
    texts = decode_documents(encoded).select("doc_id", "text")
    assert_same_rows(texts, [(doc_id, text or "") for doc_id, text, _ in rows])


def test_decode_preserves_bytes_of_truncated_utf8(spark, by_ranks):
    first_id, second_id = by_ranks.encode_ordinary("😀")
    rows = [(1, [first_id]), (2, [first_id, None, second_id]), (3, None)]
    decoded = decode_documents(
        create_literal_df(spark, rows, "doc_id long, ids array<int>")
    )
    emoji_bytes = "😀".encode()
    assert_same_rows(
        decoded, [(1, emoji_bytes[:3], "�"), (2, emoji_bytes, "😀"), (3, b"", "")]
    )


def test_rejects_unknown_ids_and_lossy_tokenizers(spark, codec, folder):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[60_000]]))
    with pytest.raises(ValueError, match="not a lossless"):
        encode_documents(make_corpus(spark, []), str(folder / "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(encode_documents(make_corpus(spark, []))).isEmpty()
