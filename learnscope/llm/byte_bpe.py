"""Byte-level BPE over Arrow batches: encode texts to token ids with offsets, and decode them."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from learnscope.llm.batches import (
    to_binary_array,
    to_list_array,
    split_batches,
    flatten_bytes,
    value_lengths,
    sizes_to_offsets,
    build_output_schema,
)
from learnscope.llm.corpus import text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BATCH_SIZE = 2**21
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 2_000

# UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one above U+00FF."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class ByteLevelCodec:
    """A vectorized tokenizer that caches token ids to avoid re-encoding repeated words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1") for token in tokens
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())
        self._token_sizes = value_lengths(self._token_bytes)
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        The pre-tokenizer regex always starts a match at a space followed by a non-whitespace
        character, so splitting texts into words there does not change the tokens.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(to_binary_array(word_offsets, data))
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token start and end offsets in code points. Tokens sharing a character overlap."""
        data, text_offsets = flatten_bytes(texts)
        cum_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=cum_chars[1:])
        byte_offsets = sizes_to_offsets(self._token_sizes[ids.flatten().to_numpy()])
        token_counts = value_lengths(ids)
        base = np.repeat(cum_chars[text_offsets[:-1]], token_counts)
        row_offsets = sizes_to_offsets(token_counts)
        starts = cum_chars[byte_offsets[:-1] + 1] - 1 - base
        ends = cum_chars[byte_offsets[1:]] - base
        return to_list_array(row_offsets, starts), to_list_array(row_offsets, ends)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Return the concatenated token bytes of each list of ids, without UTF-8 decoding."""
        try:
            token_bytes = self._token_bytes.take(ids.flatten()).fill_null(b"")
        except pa.ArrowIndexError as error:
            raise ValueError(f"a token id is not in the vocabulary: {error}") from error
        data, byte_offsets = flatten_bytes(token_bytes)
        return to_binary_array(
            byte_offsets[sizes_to_offsets(value_lengths(ids))], data
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        chunk_starts = range(n_cached, len(dict_array.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._merge(dict_array.dictionary.slice(start, _WORDS_PER_CALL))
            for start in chunk_starts
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = dict_array.dictionary[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(dict_array.indices[n_cached:])

    def _merge(self, words: pa.Array) -> pa.ListArray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words.cast(pa.large_string()).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        byte_offsets = sizes_to_offsets(self._token_sizes[ids])
        return to_list_array(
            np.searchsorted(byte_offsets, sizes_to_offsets(value_lengths(words))), ids
        )


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, checksums: bool = False
) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens, ids and the token starts and ends.

    ``tokenizer_path`` is a byte-level tokenizer file, by default the one in ``$TOKENIZER_DIR``.
    Special token strings are encoded as ordinary text. ``checksums`` also decodes the ids and adds
    ids_sha256 (over little-endian 32-bit ids) and decoded_sha256.

    Null and empty texts have no tokens, and long texts are not truncated. doc_id may be null or
    duplicated, other columns are ignored, and empty input produces empty output. Does not shuffle.
    """
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    added_ddl = "n_tokens long, ids array<int>, starts array<int>, ends array<int>"
    added_ddl += ", ids_sha256 string, decoded_sha256 string" if checksums else ""
    schema = build_output_schema(docs, ["doc_id"], added_ddl)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteLevelCodec(tokenizer_bc.value)
        for batch in split_batches(batches, _BATCH_SIZE):
            ids = codec.encode(batch["text"])
            columns = [
                batch["doc_id"],
                value_lengths(ids),
                ids,
                *codec.offsets(batch["text"], ids),
            ]
            if checksums:
                packed = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
                id_bytes = to_binary_array(
                    4 * sizes_to_offsets(value_lengths(ids)), packed
                ).to_pylist()
                columns += [_sha256(id_bytes), _sha256(codec.decode(ids))]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each (doc_id, ids) row, returning doc_id, the exact ``bytes`` and their ``text``.

    Characters split across tokens are reassembled. If the ids start or end mid-character, ``text``
    contains U+FFFD and ``bytes`` keeps the partial sequence. Null lists and null ids decode as
    empty, and an out-of-vocabulary id raises an error.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    schema = build_output_schema(encoded_df, ["doc_id"], "bytes binary, text string")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteLevelCodec(tokenizer_bc.value)
        for batch in split_batches(batches, _BATCH_SIZE, ["ids"]):
            decoded = codec.decode(batch["ids"])
            texts = [raw.decode("utf-8", "replace") for raw in decoded]
            yield pa.record_batch([batch["doc_id"], decoded, texts], names=schema.names)

    return encoded_df.select("doc_id", "ids").mapInArrow(decode_batches, schema)


def _broadcast_tokenizer(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Validate and broadcast a tokenizer file. Its size is independent of the corpus size."""
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_supported or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(f"{path} is not a lossless byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _sha256(values: list[bytes]) -> list[str]:
    return [hashlib.sha256(value).hexdigest() for value in values]
