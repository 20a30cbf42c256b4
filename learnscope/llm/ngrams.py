"""Blocks of tokenised texts and their 64-bit n-gram hash keys."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from learnscope.llm.batches import (
    to_list_array,
    flatten_words,
    hash_strings,
    sizes_to_offsets,
)
from learnscope.llm.packed_tables import PACKED_TYPE, pack, unpack

# Dictionary codes and hashes of the start and end markers around each text.
_START, _END = 0, 1
_BOUNDARY_TOKEN_HASHES = (1, 2)

# Number of keys per chunk, small enough to stay in the CPU cache through all mixing steps.
_HASH_MIX_CHUNK_SIZE = 2**14


def extend(context_keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each context and its next word with the SplitMix64 mixer. The empty context is 0."""
    keys = context_keys.copy()
    for start in range(0, len(keys), _HASH_MIX_CHUNK_SIZE):
        chunk = keys[start : start + _HASH_MIX_CHUNK_SIZE].view(np.uint64)
        chunk ^= chunk >> 30
        chunk *= 0xBF58476D1CE4E5B9
        chunk ^= chunk >> 27
        chunk *= 0x94D049BB133111EB
        chunk ^= chunk >> 31
    keys += word_hashes
    return keys


class TokenBlock:
    """Concatenated texts, dictionary-encoded against an array of word hashes.

    Each text is wrapped in start and end markers. Every position counts as a token except the
    start markers, which only serve as context.
    """

    def __init__(self, words: np.ndarray, codes: np.ndarray) -> None:
        self.words, self._codes = words, codes
        self._starts = np.flatnonzero(codes == _START)
        self.sizes = np.diff(self._starts, append=len(codes)) - 1

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        """Tokenise an array of non-null texts into a block."""
        words, offsets = flatten_words(texts)
        encoded = words.dictionary_encode()
        marker_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        markers = np.tile([_START, _END], len(texts))
        codes = np.insert(
            encoded.indices.to_numpy() + len(_BOUNDARY_TOKEN_HASHES),
            marker_positions,
            markers,
        )
        return cls(
            np.append(
                _BOUNDARY_TOKEN_HASHES, hash_strings(encoded.dictionary).view(np.int64)
            ),
            codes,
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> TokenBlock:
        """Deserialise a block from a row produced by ``to_row``."""
        return cls(unpack(row, "words"), unpack(row, "codes", np.int32))

    @staticmethod
    def row_schema(id_type: str) -> str:
        """Return the DDL schema of the row produced by ``to_row``."""
        return f"doc_ids array<{id_type}>, words {PACKED_TYPE}, codes {PACKED_TYPE}"

    def to_row(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Serialise the block and its document ids as a single row."""
        packed_columns = {"words": pack(self.words), "codes": pack(self._codes)}
        return pa.record_batch(
            {"doc_ids": to_list_array([0, len(doc_ids)], doc_ids)} | packed_columns
        )

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each n from 2 to ``order``.

        Texts are left-padded with start markers.
        """
        token_hashes = self.at_tokens(self.words)
        keys = [token_hashes]
        for padding_key in self.paddings(order)[1:]:
            keys.append(extend(self.before_tokens(keys[-1], padding_key), token_hashes))
        return keys[1:]

    def paddings(self, order: int) -> np.ndarray:
        """Return the keys of the contexts made of 0 to ``order`` - 1 start markers."""
        keys = np.zeros(order, np.int64)
        for n in range(1, order):
            keys[n : n + 1] = extend(keys[n - 1 : n], self.words[_START])
        return keys

    def word_counts(self) -> np.ndarray:
        """Return the token count of each entry in ``words``."""
        return np.bincount(self._tokens, minlength=len(self.words))

    def at_tokens(self, word_values: np.ndarray) -> np.ndarray:
        """Map values aligned with ``words`` to one value per token."""
        return word_values.take(self._tokens)

    def before_tokens(
        self, token_values: np.ndarray, fill_value: np.generic
    ) -> np.ndarray:
        """Lag per-token values by one token, using ``fill_value`` at the start of each text."""
        lagged = np.roll(token_values, 1)
        lagged[sizes_to_offsets(self.sizes)[:-1]] = fill_value
        return lagged

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, sizes_to_offsets(self.sizes)[:-1])

    @cached_property
    def _tokens(self) -> np.ndarray:
        return self._codes[self._codes != _START].astype(np.intp)
