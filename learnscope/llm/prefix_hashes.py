"""Document fingerprinting with polynomial prefix hashes.

The hash of every prefix of a text is computed in one pass. Any two spans can then be compared in
constant time, and the longest common extension of two positions is found by binary search.
Positions are measured in code points. The hashes have 93 bits but are not cryptographically secure.

All operators return one row per input row without a shuffle. Null texts are treated as empty, long
texts are not truncated, ids may be null or duplicated, and unreferenced columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from learnscope.llm.batches import (
    split_batches,
    flatten_code_points,
    build_output_schema,
)
from learnscope.llm.corpus import text_or_empty

# Three independent hashes: primes just below 2**31, each with a base larger than any code point.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_323, 972_663_749, 1_500_450_271)

_MODULI = np.array(MODULI, np.uint64)[:, None]
_BATCH_BYTES = 2**18


class PowerCache:
    """Cache of modular powers of the bases, reused across batches and doubled in size on demand."""

    def __init__(self) -> None:
        self._table = np.ones((len(BASES), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        """Return a table with one row per base, covering at least powers 0 to ``exponent``."""
        while (num_cached := self._table.shape[1]) <= exponent:
            next_powers = self._table * _pow_bases([num_cached]) % _MODULI
            self._table = np.hstack([self._table, next_powers.astype(np.uint32)])
        return self._table


class PrefixHashes:
    """Prefix hash arrays over concatenated texts, delimited by ``starts`` and ``ends``."""

    def __init__(
        self, texts: Sequence[str], power_cache: PowerCache | None = None
    ) -> None:
        code_points, offsets = flatten_code_points(texts)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self._powers = (power_cache or PowerCache()).up_to(len(code_points))
        self._prefixes = np.zeros((len(MODULI), len(code_points) + 1), np.uint32)
        coefficients = code_points.astype(np.uint64) + 1
        for i, modulus in enumerate(MODULI):
            terms = _mod_in_place(
                coefficients * self._powers[i, : len(code_points)], modulus
            )
            self._prefixes[i, 1:] = _mod_in_place(np.cumsum(terms, out=terms), modulus)

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> list[str]:
        """Encode each span's length and position-independent hashes as 32 hex digits."""
        hashes = self._sums(start, end) * _pow_bases((-start).tolist()) % _MODULI
        fields = np.vstack([(end - start).astype(np.uint64), hashes]).T.astype(">u4")
        return [row.tobytes().hex() for row in fields]

    def equal(
        self, left_pos: np.ndarray, right_pos: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Check whether the spans of ``length`` at ``left_pos`` and ``right_pos`` are equal."""
        left = (
            self._sums(left_pos, left_pos + length)
            * self._powers[:, right_pos]
            % _MODULI
        )
        right = (
            self._sums(right_pos, right_pos + length)
            * self._powers[:, left_pos]
            % _MODULI
        )
        return (left == right).all(axis=0)

    def common_extension(
        self,
        left_pos: np.ndarray,
        right_pos: np.ndarray,
        limit: np.ndarray,
        reverse: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length of two positions, capped at ``limit``.

        If ``reverse`` is set, match the text before the positions instead of after them.
        """
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            mid = (low + high + 1) // 2
            offset = mid if reverse else 0
            is_match = self.equal(left_pos - offset, right_pos - offset, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the fraction of the longer text covered by the common prefix and suffix.

        ``left`` and ``right`` are the indices of the texts to compare.
        """
        lengths = self.ends - self.starts
        min_len, max_len = np.sort([lengths[left], lengths[right]], axis=0)
        prefix_len = self.common_extension(
            self.starts[left], self.starts[right], min_len
        )
        suffix_len = self.common_extension(
            self.ends[left], self.ends[right], min_len - prefix_len, True
        )
        return np.where(
            max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
        )

    def _sums(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._prefixes[:, end] + _MODULI - self._prefixes[:, start]) % _MODULI


def fingerprint_texts(
    df: DataFrame,
    compare_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` plus the n_chars and fingerprint of the ``text`` column.

    Each text column in ``compare_cols`` adds ``<name>_fingerprint`` and ``near_<name>``. The latter
    is the fraction of the longer text covered by the common prefix and suffix, or 1 if both texts
    are empty.
    """

    def compute_fingerprints(hashes: PrefixHashes, batch: pa.RecordBatch) -> list:
        text_idx, *compare_indices = np.arange(len(hashes.starts)).reshape(
            -1, batch.num_rows
        )
        fingerprints = pa.array(hashes.fingerprints(hashes.starts, hashes.ends))
        columns = [(hashes.ends - hashes.starts)[text_idx], fingerprints.take(text_idx)]
        for compare_idx in compare_indices:
            columns += [
                fingerprints.take(compare_idx),
                hashes.likeness(text_idx, compare_idx),
            ]
        return columns

    added_ddl = "n_chars long, fingerprint string"
    added_ddl += "".join(
        f", {name}_fingerprint string, near_{name} double" for name in compare_cols
    )
    return _map_with_prefix_hashes(
        df, ["text", *compare_cols], passthrough_cols, compute_fingerprints, added_ddl
    )


def compare_spans(
    df: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare ``text`` at ``start`` with ``other_text`` at ``other_start`` (zero-based offsets).

    Returns ``passthrough_cols``, both offsets, ``length``, and two result columns: ``equal``, true
    if both spans of that length are in bounds and identical, and ``extension``, the number of
    consecutive matching code points. Null offsets and lengths are treated as 0. An out-of-bounds
    offset yields false and 0.
    """
    span_cols = ("start", "other_start", "length")

    def compare_batch(hashes: PrefixHashes, batch: pa.RecordBatch) -> list:
        *starts, length = (batch[name].to_numpy() for name in span_cols)
        text_starts = hashes.starts.reshape(2, -1)
        text_ends = hashes.ends.reshape(2, -1)
        positions = np.clip(text_starts + starts, text_starts, text_ends)
        in_bounds = (positions == text_starts + starts).all(axis=0)
        max_length = (text_ends - positions).min(axis=0) * in_bounds
        is_valid = in_bounds & (length >= 0) & (length <= max_length)
        return [
            is_valid & hashes.equal(*positions, length * is_valid),
            hashes.common_extension(*positions, max_length),
        ]

    filled_df = df.withColumns(
        {name: coalesce(name, lit(0)).cast("long") for name in span_cols}
    )
    added_ddl = "equal boolean, extension long"
    return _map_with_prefix_hashes(
        filled_df,
        ["text", "other_text"],
        [*passthrough_cols, *span_cols],
        compare_batch,
        added_ddl,
    )


def _map_with_prefix_hashes(
    df: DataFrame,
    texts: Sequence[str],
    passthrough_cols: Sequence[str],
    compute_fn: Callable[[PrefixHashes, pa.RecordBatch], list],
    added_ddl: str,
) -> DataFrame:
    """Apply ``compute_fn`` to the prefix hashes of each batch's ``texts``, in column order."""
    schema = build_output_schema(df, passthrough_cols, added_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power_cache = PowerCache()
        for batch in split_batches(batches, _BATCH_BYTES, texts):
            values = [text for name in texts for text in batch[name].to_pylist()]
            computed_cols = compute_fn(PrefixHashes(values, power_cache), batch)
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *computed_cols],
                names=schema.names,
            )

    filled_cols = (text_or_empty(name).alias(name) for name in texts)
    return df.select(*passthrough_cols, *filled_cols).mapInArrow(
        process_batches, schema
    )


def _pow_bases(exponents: Sequence[int]) -> np.ndarray:
    """Raise each base to each exponent modulo its prime. Exponents may be negative."""
    hash_params = zip(BASES, MODULI)
    return np.array(
        [[pow(base, n, prime) for n in exponents] for base, prime in hash_params],
        np.uint64,
    )


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place using floor division, which is faster in NumPy."""
    multiples = values // modulus
    multiples *= modulus
    values -= multiples
    return values
