"""Executor-side helpers for processing Arrow batches of text in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def build_output_schema(
    df: DataFrame, keep_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the ``keep_cols`` of ``df`` followed by the columns in ``added_ddl``."""
    return StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(added_ddl)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``target_size`` bytes or list items."""
    for batch in batches:
        row_sizes = sum(value_lengths(batch[name]) for name in columns) + 1
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // target_size
        boundaries = [*find_run_starts(chunk_ids), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the item count of each list or the byte length of each string; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: each element's start, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array of ``values[offsets[i]:offsets[i + 1]]`` without copying the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array of ``data[offsets[i]:offsets[i + 1]]`` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the per-text offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace; return the words and the per-text offsets."""
    splits = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = splits.flatten()
    is_word = value_lengths(words) > 0
    return (
        words.filter(is_word),
        sizes_to_offsets(is_word)[sizes_to_offsets(value_lengths(splits))],
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span."""
    raw = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(raw[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64)
