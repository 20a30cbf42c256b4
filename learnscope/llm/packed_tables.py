"""Tables of 64-bit keys and numeric values, packed as bytes and range-partitioned by key.

Each row holds many entries of one shard, so the overhead per entry is small. Lookups are batched
(Brants et al., 2007): each parcel (one stored row of work) requests each distinct key it needs
from its shard once. A hot key therefore costs its shard only one request per parcel.

A packed value stores its numbers contiguously in binary chunks, with integers downcast to the
narrowest type that fits. Spark copies a binary chunk in bulk, but converts a numeric array element
by element on every transfer to or from Python or Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from learnscope.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    value_lengths,
    sizes_to_offsets,
    find_run_starts,
)
from learnscope.session import session_settings
from learnscope.sources.storage import materialize

ColumnArrays = dict[str, np.ndarray]
ColumnDtypes = dict[str, type[np.number]]

PACKED_TYPE = "struct<width:tinyint,pieces:array<binary>>"

# Spark reallocates a chunk on every read. Megabyte-sized chunks would each need dedicated heap
# regions, which the JVM can fail to allocate long before its heap is full.
CHUNK_BYTES = 2**16

_ARRAY_TYPES = {np.int64: "array<long>", np.float64: "array<double>"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Packed values do not repeat, so dictionary encoding would only waste time hashing them.
_WRITER_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def materialize_packed(df: DataFrame, rows_per_file: int = 4) -> DataFrame:
    """Materialize rows in the shared directory, adding a unique id as ``parcel``.

    Packed rows are large, so ``rows_per_file`` is low by default; 0 means no limit. Upstream
    shuffle files are cleaned up as soon as the table is written.
    """
    parcels_df = df.withColumn("parcel", monotonically_increasing_id())
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(
            parcels_df, maxRecordsPerFile=rows_per_file, **_WRITER_OPTIONS
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row of the batches as a single-row table."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield pa.Table.from_batches([batch.slice(row_index, 1)])


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.StructArray:
    """Build a packed column with rows ``values[offsets[i]:offsets[i + 1]]``, or one row by default."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    values = _downcast_integers(values)
    chunk_offsets = np.union1d(
        offsets, np.arange(0, len(values), CHUNK_BYTES // values.itemsize)
    )
    chunks = to_binary_array(
        chunk_offsets * values.itemsize, np.ascontiguousarray(values)
    )
    rows = to_list_array(
        np.searchsorted(chunk_offsets, offsets), chunks.cast(pa.binary())
    )
    widths = np.full(len(rows), values.itemsize, np.int8)
    return pa.StructArray.from_arrays([widths, rows], ["width", "pieces"])


def unpack(
    table: pa.Table, column_name: str, dtype: type[np.number] = np.int64
) -> np.ndarray:
    """Flatten a packed or plain array column of ``dtype`` numbers into one NumPy array."""
    column = _to_single_array(table[column_name])
    if not pa.types.is_struct(column.type):
        return column.flatten().to_numpy()
    (widths, sizes), chunks = _packed_layout(column), column.flatten()[1]
    stored_dtypes = [
        np.dtype(f"{np.dtype(dtype).kind}{width}")
        for width in np.unique(widths[sizes > 0])
    ]
    if len(stored_dtypes) == 1:
        return (
            flatten_bytes(chunks.flatten())[0]
            .view(stored_dtypes[0])
            .astype(dtype, copy=False)
        )
    values = np.empty(sizes.sum(), dtype)
    for stored_dtype in stored_dtypes:
        row_mask = widths == stored_dtype.itemsize
        values[row_mask.repeat(sizes)] = flatten_bytes(
            chunks.filter(row_mask).flatten()
        )[0].view(stored_dtype)
    return values


def unpack_to_arrays(df: DataFrame, dtypes: ColumnDtypes) -> DataFrame:
    """Convert packed columns to plain arrays, of longs unless ``dtypes`` specifies otherwise."""
    packed_dtypes = {
        name: dtypes.get(name, np.int64)
        for name, sql_type in df.dtypes
        if sql_type == PACKED_TYPE
    }

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, dtype in packed_dtypes.items():
                columns[name] = to_list_array(
                    _row_offsets(table, name), unpack(table, name, dtype)
                )
            yield pa.record_batch(columns)

    output_types = dict(df.dtypes) | {
        name: _ARRAY_TYPES[dtype] for name, dtype in packed_dtypes.items()
    }
    return df.mapInArrow(unpack_batches, ", ".join(map(" ".join, output_types.items())))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, splitting the key space into ``num_shards`` equal ranges."""
    return ((keys >> 32) + 2**31) * num_shards >> 32


def split_into_shards(
    keys: np.ndarray, columns: ColumnArrays, num_shards: int, **labels: int
) -> pa.RecordBatch:
    """Split entries with sorted ``keys`` into one row per shard: shard, labels, packed columns."""
    shard_ids = assign_shards(keys, num_shards)
    shard_starts = find_run_starts(shard_ids)
    offsets = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {"shard": shard_ids[shard_starts]}
        | {name: np.full(len(shard_starts), label) for name, label in labels.items()}
        | {name: pack(values, offsets) for name, values in columns.items()}
    )


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Sorting values is several times faster than ``argsort``, so each index is stored in the low bits
    of its key. Keys that differ only in those bits, which is rare for hashes, need a second sort.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        fallback_order = np.argsort(keys, kind="stable")
        return keys.take(fallback_order), order.take(fallback_order)
    return keys, order


def aggregate_by_key(
    keys: np.ndarray, sum_columns: ColumnArrays, first_columns: ColumnArrays
) -> tuple[np.ndarray, ColumnArrays]:
    """Return the sorted distinct keys and their aggregated columns.

    ``sum_columns`` are summed. ``first_columns`` should be constant per key and keep their first value.
    """
    keys, order = sort_keys(keys)
    group_starts = find_run_starts(keys)
    first_indices = order[group_starts]
    columns = {name: values[first_indices] for name, values in first_columns.items()}
    columns |= {
        name: np.add.reduceat(values[order], group_starts)
        for name, values in sum_columns.items()
    }
    return keys[group_starts], columns


def look_up(
    parcels_df: DataFrame,
    key_fn: Callable[[pa.Table], np.ndarray],
    lookup_df: DataFrame,
    fields: ColumnDtypes,
    num_shards: int,
    result_fn: Callable[[pa.Table, ColumnArrays], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Look up each materialized parcel's keys and call ``result_fn`` with the parcel and values.

    Each array of values has the same shape as ``key_fn(parcel)``. ``lookup_df`` holds rows built by
    ``split_into_shards`` for ``num_shards``: shard, key, and the ``fields``, which may be null in
    rows that do not provide them. Missing values default to 0.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parcel in iter_rows(batches):
            keys = np.sort(key_fn(parcel), axis=None)
            keys = keys[find_run_starts(keys)]
            yield split_into_shards(
                keys, {"key": keys}, num_shards, parcel=parcel["parcel"][0].as_py()
            )

    def build_responses(requests: pa.Table, entries: pa.Table) -> pa.Table:
        requested_keys = unpack(requests, "key")
        responses = requests.select(["shard", "parcel"])
        offsets = _row_offsets(requests, "key")
        index_cache: dict[bytes, np.ndarray] = {}
        for name, dtype in fields.items():
            # Fields with the same null mask reuse one key search.
            valid_mask = entries[name].is_valid()
            cache_key = valid_mask.to_numpy().tobytes()
            if cache_key not in index_cache:
                index_cache[cache_key] = _find_key_indices(
                    requested_keys,
                    unpack(entries.select(["key"]).filter(valid_mask), "key"),
                )
            values = np.append(unpack(entries, name, dtype), dtype(0)).take(
                index_cache[cache_key]
            )
            responses = responses.append_column(name, pack(values, offsets))
        return responses

    def apply_responses(parcel: pa.Table, responses: pa.Table) -> pa.Table:
        keys, responses = key_fn(parcel), responses.sort_by("shard")
        key_ranks = _ranks(keys.ravel()).reshape(keys.shape)
        values = {
            name: unpack(responses, name, dtype).take(key_ranks)
            for name, dtype in fields.items()
        }
        return pa.Table.from_batches([result_fn(parcel, values)])

    requests_df = parcels_df.mapInArrow(
        build_requests, f"shard long, parcel long, key {PACKED_TYPE}"
    )
    response_schema = ", ".join(
        ["shard long, parcel long", *(f"{name} {PACKED_TYPE}" for name in fields)]
    )
    cogrouped_by_shard = requests_df.groupBy("shard").cogroup(
        lookup_df.groupBy("shard")
    )
    responses_df = cogrouped_by_shard.applyInArrow(build_responses, response_schema)
    cogrouped_by_parcel = parcels_df.groupBy("parcel").cogroup(
        responses_df.groupBy("parcel")
    )
    return cogrouped_by_parcel.applyInArrow(apply_responses, schema)


def _row_offsets(table: pa.Table, column_name: str) -> np.ndarray:
    """Return each row's start offset in a packed column, followed by the total entry count."""
    return sizes_to_offsets(_packed_layout(_to_single_array(table[column_name]))[1])


def _packed_layout(column: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry width in bytes and the entry count for each row of a packed column."""
    widths, chunks = column.flatten()
    widths = widths.fill_null(1).to_numpy()
    byte_offsets = sizes_to_offsets(value_lengths(chunks.flatten()))[
        sizes_to_offsets(value_lengths(chunks))
    ]
    return widths, np.diff(byte_offsets) // widths


def _to_single_array(column: pa.ChunkedArray) -> pa.Array:
    """Combine chunks into one array, avoiding the copy ``combine_chunks`` makes of a single chunk."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits; return other dtypes unchanged."""
    if values.dtype.kind == "i":
        min_value = values.min(initial=0)
        max_value = values.max(initial=0)
        for dtype in (np.int8, np.int16, np.int32):
            if np.iinfo(dtype).min <= min_value and max_value <= np.iinfo(dtype).max:
                return values.astype(dtype, copy=False)
    return values


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    keys, order = sort_keys(keys)
    ranks = np.zeros(len(keys), np.intp)
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks


def _find_key_indices(requested_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each requested key in ``keys``, or ``len(keys)`` if it is missing."""
    if not len(keys):
        return np.zeros(len(requested_keys), np.intp)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
    return np.where(keys[indices] == requested_keys, order[indices], len(keys))
