"""Test packing numeric arrays into binary chunks and sorting keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from learnscope.llm.batches import value_lengths
from learnscope.llm.packed_tables import CHUNK_BYTES, iter_rows, pack, sort_keys, unpack


@pytest.mark.parametrize("dtype", [np.int32, np.int64, np.float64])
def test_rows_of_any_length_round_trip_through_bounded_chunks(dtype):
    values = np.arange(-5, 49_995).astype(dtype)
    offsets = np.array([0, 0, 1, 16_384, 16_384, 50_000])
    batch = pa.record_batch({"x": pack(values, offsets)})
    assert value_lengths(batch["x"].field("pieces").flatten()).max() == CHUNK_BYTES
    rows = [unpack(row, "x", dtype).tolist() for row in iter_rows([batch])]
    assert rows == [
        values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]


def test_integers_are_downcast_losslessly_and_null_rows_are_skipped():
    rows = [
        [127, -128],
        [128],
        [-129, 0],
        [2**15],
        [2**31, 1],
        [5],
        [-(2**63), 2**63 - 1],
    ]
    packed = [pack(np.array(row)) for row in rows]
    assert [array[0]["width"].as_py() for array in packed] == [1, 2, 2, 4, 8, 1, 8]
    table = pa.table({"x": pa.chunked_array([pa.nulls(1, packed[0].type), *packed])})
    assert unpack(table, "x").tolist() == [value for row in rows for value in row]
    assert unpack(table.slice(0, 1), "x").tolist() == []
    assert unpack(table.slice(1, 1), "x").dtype == np.int64


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [7],
        [3, 2, 1, 2, -1, -2, 0],
        [2**63 - 1, -(2**63) + 1, 2**63 - 2, -(2**63)],
        np.random.default_rng(0).integers(-(2**63), 2**63, 512).tolist() * 2,
    ],
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    sorted_keys, sort_indices = sort_keys(np.array(keys, np.int64))
    assert sorted_keys.tolist() == sorted(keys)
    assert sort_indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
