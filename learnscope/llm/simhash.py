"""SimHash near-deduplication using a distributed Gray-order index.

Distinct fingerprints are sorted by Gray rank and split into pages, which form the lower level of
the index. The bits common to each page form the upper level, the directory. Each fingerprint is
looked up in the directory to prune the search to a few candidate pages, which are then probed in
their own tasks. There is no sampling or capping, so no match is missed. A dense cluster simply
spans more pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lower,
    lpad,
    min_by,
    struct,
)

from learnscope.llm.batches import (
    to_list_array,
    split_batches,
    flatten_bytes,
    flatten_words,
    hash_spans,
    sizes_to_offsets,
    find_run_starts,
    build_output_schema,
)
from learnscope.llm.components import EDGE_SCHEMA, contract_edges, connected_components
from learnscope.llm.corpus import kept_rows, row_key, text_or_empty
from learnscope.llm.gray_index import (
    SHIFTS,
    GrayIndex,
    partition_codes,
    gray_rank,
    common_bits_mask,
)
from learnscope.operators.skew import join_lookup
from learnscope.sources.storage import materialize

SHINGLE_SEED = 42

# The page size scales so that the fingerprints fill at most this many full pages. Each full page
# has at most 64 smaller pages branching off its path, which bounds the broadcast directory at a
# million entries.
_FULL_PAGES = 2**14

_BATCH_BYTES = 2**20
_TEXTS_PER_BATCH = 4096
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Detect near-duplicates: texts with fingerprints within Hamming distance ``max_distance``.

    A null or wordless text has fingerprint zero and is matched like any other. A text shorter than
    a shingle is treated as a single shingle, and long texts are not truncated. Ids may be null or
    duplicated, and empty input yields empty output. ``page_size`` only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    page_size: int = 8192

    def find_near_copies(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, hex fingerprint and component_id (its group's minimum id)."""
        members = self._members(docs, col("doc_id"))
        component_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return join_lookup(
            members, materialize(component_ids), ["root"], "inner"
        ).select(
            "doc_id",
            lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
            "component_id",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, with all columns: the lowest doc_id, nulls last.

        Text is shuffled only for rows that are candidates for removal.
        """
        key = row_key("doc_id")
        members = self._members(docs, col("doc_id"), key.alias("key"))
        first_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias(
            "key"
        )
        retained_keys = members.groupBy("root").agg(first_key).select("key")
        return kept_rows(docs, key, members, retained_keys)

    def _members(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return ``passthrough_cols``, the fingerprint as ``node`` and its component as ``root``."""
        text_df = docs.select(*passthrough_cols, text_or_empty().alias("text"))
        schema = build_output_schema(text_df, text_df.columns[:-1], "node long")
        shingle_words = self.shingle_words

        def fingerprint_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _BATCH_BYTES):
                for start in range(0, batch.num_rows, _TEXTS_PER_BATCH):
                    *columns, texts = batch.slice(start, _TEXTS_PER_BATCH).columns
                    columns.append(fingerprints(texts, shingle_words))
                    yield pa.record_batch(columns, names=schema.names)

        fingerprints_df = materialize(text_df.mapInArrow(fingerprint_batches, schema))
        roots = connected_components(
            find_near_duplicate_edges(
                fingerprints_df, self.max_distance, self.page_size
            )
        )
        members = join_lookup(fingerprints_df, roots, ["node"], "left")
        return materialize(members.withColumn("root", coalesce("root", "node")))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    words, text_offsets = flatten_words(texts)
    delimited_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    data, word_offsets = flatten_bytes(delimited_words)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    start = (
        np.arange(len(text_idx))
        + (text_offsets - sizes_to_offsets(shingle_counts))[text_idx]
    )
    stop = np.minimum(start + shingle_words, text_offsets[text_idx + 1])
    hashes = hash_spans(data, word_offsets[start], word_offsets[stop] - 1, SHINGLE_SEED)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges between the fingerprints in the ``node`` column.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    effective_page_size = max(page_size, fingerprints_df.count() // _FULL_PAGES)
    pages = materialize(
        _build_pages(fingerprints_df.select("node").distinct(), effective_page_size)
    )
    entries = pages.select("first", "mask").toArrow()
    first_codes, masks = (_to_unsigned(column) for column in entries.columns)
    order = np.argsort(gray_rank(first_codes))
    directory_broadcast = fingerprints_df.sparkSession.sparkContext.broadcast(
        (first_codes[order], masks[order])
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directory = GrayIndex(*directory_broadcast.value)
        for batch in batches:
            for page in batch["codes"]:
                yield from _route_to_pages(
                    _to_unsigned(page.values), directory, max_distance
                )

    def probe_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(_find_near_pairs(batches, max_distance))

    return (
        pages.mapInArrow(
            route_batches, "page long, is_visitor boolean, codes array<long>"
        )
        .repartition("page")
        .sortWithinPartitions("page", "is_visitor")
        .mapInArrow(probe_pages, EDGE_SCHEMA)
    )


def _build_pages(fingerprints_df: DataFrame, page_size: int) -> DataFrame:
    """Split Gray-ordered fingerprints into pages, each with its first code and common-bits mask."""
    ranked_df = fingerprints_df.withColumn("rank", col("node"))
    for shift in SHIFTS:
        ranked_df = ranked_df.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_sort_keys = [col("rank") < 0, "rank"]

    def build_page(codes: np.ndarray) -> pa.RecordBatch:
        signed_codes = codes.view(np.int64)
        mask = common_bits_mask(codes).view(np.int64)
        return pa.record_batch(
            {"first": signed_codes[:1], "mask": [mask], "codes": [signed_codes]}
        )

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = np.zeros(0, np.uint64)
        for batch in batches:
            *complete_pages, remainder = partition_codes(
                np.append(remainder, _to_unsigned(batch["node"])), page_size
            )
            yield from map(build_page, complete_pages)
        if len(remainder):
            yield build_page(remainder)

    sorted_df = ranked_df.repartitionByRange(*unsigned_sort_keys).sortWithinPartitions(
        *unsigned_sort_keys
    )
    return sorted_df.mapInArrow(
        split_into_pages, "first long, mask long, codes array<long>"
    )


def _route_to_pages(
    codes: np.ndarray, directory: GrayIndex, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit a page under its own id, and its fingerprints as probes for later candidate pages."""
    page_id = directory.count_up_to(codes[:1]) - 1
    yield pa.record_batch(
        {"page": page_id, "is_visitor": [False], "codes": [codes.view(np.int64)]}
    )
    for probe_codes, target_pages in directory.later_matches(codes, max_distance):
        order = np.argsort(target_pages)
        starts = find_run_starts(target_pages[order])
        probes_by_page = to_list_array(
            np.append(starts, len(target_pages)), probe_codes[order].view(np.int64)
        )
        is_probe = np.ones(len(starts), bool)
        yield pa.record_batch(
            {
                "page": target_pages[order[starts]],
                "is_visitor": is_probe,
                "codes": probes_by_page,
            }
        )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Index each incoming page, then probe it with its own fingerprints and those routed to it."""
    for batch in batches:
        for is_probe, code_list in zip(batch["is_visitor"].to_pylist(), batch["codes"]):
            codes = _to_unsigned(code_list.values)
            if not is_probe:
                page_codes, index = codes, GrayIndex(codes)
            for query_codes, match_idx in index.later_matches(codes, max_distance):
                yield np.array([query_codes, page_codes[match_idx]]).view(np.int64)


def _to_unsigned(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return codes.to_numpy().view(np.uint64)
