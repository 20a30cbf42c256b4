"""Test source mixing: word targets, even interleaving of sources, and block sizes."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from learnscope.llm.mixing import find_golden_stride, plan_mix
from learnscope.llm.queries import plan_standard_mix
from learnscope.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, collect_rows

# Four sources with 500, 6000, 1500 and 2000 words.
ROWS = [
    (doc_id, generate_text(50, doc_id), source)
    for doc_id, source in enumerate(["B"] * 10 + ["a"] * 120 + ["é"] * 30 + [None] * 40)
]

# With 15000 words at weights 3, 1, 2, 3, the other sources hit the two-epoch cap and "a" gets the rest.
TARGETS = {"B": 1000, "a": 7000, "é": 3000, None: 4000}


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(make_corpus(spark, ROWS), (3, 1, 2), volume=1.5, block_words=20)


def test_capped_word_targets_are_met_exactly(mix):
    words_by_source = Counter()
    for row in mix.usage().collect():
        assert row.target == pytest.approx(TARGETS[row.source])
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == TARGETS


def test_blocks_have_equal_size_and_every_prefix_matches_target_proportions(mix):
    segments = mix.pieces.toPandas().fillna({"source": "none"})
    slots = segments.groupby("slot").agg(
        words=("words", "sum"), source=("source", "unique")
    )
    assert list(slots.index) == list(range(750)) and set(slots.words) == {20}
    cumulative_counts = pd.get_dummies(
        slots.source.map(lambda names: "".join(names))
    ).cumsum()
    for source, counts in cumulative_counts.items():
        proportion = TARGETS[None if source == "none" else source] / 15_000
        assert (counts - proportion * (slots.index + 1)).abs().max() < 3


def test_upsampling_repeats_whole_documents(mix):
    rows = collect_rows(mix.documents())
    assert set(rows) == set(with_colliding_columns(ROWS))
    assert Counter(row[2] for row in rows) == {
        source: num_words // 50 for source, num_words in TARGETS.items()
    }


def test_documents_follow_schedule_order(mix):
    scheduled = mix.pieces.where("first_word = 0").orderBy("slot", "place").collect()
    assert [row.doc_id for row in mix.documents().collect()] == [
        row.doc_id for row in scheduled
    ]


def test_every_output_file_matches_target_proportions(spark, tmp_path, as_if_large):
    mix = plan_mix(make_corpus(spark, ROWS), (3, 1, 2), volume=1.5, block_words=50)
    mix.documents(words_per_partition=1400).write.parquet(str(tmp_path / "mix"))
    files = list((tmp_path / "mix").glob("*.parquet"))
    assert len(files) > 10
    for file in files:
        source_counts = Counter(pq.read_table(file)["source"].to_pylist())
        for source, target in TARGETS.items():
            assert (
                abs(source_counts[source] - source_counts.total() * target / 15_000) < 2
            )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        reordered_mix = plan_mix(
            make_corpus(spark, ROWS[::-1]), (3, 1, 2), volume=1.5, block_words=20
        )
        assert_same_rows(reordered_mix.pieces, mix.pieces)


def test_named_weights_exclude_unlisted_sources(spark):
    usage = plan_mix(make_corpus(spark, ROWS), {"a": 3, None: 1}, volume=0.1).usage()
    words_by_source = usage.groupBy("source").sum("taken")
    assert_same_rows(words_by_source, [("a", 750), (None, 250), ("B", 0), ("é", 0)])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, None, "wordless")]
    usage = plan_standard_mix(make_corpus(spark, rows)).usage().collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in set(rows)
    )
    assert (
        Counter((row.doc_id, row.size, row.source) for row in usage) == expected_sizes
    )
    assert all(row.taken <= 2 * row.size for row in usage)
    total_words = sum(row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(1.5 * total_words, abs=1)


def test_empty_input_returns_no_rows(spark):
    assert plan_standard_mix(make_corpus(spark, [])).usage().isEmpty()


def test_golden_stride_visits_every_slot():
    assert find_golden_stride(987) == 610
    for num_slots in range(1, 200):
        stride = find_golden_stride(num_slots)
        assert (
            len({slot * stride % num_slots for slot in range(num_slots)}) == num_slots
        )
