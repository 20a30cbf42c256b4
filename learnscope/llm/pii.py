"""PII detection with a character-level BiLSTM-CRF, in addition to regex matching.

The network processes every text in full, in overlapping windows. Each character takes its tag
scores from the window in which it has the most context. A single Viterbi path is then decoded over
the whole text, so a span may cross any number of window boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import to_arrow_schema

from learnscope.llm.batches import (
    split_batches,
    sizes_to_offsets,
    find_run_starts,
    build_output_schema,
)
from learnscope.llm.bilstm_crf import OUTSIDE_TAG, BiLstmCrf, fit
from learnscope.llm.corpus import hash_sample, text_or_empty
from learnscope.llm.pii_examples import SPANS_TYPE
from learnscope.llm.pii_patterns import PII_KINDS, Span, is_valid_span, plain_spans

# Each window scores STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 256, 32

# BIO tagging: the outside tag, followed by a begin tag and an inside tag for each PII kind.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)

# Model input is ASCII, with all digits mapped to one symbol and non-ASCII characters to "?".
_DIGIT_TRANSLATION = bytes.maketrans(b"123456789", b"0" * 9)
_PADDING = " "
_PADDING_SCORE = -100.0

_TRAINING_CHARS = 80
_WINDOWS_PER_BATCH = 768
_BATCH_BYTES = 2**19


def train_tagger(
    labelled_df: DataFrame,
    max_windows: int = 8192,
    hidden_size: int = 12,
    steps: int = 500,
    seed: int = 0,
) -> BiLstmCrf:
    """Train a tagger on rows of text and ``spans`` (kind, start, end), e.g. from ``label_passages``.

    Spark extracts a window around each span, plus one more per text. At most ``max_windows`` are
    sampled by hash and collected to the driver. Null texts are treated as empty, and spans with a
    null field or an unknown kind are ignored. On empty input the tagger learns to tag nothing.
    """
    valid_span_expr = f"s.kind IN {PII_KINDS} AND s.start >= 0 AND s.start < s.end"
    left_context_expr = (
        f"pmod(xxhash64(text, s), greatest({_TRAINING_CHARS} - (s.end - s.start), 1))"
    )
    random_start_expr = (
        f"pmod(xxhash64(text), greatest(length(text) - {_TRAINING_CHARS // 2}, 1))"
    )
    window_starts_expr = f"transform(spans, s -> greatest(s.start - {left_context_expr}, 0)) || array({random_start_expr})"
    candidates_df = (
        labelled_df.select(text_or_empty().alias("text"), "spans")
        .withColumn(
            "spans", expr(f"coalesce(filter(spans, s -> {valid_span_expr}), array())")
        )
        .withColumn("origin", explode(expr(window_starts_expr)))
        .selectExpr(
            f"substr(text, int(origin) + 1, {_TRAINING_CHARS}) AS text",
            f"filter(spans, s -> s.end > origin AND s.start < origin + {_TRAINING_CHARS}) AS spans",
            "origin",
        )
    )
    windows = hash_sample(candidates_df, max_windows, seed).collect() or [("", [], 0)]
    symbols = np.array(
        [
            _encode_characters(text.ljust(_TRAINING_CHARS, _PADDING))
            for text, _, _ in windows
        ]
    )
    tags = np.array(
        [_spans_to_tags(spans, window_start) for _, spans, window_start in windows]
    )
    tagger = BiLstmCrf.untrained(
        symbols=128, tags=_NUM_TAGS, width=8, hidden=hidden_size, seed=seed
    )
    fit(tagger, symbols.T, tags.T, steps, seed)
    return tagger


def detect_pii(docs_df: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Return doc_id, ``plain_spans`` (regex matches) and all ``spans`` for each input row.

    Both arrays are sorted by kind, then start. A predicted span is added if it overlaps no regex
    match and passes validation for its kind. Null and empty texts have no spans, and long texts are
    not truncated. Ids may be null or duplicated, other columns are ignored, and empty input gives
    empty output. No shuffle is required.
    """
    schema = build_output_schema(
        docs_df, ["doc_id"], f"plain_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            regex_spans = list(map(plain_spans, texts))
            merged_spans = list(
                map(_merge, texts, regex_spans, predict_spans(tagger, texts))
            )
            yield pa.record_batch(
                [batch["doc_id"], regex_spans, merged_spans], schema=arrow_schema
            )

    return docs_df.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        detect_spans, schema
    )


def predict_spans(tagger: BiLstmCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans on each text's Viterbi path, without validating them."""
    text_offsets, positions, scores = _score_candidate_characters(tagger, texts)
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    tags = tagger.decode(scores, run_starts)
    kind_ids = (tags + 1) // 2
    boundaries = np.unique(
        [*run_starts, *find_run_starts(kind_ids), *np.flatnonzero(tags % 2), len(tags)]
    )
    spans: list[list[Span]] = [[] for _ in texts]
    is_span = tags[boundaries[:-1]] != OUTSIDE_TAG
    for first_index, length in zip(
        boundaries[:-1][is_span], np.diff(boundaries)[is_span]
    ):
        text_index = (
            np.searchsorted(text_offsets, positions[first_index], side="right") - 1
        )
        start = int(positions[first_index] - text_offsets[text_index])
        spans[text_index].append(
            (PII_KINDS[kind_ids[first_index] - 1], start, start + int(length))
        )
    return spans


def _score_candidate_characters(
    tagger: BiLstmCrf, texts: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Score the texts, padded to whole windows and separated by at least MARGIN characters.

    Returns the text offsets, and the positions and emission scores of characters that may be in a span.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = (lengths + MARGIN - 1) // STRIDE + 1
    text_offsets = sizes_to_offsets(window_counts * STRIDE)
    padded_texts = (
        text.ljust(count * STRIDE, _PADDING)
        for text, count in zip(texts, window_counts)
    )
    symbols = _encode_characters(
        "".join([_PADDING * MARGIN, *padded_texts, _PADDING * (MARGIN + STRIDE)])
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, STRIDE + 2 * MARGIN)[
        :-1:STRIDE
    ]
    batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
    emissions = np.dstack(
        [tagger.emissions(batch.T.copy())[MARGIN:-MARGIN] for batch in batches]
    )
    remaining_chars = np.repeat(
        text_offsets[:-1] + lengths, window_counts
    ) - STRIDE * np.arange(len(windows))
    text_mask = (np.arange(STRIDE) < remaining_chars[:, None]).ravel()
    gains = np.where(text_mask, tagger.best_gains(emissions).T.ravel(), _PADDING_SCORE)
    positions = np.flatnonzero(tagger.may_be_tagged(gains) & text_mask)
    return (
        text_offsets,
        positions,
        emissions[positions % STRIDE, :, positions // STRIDE],
    )


def _merge(text: str, plain: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return plain
    is_covered = np.zeros(len(text), bool)
    for _, start, end in plain:
        is_covered[start:end] = True
    new_spans = [
        s
        for s in tagged
        if not is_covered[s[1] : s[2]].any() and is_valid_span(text, s)
    ]
    return sorted(
        plain + new_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1])
    )


def _encode_characters(text: str) -> np.ndarray:
    return np.frombuffer(
        text.encode("ascii", "replace").translate(_DIGIT_TRANSLATION), np.uint8
    )


def _spans_to_tags(spans: Sequence[Span], window_start: int) -> np.ndarray:
    positions = window_start + np.arange(_TRAINING_CHARS)
    tags = np.full(_TRAINING_CHARS, OUTSIDE_TAG)
    for kind, start, end in spans:
        tags[(positions > start) & (positions < end)] = 2 * PII_KINDS.index(kind) + 2
        tags[positions == start] = 2 * PII_KINDS.index(kind) + 1
    return tags
