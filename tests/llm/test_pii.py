"""Test PII detection: patterns against reference regexes, and the BiLSTM-CRF against brute force.

All addresses and numbers here are fictitious.
"""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from learnscope.llm.bilstm_crf import BiLstmCrf
from learnscope.llm.pii import STRIDE, detect_pii, predict_spans, train_tagger
from learnscope.llm.pii_examples import label_passages
from learnscope.llm.pii_patterns import plain_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def make_random_network(seed: int) -> BiLstmCrf:
    rng = np.random.default_rng(seed)
    initial_weights = BiLstmCrf.untrained(5, 3, 2, 2, seed).weights()
    return BiLstmCrf(*(rng.normal(size=weights.shape) for weights in initial_weights))


def score_all_paths(network: BiLstmCrf, emissions: np.ndarray) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(network.transitions[transition] for transition in pairwise((0, *path, 0)))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger(spark) -> BiLstmCrf:
    docs = make_corpus(
        spark,
        EDGE_CASE_ROWS
        + make_corpus_rows(generate_text(60, seed) for seed in range(500)),
    )
    return train_tagger(label_passages(docs))


def test_plain_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [*"@@..+- (aé_٣", "a.b", "1", "0255", "256", "1.2.3"]
    fragments += ["4111 1111", "11111111", "+49 30"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        matches = (
            (kind, match)
            for kind in PATTERNS
            for match in re.finditer(PATTERNS[kind], text)
        )
        expected = [
            (kind, *match.span()) for kind, match in matches if passes(kind, match[0])
        ]
        assert plain_spans(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)
    assert plain_spans("1" * 300_000 + ".1.1.1 " + "a" * 300_000 + " @") == []


def test_loss_matches_brute_force_and_gradients_match_finite_differences():
    network = make_random_network(0)
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))
    loss, gradients = network.gradients(symbols, tags)
    scores = [
        score_all_paths(network, network.emissions(symbols)[:, :, i]) for i in range(2)
    ]
    gold_score = sum(
        path_scores[tuple(path)] for path_scores, path in zip(scores, tags.T)
    )
    log_partition = sum(
        np.logaddexp.reduce(list(path_scores.values())) for path_scores in scores
    )
    assert loss == pytest.approx(log_partition - gold_score)
    for weights, gradient in zip(network.weights(), gradients.weights()):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            perturbed_loss = network.gradients(symbols, tags)[0]
            weights[index] -= 1e-6
            assert (perturbed_loss - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_viterbi_finds_best_path_and_pruning_keeps_all_tagged_positions():
    num_pruned = 0
    for seed in range(60):
        network = make_random_network(seed)
        emissions = np.random.default_rng(seed).normal([3, 0, 0], 3, (9, 3))
        sequence_scores = (
            score_all_paths(network, sequence)
            for sequence in np.split(emissions, [1, 6])
        )
        best_path = np.concatenate(
            [max(path_scores, key=path_scores.get) for path_scores in sequence_scores]
        )
        assert (network.decode(emissions, np.array([0, 1, 6])) == best_path).all()
        is_candidate = network.may_be_tagged(
            network.best_gains(emissions[1:6, :, None]).ravel()
        )
        assert not best_path[1:6][~is_candidate].any()
        num_pruned += (~is_candidate).sum()
    assert num_pruned > 60


def test_tagger_finds_held_out_spans_without_patterns(spark, tagger):
    docs = make_corpus(
        spark, make_corpus_rows(generate_text(60, seed) for seed in range(1000, 1500))
    )
    rows = label_passages(docs, max_passages=500, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predictions = predict_spans(tagger, [row.text for row in rows])
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    assert len(actual & expected) > 0.9 * max(len(expected), len(actual))


def test_spans_crossing_window_boundaries_are_not_split(tagger):
    phone = "(030) 555-0142"
    starts = range(STRIDE - 20, STRIDE + 5)
    texts = [
        f"{generate_text(200, 0)[: start - 1]} {phone} {generate_text(20, 1)}"
        for start in starts
    ]
    assert predict_spans(tagger, texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_merges_pattern_and_tagger_spans_and_finds_none_in_edge_case_rows(
    spark, tagger
):
    pii_values = [
        "ann@example.org",
        "bo [at] example [dot] org",
        "10[.]0[.]20[.]7",
        "030-555-0142",
    ]
    non_pii_values = [
        "4111 1111 1111 1112",
        "999.10.20.30",
        "2024-01-05",
        "version 1.10.3",
    ]
    text = "😀 " + f" {generate_text(5000, 2)} ".join(
        ["", *pii_values, *non_pii_values]
    )
    *edge_case_results, pii_result = detect_pii(
        make_corpus(spark, EDGE_CASE_ROWS + make_corpus_rows([text])), tagger
    ).collect()
    assert [tuple(row) for row in edge_case_results] == [
        (doc_id, [], []) for doc_id, _, _ in EDGE_CASE_ROWS
    ]
    assert [text[start:end] for _, start, end in pii_result.spans] == pii_values
    assert pii_result.plain_spans == pii_result.spans[:1]


def test_empty_input_returns_no_rows(spark):
    untrained_tagger = train_tagger(label_passages(make_corpus(spark, [])), steps=20)
    assert detect_pii(make_corpus(spark, []), untrained_tagger).isEmpty()
