"""Test the toxicity factorization machine: gradients, term interactions and held-out accuracy."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from learnscope.llm.corpus import read_table
from learnscope.llm.factorization import FactorizationMachine
from learnscope.llm.queries import toxicity_scores
from learnscope.llm.toxicity import train_toxicity
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows

# Synthetic insults and groups: a text is toxic only if it contains one of each.
INSULTS = ("vile", "rotten", "foul")
GROUPS = ("zorbs", "quills", "fenns")


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def remark(seed: int) -> tuple[str, int]:
    first_term, second_term = random.Random(seed).sample(INSULTS + GROUPS, 2)
    text = f"{first_term.title()}, {generate_text(10, seed + 1000)} {second_term}!"
    return text, int((first_term in INSULTS) != (second_term in INSULTS))


@pytest.fixture(scope="module")
def model(spark):
    texts, is_toxic = zip(*map(remark, range(900)))
    labels = [
        *enumerate(is_toxic, 100),
        (100, is_toxic[0]),
        (None, 1),
        (9, None),
        (77, 1),
    ]
    return train_toxicity(
        make_corpus(spark, EDGE_CASE_ROWS + make_corpus_rows(texts)),
        make_labels(spark, labels),
    )


def test_gradients_match_finite_differences_of_reference_loss():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(*(rng.normal(size=shape) for shape in (5, 1, 5, (3, 5))))
    rows = pa.array([[0, 2, 3], [], [1, 2]])
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        factors, total = fm.factors, 0
        for row, label in zip(rows.to_pylist(), labels):
            logit = fm.bias[0] + (fm.weights * fm.values)[row].sum()
            logit += sum(factors[:, i] @ factors[:, j] for i, j in combinations(row, 2))
            total += np.logaddexp(0, logit) - label * logit
        return total

    gradients = fm.gradients(rows, labels, np.ones(3))
    for params, gradient in zip((fm.bias, fm.weights, fm.factors), gradients):
        for index in np.ndindex(params.shape):
            loss_before = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_term_interactions_that_are_not_linearly_separable(spark, model):
    texts, is_toxic = zip(*map(remark, range(5000, 5300)))
    scores = (
        model.score(make_corpus(spark, make_corpus_rows(texts)))
        .orderBy("doc_id")
        .toPandas()
    )
    assert (scores.predicted == is_toxic).mean() > 0.97


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_texts = [
        f"{'filler ' * 100_000}{suffix}" for suffix in ("vile zorbs", "vile rotten")
    ]
    rows = EDGE_CASE_ROWS + make_corpus_rows(long_texts)
    scores = model.score(make_corpus(spark, rows)).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in rows]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score and scores[3].score == scores[7].score
    assert [row.predicted for row in scores[-2:]] == [1, 0]
    non_toxic_rows = [row for row, scored in zip(rows, scores) if not scored.predicted]
    assert_same_rows(
        model.drop_toxic(make_corpus(spark, rows)),
        with_colliding_columns(non_toxic_rows),
    )
    assert model.score(make_corpus(spark, [])).isEmpty()


def test_model_trained_without_labels_drops_no_rows(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    assert train_toxicity(docs, make_labels(spark, [])).drop_toxic(docs).count() == len(
        EDGE_CASE_ROWS
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = toxicity_scores(spark, medium_dir)
    labels = read_table(spark, medium_dir, "labels")
    joined_pdf = scores.join(labels, "doc_id").toPandas()
    held_out_pdf = joined_pdf[joined_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > max(
        0.95, 1 - held_out_pdf.toxic.mean()
    )

    joined_pdf.assign(toxic=joined_pdf.toxic ^ joined_pdf.held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
