"""Test the Katz backoff model against a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from learnscope.llm import katz
from learnscope.llm.katz import KatzModel, compute_good_turing_discounts, train_katz
from learnscope.llm.packed_tables import iter_rows, look_up
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_corpus_rows, split_words
from tests.support import assert_same_rows

START, END = "<start mark>", "<end mark>"


def long_tailed(seed: int) -> str:
    """Generate text with many rare words, where "then" often follows even-numbered words."""
    rng = random.Random(seed)
    word_ids = (int(rng.paretovariate(0.4)) for _ in range(rng.randint(1, 60)))
    return " ".join(
        f"W{n} then" if n % 2 == 0 and rng.random() < 0.7 else f"w{n}" for n in word_ids
    )


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.following = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.following[history[start:]][word] += 1
        self.spectra = [Counter() for _ in range(order)]
        for history, word_counts in self.following.items():
            self.spectra[len(history)].update(word_counts.values())
        self.weights = cache(self.weights)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        ngrams = zip(*(tokens[offset:] for offset in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discounted(self, count: int, count_of_counts: Counter) -> float:
        if count > 5 or 6 * count_of_counts[6] >= count_of_counts[1]:
            return count
        cutoff_ratio = 6 * count_of_counts[6] / count_of_counts[1]
        good_turing_count = (
            (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
        )
        discount = (good_turing_count / count - cutoff_ratio) / (1 - cutoff_ratio)
        return count * discount if 0 < discount < 1 else count

    def weights(self, history: tuple) -> tuple[dict, float]:
        word_counts = self.following[history]
        count_of_counts = self.spectra[len(history)]
        discounted_counts = {
            word: self.discounted(count, count_of_counts)
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted_counts == word_counts)
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in word_counts)
            if history
            else 0
        )
        probs = {word: count / total for word, count in discounted_counts.items()}
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str) -> float:
        probs, backoff = self.weights(history)
        return probs.get(word) or backoff * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text: str | None) -> tuple:
        events = self.events(text)
        unigram_counts = self.following[()]
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        return (
            len(events),
            sum(word in unigram_counts for _, word in events),
            sum(
                math.log10((unigram_counts[word] + 0.1) / smoothed_total)
                for _, word in events
            ),
            sum(math.log10(self.probability(*event)) for event in events),
        )


TRAINING_ROWS = EDGE_CASE_ROWS + make_corpus_rows(map(long_tailed, range(300)))
HELD_OUT_ROWS = make_corpus_rows(map(long_tailed, range(300, 340)), start=1000)


@pytest.mark.parametrize(("order", "passes"), [(2, 2), (3, 1)])
def test_scores_match_reference_and_beat_unigram_baseline(
    spark, tmp_path, order, passes
):
    reference = ReferenceKatz([text for _, text, _ in TRAINING_ROWS], order)
    trained = train_katz(
        make_corpus(spark, TRAINING_ROWS), order, block_bytes=50_000, passes=passes
    )
    trained.save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    scores = model.score(make_corpus(spark, EDGE_CASE_ROWS + HELD_OUT_ROWS), passes)
    expected = [
        (doc_id, *reference.scores(text))
        for doc_id, text, _ in EDGE_CASE_ROWS + HELD_OUT_ROWS
    ]
    assert_same_rows(scores, expected)
    assert model.tokens == reference.following[()].total()
    baseline_score, katz_score = (
        scores.where("doc_id >= 1000").groupBy().sum("base_score", "score").first()
    )
    assert katz_score > baseline_score


def test_word_lookups_are_deduplicated_per_block(spark, monkeypatch):
    text, key_counts = "a b c " * 500, []
    docs = make_corpus(spark, make_corpus_rows([text]))
    model = train_katz(docs)

    def look_up_spy(blocks, get_keys, *args):
        key_counts.extend(
            get_keys(row).size for row in iter_rows(blocks.toArrow().to_batches())
        )
        return look_up(blocks, get_keys, *args)

    monkeypatch.setattr(katz, "look_up", look_up_spy)
    assert_same_rows(
        model.score(docs, passes=1), [(100, *ReferenceKatz([text], 2).scores(text))]
    )
    num_bigrams = 1501
    num_distinct_tokens = 5
    num_padding_keys = 2
    assert key_counts == [num_bigrams + num_distinct_tokens + num_padding_keys]


def values_in(item: object) -> int:
    return sum(map(values_in, item)) if isinstance(item, list | tuple) else 1


def test_model_tables_hold_packed_chunks_instead_of_individual_values(spark):
    text = " ".join(f"w{n}" for n in range(20_000))
    docs = make_corpus(spark, make_corpus_rows([text]))
    model = train_katz(docs)
    bigrams = model.levels[1]
    for table in (bigrams.grams, bigrams.contexts, bigrams.entries(model.shards)):
        assert 0 < values_in(table.collect()) < 50
    assert_same_rows(
        model.score(docs, passes=1), [(100, *ReferenceKatz([text], 2).scores(text))]
    )


def test_saved_model_stores_unpacked_arrays(spark, tmp_path):
    train_katz(make_corpus(spark, make_corpus_rows(["a b a"]))).save(
        f"{tmp_path}/trained"
    )
    KatzModel.load(spark, f"{tmp_path}/trained").save(f"{tmp_path}/loaded")
    for model_dir in (f"{tmp_path}/trained", f"{tmp_path}/loaded"):
        (ngram_row,) = spark.read.parquet(f"{model_dir}/grams_1").collect()
        (context_row,) = spark.read.parquet(f"{model_dir}/contexts_1").collect()
        assert (ngram_row.context, sorted(ngram_row["count"])) == ([0, 0, 0], [1, 1, 2])
        assert (context_row.key, context_row.total) == ([0], [5])
        assert context_row.backoff == pytest.approx([math.log10(1 / 5)])


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatz([text for _, text, _ in TRAINING_ROWS], order=3)
    words = [*reference.following[()], "an unknown word"]
    for history in [*list(reference.following)[::150], ("never", "seen")]:
        assert sum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1)


def test_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = compute_good_turing_discounts(count_of_counts)
    discounted_mass = sum(
        count * num_ngrams * (1 - discounts[count])
        for count, num_ngrams in enumerate(count_of_counts)
    )
    assert discounted_mass == pytest.approx(count_of_counts[1])
    assert list(compute_good_turing_discounts([0, 0, 9, 0, 4, 0, 1])) == [1] * 7


def test_handles_empty_input(spark):
    model = train_katz(make_corpus(spark, []))
    assert model.score(make_corpus(spark, []), passes=1).isEmpty()
    scores = model.score(make_corpus(spark, make_corpus_rows(["a b"])), passes=1)
    assert_same_rows(scores, [(100, 3, 0, 0.0, 0.0)])
