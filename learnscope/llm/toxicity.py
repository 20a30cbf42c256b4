"""Toxicity scoring with a factorization machine over hashed terms.

Terms are a text's lowercased alphanumeric tokens plus their five-character stems, which let
inflected forms share a feature. The model weights individual terms and all pairwise interactions,
so it can learn that an insult combined with a group's name is toxic even if each is harmless alone.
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
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from learnscope.llm.batches import (
    to_list_array,
    split_batches,
    flatten_words,
    hash_strings,
    value_lengths,
    sizes_to_offsets,
    find_run_starts,
)
from learnscope.llm.corpus import hash_sample, text_or_empty
from learnscope.llm.factorization import FactorizationMachine, fit_factorization_machine
from learnscope.sources.storage import materialize

_STEM_CHARS = 5
_BATCH_BYTES = 2**22

# Critical value of the G-test at p = 0.001.
_MIN_ASSOCIATION_SCORE = 10.83

# Keep the most frequent terms even if not significant alone, as they may matter in interactions.
_COMMON_TERMS = 256
_NEUTRAL_VALUE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, score in [0, 1], and predicted label (1 if score >= 0.5).

        The score depends only on the text, which is not truncated. Null and empty texts score the
        same as a text with no known terms. Ids may be null or duplicated, and empty input yields
        empty output. No shuffle is required.
        """
        scored_df = docs.select("doc_id", self._chance().alias("score"))
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring below ``threshold``, preserving all columns."""
        return docs.where(self._chance() < threshold)

    def _chance(self) -> Column:
        vocabulary, machine = self.terms, self.machine

        def predict_proba(texts):
            batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
            scores = [
                machine.probabilities(_extract_features(batch["text"], vocabulary)[1])
                for batch in batches
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(predict_proba, "double")(text_or_empty())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 60_000,
    max_terms: int = 20_000,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labeled rows are sampled by hash, up to half from each class, and
    reweighted to the true class proportions. The ``max_terms`` most discriminative terms are
    selected in Spark, and only their indices are collected to the driver. Duplicate texts count
    once, as toxic if any duplicate is toxic. With no labels, every text scores below 0.5.
    """
    examples, class_weights = _sample_examples(docs, labels, max_examples, seed)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    vocabulary, feature_values = _select_terms(
        examples, class_counts.get(1, 0), class_counts.get(0, 0), max_terms
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            features = _extract_features(batch["text"], vocabulary)[1]
            yield batch.select(["digest", "toxic"]).append_column("features", features)

    features_df = examples.mapInArrow(
        featurize, "digest long, toxic int, features array<int>"
    )
    table = features_df.orderBy("digest").limit(max_examples).toArrow()
    targets = table["toxic"].to_numpy()
    feature_rows = table["features"].combine_chunks()
    machine = fit_factorization_machine(
        feature_rows, targets, class_weights[targets], feature_values, rank, seed=seed
    )
    return ToxicityModel(vocabulary, machine)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of texts and the class weights that correct for the sampling."""
    labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    class_dfs = (labels.where(col("toxic") == label) for label in (0, 1))
    clean_df, toxic_df = (
        hash_sample(class_df, max_examples // 2, seed) for class_df in class_dfs
    )
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy(xxhash64("text").alias("digest"))
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    downsample_factors = np.maximum(
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)]) / (max_examples / 2),
        1,
    )
    return materialize(examples), downsample_factors / downsample_factors.min()


def _select_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of selected terms and feature values that grow with their G score."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            terms, features = _extract_features(batch["text"])
            labels = np.repeat(batch["toxic"].to_numpy(), value_lengths(features))
            counts = np.bincount(
                features.values.to_numpy() * 2 + labels, minlength=2 * len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}
            )

    def entropy(count_a: Column, count_b: Column) -> Column:
        nlogn_a, nlogn_b, nlogn_total = (
            n * log(greatest(n, lit(1))) for n in (count_a, count_b, count_a + count_b)
        )
        return nlogn_total - nlogn_a - nlogn_b

    toxic_freq = col("toxic")
    clean_freq = col("clean")
    conditional_entropy = entropy(toxic_freq, clean_freq) + entropy(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    term_stats = materialize(
        examples.mapInArrow(count_terms, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(toxic_freq + clean_freq > 1)
        .withColumn(
            "evidence",
            2 * (entropy(lit(num_toxic), lit(num_clean)) - conditional_entropy),
        )
    )
    significant_terms = term_stats.where(col("evidence") >= _MIN_ASSOCIATION_SCORE)
    significant_terms = significant_terms.orderBy(desc("evidence"), "term").limit(
        max_terms
    )
    common_terms = term_stats.orderBy(desc(toxic_freq + clean_freq), "term").limit(
        _COMMON_TERMS
    )
    selected_terms = significant_terms.union(common_terms).toArrow()
    vocabulary, first_idx = np.unique(
        selected_terms["term"].to_numpy(), return_index=True
    )
    g_scores = selected_terms["evidence"].to_numpy()[first_idx]
    return vocabulary, _NEUTRAL_VALUE + g_scores / (
        g_scores + 2 * _MIN_ASSOCIATION_SCORE
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the sorted ``vocabulary`` (default: all terms seen) and each text's distinct term ids."""
    words, text_offsets = flatten_words(texts)
    encoded_words = words.dictionary_encode()
    word_tokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded_words.dictionary), r"[^\pL\pM\pN]+"
    )
    tokens = word_tokens.flatten()
    stems = pc.utf8_slice_codeunits(tokens, 0, _STEM_CHARS).dictionary_encode()
    stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    hashes = np.column_stack([hash_strings(tokens), stem_hashes]).ravel().view(np.int64)
    vocabulary = np.unique(hashes) if vocabulary is None else vocabulary
    term_ids = np.searchsorted(vocabulary, hashes)
    is_valid = np.repeat(value_lengths(tokens) > 0, 2) & (
        np.append(vocabulary, 0)[term_ids] == hashes
    )
    ids_by_unique_word = to_list_array(
        sizes_to_offsets(is_valid)[2 * sizes_to_offsets(value_lengths(word_tokens))],
        term_ids[is_valid],
    )
    ids_by_word = ids_by_unique_word.take(encoded_words.indices)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(ids_by_word.offsets.to_numpy()[text_offsets])
    )
    text_term_pairs = np.sort(text_idx << 32 | ids_by_word.values.to_numpy())
    text_term_pairs = text_term_pairs[find_run_starts(text_term_pairs)]
    feature_offsets = np.searchsorted(text_term_pairs, np.arange(len(texts) + 1) << 32)
    return vocabulary, to_list_array(feature_offsets, text_term_pairs.astype(np.int32))
