"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnscope.llm.byte_bpe import encode_documents
from learnscope.llm.corpus import is_held_out, read_table
from learnscope.llm.exact_dedup import find_exact_duplicates
from learnscope.llm.katz import train_katz
from learnscope.llm.licenses import scan_licenses
from learnscope.llm.mixing import MixPlan, plan_mix
from learnscope.llm.pii import detect_pii, train_tagger
from learnscope.llm.pii_examples import label_passages
from learnscope.llm.pii_patterns import PII_KINDS
from learnscope.llm.simhash import SimHash
from learnscope.llm.toxicity import ToxicityModel, train_toxicity
from learnscope.sources.storage import materialize, scratch_scope

# Number of folds for each model; one fold is held out from training.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with source weights cycling 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.where(~is_held_out(TOXICITY_FOLDS)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain PII match counts and checksum, and all its spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    serialize_spans = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))".format
    return detect_pii(docs, train_tagger(label_passages(docs))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans('plain_spans')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and the license notices in its lines."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz backoff model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    with scratch_scope(spark) as scratch:
        model = train_katz(docs.where(~held_out))
        scores = scratch.keep(materialize(model.score(docs)))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and of the decoded bytes."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), checksums=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    scores = fit_toxicity_model(docs, data_dir).score(docs)
    return scores.select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return SimHash().find_near_copies(read_table(spark, data_dir, "documents"))
