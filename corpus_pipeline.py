"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input schema, including extra columns. Null texts are treated as empty, long
texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnscope.llm.byte_bpe import encode_documents
from learnscope.llm.corpus import read_table
from learnscope.llm.exact_dedup import drop_exact_duplicates
from learnscope.llm.queries import plan_standard_mix, fit_toxicity_model
from learnscope.llm.simhash import SimHash
from learnscope.sources.storage import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    return fit_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each group of SimHash fingerprints within Hamming distance 2."""
    return SimHash(shingle_words=3, max_distance=2).drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mix order, each at most twice, excluding those with no words."""
    return plan_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ids and offsets, with checksums of the ids and the decoded bytes."""
    return encode_documents(docs, checksums=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and read back by the next, so
    losing an executor never recomputes a completed stage. Only the final table is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as run_scope:
        for _, stage in STAGES:
            with scratch_scope(spark) as stage_scope:
                docs = stage_scope.keep(materialize(stage(spark, docs, sf_dir)))
        return run_scope.keep(docs)
