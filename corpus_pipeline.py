"""Clean a document collection and encode it for training.

Each stage works on what the one before it kept.  ``run`` writes every stage's
result to the shared work folder and reads it back, so a lost executor costs one
stage at most.

A stage takes the session, the documents (``doc_id, text, lang, source, n_chars``)
and the folder with the labels and benchmark tables, and returns documents with
the same columns; the last one returns their token ids.

Null and empty texts count as texts without words, of which one stays.  Ids are expected to be
unique; rows without one go, as no stage could name them.  Empty tables give an empty
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow.llm import benchmarks, exact, pieces, simhash, toxicity
from folioflow.llm.staging import staged


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Leave out the documents whose ids are rejected."""
    return docs.filter("doc_id is not null").join(staged(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out())
    scores = toxicity.toxicity_scores(docs, labels)
    return _without(docs, scores.filter(scores.score >= toxicity.THRESHOLD))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact.equal_texts(docs).filter("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, simhash.near_duplicates(docs).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    found = benchmarks.benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.filter("size(hits) > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of two sampled segmentations of each document."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal_texts),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
