"""Prepare a training corpus: clean the documents step by step, then encode them.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
with their columns; the last one returns their token ids. :func:`run` applies
the stages to a folder's ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import bpe, decontamination, jobs, minhash, secrets, toxicity
from tallyframe.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that a lexicon learned from the labels calls toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_lexicon(spark, source_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.benchmark_items(spark, source_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace the credentials in each text; every document stays."""
    return secrets.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one starts."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
