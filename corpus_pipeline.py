"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns what the next one reads. All but the
last return the columns of ``documents`` for the documents that stay. ``root`` holds the
tables that stages look things up in: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskspark.functions.ranking import materialize
from deskspark.llm import decontaminate, near_copies, packing, quality, toxicity
from deskspark.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't read as abuse."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return near_copies.drop_near_copies(docs, k=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in sequences of permitted lengths."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared work folder and
    read again by the next stage."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "stage")
    return docs
