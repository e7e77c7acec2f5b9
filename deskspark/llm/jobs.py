"""One job per operator: a function of ``(spark, root)`` over whole tables.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html) and
``benchmark.parquet`` (item_id, text). Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskspark.llm import decontaminate, language, licenses, merge_counts, near_copies, packing, page_text, quality, secret_scan, token_files, toxicity
from deskspark.llm.tokens import tokenizer_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_pages(_table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language.detect_languages(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document goes in training sequences of several lengths."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a benchmark item stands in a document."""
    return decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = _table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, _table(spark, root, "labels")))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written, read back and summed up per document."""
    return token_files.token_file_index(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or reproduced in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return merge_counts.token_counts(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it passes all quality rules."""
    return quality.quality_report(_table(spark, root, "documents")).drop("failed_rule")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return near_copies.jaccard_groups(_table(spark, root, "documents"), k=3, percent=90)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secret_scan.document_secrets(_table(spark, root, "documents"))
