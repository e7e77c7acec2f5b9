"""The pipeline from raw documents to sequences, stage by stage."""

import os

import corpus_pipeline
from deskspark.functions.ranking import materialize


def test_stages_keep_documents_and_the_last_packs_them(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = materialize(stage(spark, docs, sf001), "stage")
        if name != "packing":
            assert docs.columns == columns
            assert docs.exceptAll(before).count() == 0
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > 0.3 * sizes[0]
    packed = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
    assert packed == {r["doc_id"] for r in before.select("doc_id").collect()}


def test_tables_with_odd_rows_and_without_rows(spark, odd, tmp_path):
    assert corpus_pipeline.run(spark, odd).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).filter("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
