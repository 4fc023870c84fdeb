"""The stages of the corpus pipeline, run one after another on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.compression import document_quality


def test_stages_keep_good_documents_and_texts_decode(spark, tables):
    root = tables("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root).persist()
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where(~F.col("decodes")).count() == 0
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_null_and_repeated_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(5)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4])], "doc_id long, text string")
    docs = corpus_pipeline.with_row_keys(docs.withColumn("source", F.lit("a"))).localCheckpoint()
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").localCheckpoint()
    assert sorted(row.text for row in kept.collect()) == texts
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted((row.doc_id or 0, row.text) for row in mixed.collect()) == sorted((row.doc_id or 0, row.text) for row in kept.collect())


def test_documents_of_bad_quality_go(spark, tables):
    root = tables("sf0.01")
    kept = corpus_pipeline.keep_good_quality(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    good = document_quality(spark, root).where("predicted = 1")
    assert sorted(row.doc_id for row in kept.select("doc_id").collect()) == sorted(row.doc_id for row in good.collect())
