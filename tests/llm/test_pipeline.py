"""The whole pipeline on the smallest tables: bad documents go, all others are packed."""

import corpus_pipeline as pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, sf0001).checkpoint()
        assert kept.columns == pipeline.COLUMNS and before * 0.6 < kept.count() <= before
    toxic = spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1")
    assert kept.join(toxic, "doc_id").count() <= 1
    assert pipeline.pack(spark, kept, sf0001).select("doc_id").distinct().count() == kept.count()
