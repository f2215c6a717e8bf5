"""The corpus pipeline from documents to batches, stage by stage."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001, scratch):
    docs = before = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == before.columns and docs.count() > 0
        assert docs.select("doc_id").exceptAll(before.select("doc_id").union(before.select("doc_id"))).count() == 0
    packed = run(spark, sf0001)
    assert packed.count() == docs.count()
