from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == first.columns
        kept = corpus_pipeline.materialize(kept, "test")
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
