import os

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf_small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    before = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = before
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == before.columns
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, sf_small).select("doc_id").collect()}
    assert packed == kept and 0.5 * before.count() < len(kept) < before.count()
