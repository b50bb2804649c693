"""The pipeline's stages feed one another and keep the documents' columns."""

import corpus_pipeline


def test_run(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == documents.columns, name
    result = corpus_pipeline.run(spark, odd_dir)
    assert set(result.columns) == {*documents.columns, "token_ids", "n_tokens"}
    assert 0 < result.select("doc_id").distinct().count() <= docs.count() < documents.count()
