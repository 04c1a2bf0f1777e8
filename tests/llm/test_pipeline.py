import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.dtypes == docs.dtypes and 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() < before
