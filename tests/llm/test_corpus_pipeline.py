import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd, documents):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        assert out.count() > 0, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name


def test_copies_leave_one_document(spark, odd, documents):
    text = "one two three four five six seven eight nine ten"
    kept = corpus_pipeline.keep_one_of_each_class(spark, documents([None, text, text, text + " ", "another text of some words here", ""]), odd)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 4, 5]
