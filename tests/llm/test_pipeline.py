"""The stages from documents to packed sequences, on the smallest tables."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == before


def test_one_document_of_each_group_stays(spark):
    # Made-up rows: a copy, an id that stands for a copy and for a text of its own, and a copy without an id.
    one, other = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    docs = spark.createDataFrame([(1, one), (2, one), (3, one), (3, other), (None, one)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"] == one) for r in kept.collect()) == [(0, True), (1, True), (3, False), (3, True)]
