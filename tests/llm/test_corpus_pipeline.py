"""The pipeline over the smallest stored tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, work in corpus_pipeline.STAGES[:-1]:
        docs = work(spark, docs, sf001)
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, sf001)
    assert n // 2 < packed.select("doc_id").distinct().count() <= n


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [1]


def test_near_copies_with_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + "!"), (2, "a text of its own"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "no id"), (1, text), (2, "a text of its own")]
