"""The stages take effect on the given documents and on odd rows."""

import os

import corpus_pipeline


def test_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "token_ids", "decoded"]
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) and 0 < len(ids) < docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in found.collect())


def test_stages_on_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "en", "a", 1), (2, text + ".", "en", None, None), (3, text, None, "a", 3), (4, None, None, None, None),
            (5, "", "en", "a", 0), (5, "", "en", "a", 0), (6, "before " + item + " after", "en", "a", 9)]
    made_up = spark.createDataFrame(rows, docs.schema).selectExpr("*", "1 as token_ids")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made_up = stage(spark, made_up, folder)
        assert made_up.columns == [*docs.columns, "token_ids"], name
    last = corpus_pipeline.STAGES[-1][1](spark, made_up, folder)
    assert sorted(r.doc_id for r in last.collect()) == [1, 2, 4, 5]
    assert corpus_pipeline.STAGES[1][1](spark, docs.limit(0), folder).count() == 0
