"""The whole pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "test-stage")
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns, name
        assert len(ids) == len(set(ids)) and set(ids) <= before, name
        before = set(ids)
    packed = {r.doc_id for r in corpus_pipeline.pack(spark, docs, sf0001).collect()}
    assert packed == before


def test_rows_are_judged_one_by_one_and_columns_stay(spark, sf0001):
    good = next(r.text for r in corpus_pipeline.keep_good(spark, spark.read.parquet(f"{sf0001}/documents.parquet"), sf0001).orderBy("doc_id").collect())
    # Made up for the test: repeated rows, ids that repeat or are missing, and columns named like the stages' own.
    rows = [(i, text, f"own {n}", n, "x") for n, (i, text) in enumerate([(1, good), (1, good), (None, good), (None, good), (2, "short"), (3, None), (None, "")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, `n removed` int, text_key string")
    kept = corpus_pipeline.keep_good(spark, docs, sf0001)
    assert kept.columns == docs.columns and sorted(r.n_words for r in kept.collect()) == ["own 0", "own 1", "own 2", "own 3"]
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001)
    assert one.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in one.collect()) == [(0, ""), (1, good), (2, "short"), (3, "")]
    for stage in (corpus_pipeline.remove_repeats, corpus_pipeline.drop_contaminated):
        done = stage(spark, docs, sf0001)
        assert done.columns == docs.columns and {r.n_words for r in done.collect()} == {f"own {n}" for n in range(7)}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).collect() == []
