import os

import corpus_pipeline


def test_stages_on_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg({"length": "max"}).first()[0] <= 1024
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_quality_is_judged_row_by_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = "The ferry leaves at nine and returns before dark, unless the wind turns to the north. " * 5
    # Made up for the test: symbols and capitals in place of a damaged text.
    bad = "#### @@@@ XX%% ~~~~ $$$$ 0000 " * 20
    added = [(None, good, "en", "added", 0), (-1, good, "en", "added", 0), (-1, bad, "en", "added", 0), (None, bad, "en", "added", 0)]
    kept = corpus_pipeline.keep_good_quality(spark, docs.union(spark.createDataFrame(added, docs.schema)), folder)
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("source = 'added'").collect()) == [(-1, good), (0, good)]


def test_stages_accept_odd_and_empty_documents(spark):
    docs = spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "a good line of the text", None, "b", None)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, "").count() <= 3


def test_a_task_scores_quality_and_toxicity_apart(spark, documents, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents([(1, "The cat sat on the mat and looked at the dog."), (2, None)])
    plan = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
