import os

import corpus_pipeline
from logloom.llm import toxicity


def test_unseen_toxic_documents_are_found(spark):
    """Half of the labels train the scorer, the other half checks it."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scorer = toxicity.learn(docs, labels.where("doc_id % 2 = 0"))
    held_out = labels.where("doc_id % 2 = 1 and quality = 1").select("doc_id", "toxic")
    rows = toxicity.score_toxicity(docs.join(held_out, "doc_id"), scorer).select("toxic", "toxicity").collect()
    toxic = [r.toxicity >= 0.5 for r in rows if r.toxic]
    harmless = [r.toxicity >= 0.5 for r in rows if not r.toxic]
    assert sum(toxic) > 0.85 * len(toxic) and sum(harmless) < 0.01 * len(harmless)


def test_toxic_documents_in_good_prose_are_rejected(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality = 1")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder).join(labels, "doc_id").groupBy("toxic").count()
    counts = {r["toxic"]: r["count"] for r in kept.collect()}
    given = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    assert counts.get(1, 0) < 0.1 * given[1] and counts[0] > 0.98 * given[0]


def test_odd_rows_and_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "a plain line"), (3, "a plain line"), (3, "another line")])
    labels = spark.createDataFrame([(1, 0.0), (3, None), (None, 1.0), (3, float("nan"))], "doc_id long, toxic double")
    scorer = toxicity.learn(docs, labels)
    assert [r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, scorer).collect()] == [True] * 5
