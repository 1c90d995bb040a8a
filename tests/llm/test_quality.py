import os

import numpy as np

from logloom.llm import quality


def test_accuracy_on_labelled_documents(spark):
    """The labels are held out: nothing in training reads them."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.score_quality(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = np.array([(r.kept, r.quality_label) for r in scored.join(labels.withColumnRenamed("quality", "quality_label"), "doc_id").collect()])
    good = rows[:, 1] == 1
    assert (rows[:, 0] == rows[:, 1]).mean() > 0.95
    assert rows[good, 0].mean() > 0.98 and rows[~good, 0].mean() < 0.2


def test_reliable_labellers_outweigh_noisy_ones():
    random = np.random.default_rng(3)
    truth = random.random(4000) < 0.8
    accuracy = [0.95, 0.95, 0.95, 0.9, 0.6, 0.55, 0.5]
    votes = np.stack([np.where(random.random(4000) < a, truth, ~truth) for a in accuracy], axis=1)
    patterns, counts = np.unique(votes @ 3 ** np.arange(6, -1, -1), return_counts=True)
    belief = quality.fit_labellers(patterns, counts)
    guess = belief[np.searchsorted(patterns, votes @ 3 ** np.arange(6, -1, -1))] > 0.5
    assert (guess == truth).mean() > 0.97


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, " \n "), (4, "A plain sentence of the kind that is fine."), (4, "x"), (None, "the end")])
    found = quality.score_quality(docs).collect()
    assert len(found) == 6 and [r.kept for r in found if r.doc_id in (1, 2, 3)] == [False] * 3
    assert quality.score_quality(docs.limit(0)).count() == 0
