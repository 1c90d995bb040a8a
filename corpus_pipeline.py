"""Prepare a corpus for language-model training, stage by stage.

Each stage takes the documents that the previous one wrote.  Low-quality and
toxic documents go first, then repeated passages, then near copies; personal data is
masked in what is left, and the result is packed into training sequences.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import linededup, neardup, packing, pii, quality, toxicity
from logloom.sources.scratch import Scratch
from logloom.sources.tables import read_table, table_exists

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark hands texts to Python in batches of this size.  By default a batch may take 64 MB, which each
# task holds several times over: in the JVM, in Arrow and as Python strings.
BATCH_BYTES = "4m"


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with a session setting that keeps batches small; it stays, since Spark runs the result later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts and that are not toxic.

    Each row is judged by its own text, also when its id is null or repeated.
    What is toxic is learnt from the table ``labels``.  Where a folder has no
    such table, a warning says so and toxic documents stay.
    """
    # The whole row serves as the id, so it comes back with its verdict.
    rows = docs.select(F.struct("*").alias("row"), "text")
    good = quality.score_quality(rows, id_column="row").where("kept").select("row.*")
    if not table_exists(spark, f"{sf_dir.rstrip('/')}/labels.parquet"):
        warnings.warn(f"no labels in {sf_dir!r}: toxic documents are kept", stacklevel=2)
        return good
    # Written first, so that a task never holds the Python processes of both scorers.
    good = Scratch(spark, "quality").save(good)
    scorer = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(good, scorer).where("toxicity < 0.5").select(docs.columns)


@in_small_batches
def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that appeared before; documents that held nothing else go."""
    cleaned = linededup.without_repeated_lines(docs)
    cleaned = cleaned.where("n_deleted = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    return pii.redacted(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's output is written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
