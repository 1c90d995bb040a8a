"""The operators applied to whole tables of a data folder, one function per job.

Tables are ``<data_dir>/<name>.parquet``.  Tokenizer files come from
``tokenizer_dir``, by default the folder in the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bpe, covertree, decontamination, lexsearch, linededup, neardup, packing, pii, quality, sharding, topk, webtext
from logloom.sources.tables import read_table


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without line runs of 50 words or more that appeared before, with the number of lines deleted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return linededup.without_repeated_lines(docs)


def _span_count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined_spans(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the basic kinds of personal data per document, a digest of their spans, and all spans."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [_span_count(kind) for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return covertree.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return topk.top_k(embeddings, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts stay together."""
    sharded = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return webtext.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, in windows of ten words, and a digest of the items found."""
    found = decontamination.find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_items, digest = F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", n_items, digest, (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexsearch.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)
