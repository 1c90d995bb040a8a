"""Ranked search for many queries at once, with hashed max-sketches that rule documents out.

A term adds its weight times its impact to a document's score; the impact grows
with the term's count and falls with the document's length.  Each document is
folded into a sketch: terms are hashed to a fixed number of places, and a place
keeps the largest impact that falls on it.  Looking a query's terms up in the
sketch therefore never gives less than the true score.  One matrix product
bounds the scores of a batch of documents for all queries.  Each query then
scores the documents in falling order of their bounds and stops once no bound
left can reach its k-th best score.

Queries are taken in blocks of bounded size, and only terms that the block asks
for enter the sketches.  Every task reads its part of the documents as a
stream and returns at most k rows a query; documents are never shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.scratch import Scratch, tasks_for

SKETCH_PLACES = 1_024
# Queries are collected and sent to the tasks in blocks of about this size.
BLOCK_BYTES = 4 << 20
BLOCK_QUERIES = 500
# Documents that are compared with all queries of a block at once.
BATCH = 4_096
# Documents that a query scores before it looks at the next bounds.
STEP = 256

# ASCII digits and letters and all bytes of other characters stay, A-Z in lower case.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or "").encode().translate(_FOLD).split()


class Postings:
    """Counts of known terms in a batch of texts, sorted by document and term."""

    def __init__(self, texts: Iterable[str | None], vocabulary: dict[bytes, int]) -> None:
        lengths, parts = [], []
        for place, text in enumerate(texts):
            found = terms(text)
            lengths.append(len(found))
            known = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found))
            parts.append(known[known >= 0] + place * len(vocabulary))
        self.lengths = np.array(lengths, np.int64)
        self.keys, self.counts = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
        self.documents, self.terms = np.divmod(self.keys, max(len(vocabulary), 1))


def _statistics(vocabulary: dict[bytes, int]):
    """Count, per part of the corpus: documents with terms (-1), all terms (-2), and documents of each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            postings = Postings(batch.column(0).to_pylist(), vocabulary)
            documents += int((postings.lengths > 0).sum())
            length += int(postings.lengths.sum())
            holding += np.bincount(postings.terms, minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.concatenate([[-1, -2], held]), "n": np.concatenate([[documents, length], holding[held]])})

    return count


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` hold; rare terms weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What each term count is worth in a document of the given number of terms."""
    norms = 50 + 50 * documents * lengths // max(length, 1)
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class Searcher:
    """Keeps each query's ``k`` best documents while batches of a corpus go by."""

    def __init__(self, queries: list[list[int]], vocabulary: dict[bytes, int], weights: np.ndarray, k: int, places: int = SKETCH_PLACES) -> None:
        self.queries, self.vocabulary, self.weights, self.k, self.places = [np.array(q, np.int64) for q in queries], vocabulary, weights, k, places
        self.place = np.array([zlib.crc32(term) % places for term in vocabulary], np.int64)
        self.asked = np.zeros((places, len(queries)), np.float32)
        for number, query in enumerate(self.queries):
            np.add.at(self.asked[:, number], self.place[query], weights[query])
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, postings: Postings, worth: np.ndarray) -> None:
        """Rank the documents of one batch; ``worth`` holds the impact of each posting."""
        sketches = np.zeros((len(ids), self.places), np.float32)
        np.maximum.at(sketches, (postings.documents, self.place[postings.terms]), worth)
        # Room for the rounding of 32-bit sums keeps the bounds above the scores.
        bounds = (sketches @ self.asked).T * np.float32(1.0001)
        for number, query in enumerate(self.queries):
            scores, best_ids = self.best[number]
            least = scores[-1] if len(scores) == self.k else 1
            left = np.flatnonzero(bounds[number] >= least)
            left = left[np.argsort(-bounds[number][left], kind="stable")]
            while len(left) and bounds[number][left[0]] >= least:
                now, left = left[:STEP], left[STEP:]
                found = self._scores(now, query, postings, worth)
                scores, best_ids = np.concatenate([scores, found[found > 0]]), np.concatenate([best_ids, ids[now][found > 0]])
                top = np.lexsort((best_ids, -scores))[: self.k]
                scores, best_ids = scores[top], best_ids[top]
                least = scores[-1] if len(scores) == self.k else 1
            self.best[number] = scores, best_ids

    def _scores(self, documents: np.ndarray, query: np.ndarray, postings: Postings, worth: np.ndarray) -> np.ndarray:
        wanted = documents[:, None] * len(self.vocabulary) + query
        at = np.minimum(np.searchsorted(postings.keys, wanted), len(postings.keys) - 1)
        return np.where(postings.keys[at] == wanted, worth[at] * self.weights[query], 0).sum(axis=1)


def _search_block(docs: DataFrame, asked: dict[object, set[bytes]], k: int, item_type) -> DataFrame:
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*asked.values())))}
    names, queries = list(asked), [[vocabulary[term] for term in found] for found in asked.values()]
    counted = docs.select("text").mapInArrow(_statistics(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(counted.collect())  # at most one row a term of the block, and two more
    documents, length = counts.get(-1) or 0, counts.get(-2) or 0
    weights = np.array([term_weight(documents, counts.get(number, 0)) for number in range(len(vocabulary))], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries, vocabulary, weights, k)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                postings = Postings(batch.column(1).to_pylist(), vocabulary)
                if len(postings.keys):
                    worth = impacts(postings.counts, postings.lengths[postings.documents], documents, length)
                    searcher.add(batch.column(0).to_numpy(zero_copy_only=False), postings, worth)
        for number, (scores, ids) in enumerate(searcher.best):
            yield pa.record_batch({"query": np.full(len(ids), number), "doc": ids, "score": scores})

    found = docs.where("id is not null").mapInArrow(rank, "query long, doc long, score long")
    known = docs.sparkSession.createDataFrame(list(enumerate(names)), f"query long, item {item_type}")
    return found.join(F.broadcast(known), "query").select("item", "doc", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents for each row of ``items`` (an id and ``text``).

    Terms are digits, letters and all characters outside ASCII; only A-Z lose
    their case.  Scores are whole numbers, so ties are exact; they go to the
    smaller id.  Items that share an id are one query with the terms of all
    their texts.  Documents without an id count in the term statistics but
    are not returned; repeated ids are ranked row by row.  Null texts have no
    terms.  Returns the item's id, ``rank`` (from 1), the document's id and
    ``score``; documents that share no term with an item are not listed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexsearch")
    item_type = items.schema[item_column].dataType.simpleString()
    asked = scratch.save(items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct())
    total = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(tasks_for(total[0], BLOCK_QUERIES), tasks_for(total[1], BLOCK_BYTES))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = spark.createDataFrame([], f"item {item_type}, doc long, score long")
    for block in range(blocks):
        queries: dict[object, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            queries.setdefault(row["item"], set()).update(terms(row["text"]))
        if queries:
            found = found.union(scratch.save(_search_block(texts, queries, k, item_type)))
    best_first = [F.desc("score"), F.asc("doc")]
    # First among a part of the documents, so no task ranks the rows of all tasks.
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best_first))).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
