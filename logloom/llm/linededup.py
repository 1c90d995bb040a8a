"""Deletion of line runs that appeared before, found with a suffix array over line ids.

Each text is a sequence of line ids, and every line starts a suffix.  Prefix
doubling ranks the suffixes by their first line, then by their first 2, 4, 8
lines and so on: a rank for 2n lines comes from the ranks of the two halves.
Suffixes of equal rank form an interval of the suffix array whose longest
common prefix has at least that many lines.

A run counts when it has ``min_words`` words, so doubling can stop once its
prefixes are that long.  Any longer repeated run is made of overlapping
shortest runs of that size, one for each line that starts or ends one, and
together these delete exactly the lines of the maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logloom.sources.scratch import Scratch

MIN_WORDS = 50


def shortest_runs(words: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest run of ``least`` words that starts at, and that ends at, each line; 0 for none.

    A line without words counts as one, which bounds the length of a run.
    """
    total = np.concatenate([[0], np.cumsum(np.maximum(words, 1))]).astype(np.int64)
    place = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least, "left")
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    return np.where(ends <= len(words), ends - place, 0), np.where(starts >= 0, place + 1 - starts, 0)


ID_TYPE = "struct<id:bigint,text:bigint>"


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, line, content, ahead, behind): each line's hash and the runs that start and end there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                owners, places, contents, aheads, behinds = [], [], [], [], []
                for owner, text in enumerate(part.column(1).to_pylist()):
                    lines = [line.strip() for line in text.split("\n")] if text else []
                    ahead, behind = shortest_runs([len(line.split()) for line in lines], min_words)
                    owners.append(np.full(len(lines), owner))
                    places.append(np.arange(len(lines), dtype=np.int32))
                    contents += [xxhash.xxh3_64_intdigest(line) for line in lines]
                    aheads.append(ahead)
                    behinds.append(behind)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.concatenate(owners).astype(np.int64))),
                        pa.array(np.concatenate(places)),
                        pa.array(np.array(contents, np.uint64).view(np.int64)),
                        pa.array(np.concatenate(aheads).astype(np.int32)),
                        pa.array(np.concatenate(behinds).astype(np.int32)),
                    ],
                    ["id", "line", "content", "ahead", "behind"],
                )

    return docs.mapInArrow(run, f"id {ID_TYPE}, line int, content long, ahead int, behind int")


def _ranked(suffixes: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """``suffixes`` with ``rank``, which orders them by ``keys``; suffixes alone in their rank drop out.

    Distinct keys are range-partitioned and sorted, and numbered in that order.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    ordered = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = scratch.save(ordered.withColumn("rank", F.monotonically_increasing_id()))
    return suffixes.join(ranks, keys).drop(*keys)


def repeated_runs(docs: DataFrame, scratch: Scratch, min_words: int) -> DataFrame:
    """(id, start, length) of runs with at least ``min_words`` words whose lines all appeared before, in this order.

    ``docs`` has ``id`` (of type ``ID_TYPE``) and ``text``.  Earlier means a smaller id, or an earlier line of one text.
    """
    lines = scratch.save(_lines(docs, min_words))
    level = scratch.save(_ranked(lines.select("id", "line", "content"), ["content"], scratch))
    ahead = lines.where("ahead > 0").select("id", F.col("line").alias("start"), F.col("ahead").alias("length"))
    behind = lines.where("behind > 0").select("id", (F.col("line") - F.col("behind") + 1).alias("start"), F.col("behind").alias("length"))
    # A run is made of repeated lines only; most runs fail at their first line.
    first = level.select("id", F.col("line").alias("start"))
    runs = scratch.save(ahead.union(behind).distinct().join(first, ["id", "start"]))
    found, size = [], 1
    while True:
        # Two ranks of ``size`` lines, overlapping as needed, cover a run of up to twice that length.
        now = runs.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        heads = level.select("id", F.col("line").alias("start"), F.col("rank").alias("head"))
        tails = level.select("id", F.col("line").alias("tail_start"), F.col("rank").alias("tail"))
        ranked = now.join(heads, ["id", "start"]).withColumn("tail_start", F.col("start") + F.col("length") - size)
        ranked = ranked.join(tails, ["id", "tail_start"])
        found.append(scratch.save(ranked.select("id", "start", "length", "head", "tail")))
        if size * 2 > min_words or level.isEmpty():
            break
        halves = level.select("id", (F.col("line") - size).alias("line"), F.col("rank").alias("second"))
        pairs = level.withColumnRenamed("rank", "first").join(halves, ["id", "line"])
        level = scratch.save(_ranked(pairs, ["first", "second"], scratch))
        size *= 2
    ranked = reduce(DataFrame.union, found)
    where = F.struct("id", "start")
    firsts = ranked.groupBy("length", "head", "tail").agg(F.min(where).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = ranked.join(firsts, ["length", "head", "tail"]).where(where > F.col("first"))
    return copies.select("id", "start", "length")


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and ``n_deleted``, the lines taken from each text.

    Lines are compared without blanks at their ends.  A run of whole lines
    with at least ``min_words`` words stays where it appears first, by id and
    then by line, and is deleted elsewhere, also further down in the same
    text.  Shorter repeated runs stay.

    All rows and columns are returned; a text that was a copy throughout
    becomes empty.  Null and empty texts and rows with a null id stay as they
    are.  Rows that repeat both id and text count as one text.
    """
    scratch = Scratch(docs.sparkSession, "linededup")
    # The hash tells texts apart that share an id.
    key = F.struct(docs[id_column].cast("long").alias("id"), F.xxhash64(docs[text_column]).alias("text"))
    texts = docs.where(docs[id_column].isNotNull()).select(key.alias("id"), docs[text_column].alias("text"))
    runs = repeated_runs(texts, scratch, min_words)
    deleted = runs.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("_runs"))
    deleted = scratch.save(deleted.withColumnRenamed("id", "_run_id"))
    # The deleted runs grow with the texts, so they are never broadcast.
    joined = docs.join(deleted.hint("shuffle_merge"), key == deleted["_run_id"], "left").drop("_run_id")
    place, schema = docs.columns.index(text_column), docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(place).to_pylist(), [0] * batch.num_rows
            runs = batch.column(batch.num_columns - 1)
            for row in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                lines = texts[row].split("\n")
                stays = np.ones(len(lines), bool)
                for run in runs[row].as_py():
                    stays[run["start"] : run["start"] + run["length"]] = False
                texts[row] = "\n".join([line for line, stay in zip(lines, stays) if stay])
                counts[row] = len(lines) - int(stays.sum())
            columns = batch.columns[:-1] + [pa.array(counts, pa.int64())]
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, [*schema.names, "n_deleted"])

    return joined.mapInArrow(cut, StructType([*schema.fields, StructField("n_deleted", LongType())]))
