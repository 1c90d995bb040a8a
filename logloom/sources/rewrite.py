"""Replacing partitions of a Parquet table without losing a row when the job stops halfway.

The new rows are first written in full beside the table, in
``<table>_rewrites/<id>``, followed by a plan that names the partitions they
replace.  Only then are the partitions overwritten from that copy.  A job that
stops before the plan is complete has changed nothing.  One that stops later
leaves the copy and the plan, and ``finish_rewrites``, which every job that
changes a table calls first, overwrites the same partitions again.

This assumes one writer per table.  Someone who reads during the overwrite may
see part of it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.sources.tables import (
    BASE_LOAD,
    ENRICHED_COLUMNS,
    LOAD_COLUMN,
    NULL_PARTITION,
    PARTITION_COLUMN,
    read_enriched,
    read_stored,
    remove_own_folder,
    with_event_month,
)

PLAN, FINISHED = "plan.json", "finished.json"
# Files of this size are worth keeping as they are.
FILE_BYTES = 128 << 20


def _file_system(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that it either exists with all its text or not at all."""
    fs, draft = _file_system(spark, f"{path}.draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs.rename(draft, _file_system(spark, path)[1])


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def data_files(spark: SparkSession, table: str) -> DataFrame:
    """``file_path`` and ``bytes`` of the table's data files, from the storage's listing; none is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes"))


def empty_partition(spark: SparkSession, folder: str) -> None:
    """Leave a partition folder without data files."""
    nothing = spark.createDataFrame([], "value int, part int")
    nothing.write.mode("overwrite").partitionBy("part").parquet(folder)


def rewrite(spark: SparkSession, table: str, rows: DataFrame, by: list[str], replaced: list[str] | None = None) -> set[str]:
    """Put ``rows`` in the place of the partitions ``replaced`` of a table that is partitioned by ``by``.

    ``rows`` may read the table; their partitions must be new or among those
    replaced.  Partitions are folders relative to the table.  With
    ``replaced=None``, ``rows`` replace the whole table.  Returns the
    partitions that lost all their rows.
    """
    folder = f"{table.rstrip('/')}_rewrites/{uuid.uuid4().hex}"
    rows.hint("rebalance", *by).write.partitionBy(*by).parquet(f"{folder}/rows")
    partition = F.regexp_extract("file_path", "/rows/(.*)/[^/]*$", 1)
    written = {row[0] for row in data_files(spark, f"{folder}/rows").select(partition).distinct().collect()}
    emptied = None if replaced is None else sorted(set(replaced) - written)
    plan = {"schema": rows.schema.jsonValue(), "by": by, "emptied": emptied}
    _write_text(spark, f"{folder}/{PLAN}", json.dumps(plan))
    _apply(spark, table, folder, plan)
    remove_own_folder(spark, folder)
    return set(emptied or [])


def _apply(spark: SparkSession, table: str, folder: str, plan: dict) -> None:
    rows = spark.read.schema(StructType.fromJson(plan["schema"])).parquet(f"{folder}/rows").hint("rebalance", *plan["by"])
    mode = "static" if plan["emptied"] is None else "dynamic"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*plan["by"]).parquet(table)
    for partition in plan["emptied"] or []:
        empty_partition(spark, f"{table.rstrip('/')}/{partition}")


def finish_rewrites(spark: SparkSession, table: str) -> int:
    """Complete the rewrites of ``table`` that stopped after their plan was written; return how many."""
    fs, pattern = _file_system(spark, f"{table.rstrip('/')}_rewrites/*/{PLAN}")
    plans = [str(found.getPath()) for found in fs.globStatus(pattern) or []]
    for path in plans:
        folder = path.rpartition("/")[0]
        _apply(spark, table, folder, json.loads(_read_text(spark, path)))
        # The copy was made by another run, so it is left for the table's owner to remove.
        fs.rename(_file_system(spark, path)[1], _file_system(spark, f"{folder}/{FINISHED}")[1])
    return len(plans)


def replace_enriched(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the enriched table at ``path`` with ``df``, which may read it."""
    rows = with_event_month(df.select(*ENRICHED_COLUMNS)).withColumn(LOAD_COLUMN, F.lit(BASE_LOAD))
    rewrite(spark, path, rows, [PARTITION_COLUMN, LOAD_COLUMN])


def stored_partitions(spark: SparkSession, path: str, names: list[tuple]) -> DataFrame:
    """The rows of the given partitions (month and load id) of the enriched table; other folders are not read."""
    name = F.concat_ws("/", F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(NULL_PARTITION)), LOAD_COLUMN)
    return read_stored(spark, path).where(name.isin([f"{month or NULL_PARTITION}/{load}" for month, load in names]))


def partition_folders(names: list[tuple]) -> list[str]:
    return [f"{PARTITION_COLUMN}={month or NULL_PARTITION}/{LOAD_COLUMN}={load}" for month, load in names]


def rewrite_touched(spark: SparkSession, path: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Apply ``change`` to the enriched table, writing only the partitions named in ``touched``.

    ``touched`` has the partition columns and one or more rows for each
    partition to rewrite.  ``change`` gets rows as ``read_stored`` returns them
    and must leave their partition columns alone.  The files of all other
    partitions stay as they are.  A month that keeps no row disappears, for
    which the whole table is rewritten.
    """
    names = [tuple(row) for row in touched.select(PARTITION_COLUMN, LOAD_COLUMN).distinct().collect()]
    if not names:
        return
    emptied = rewrite(spark, path, change(stored_partitions(spark, path, names)), [PARTITION_COLUMN, LOAD_COLUMN], partition_folders(names))
    if emptied:
        month = F.regexp_extract("file_path", f"/({PARTITION_COLUMN}=[^/]+)/", 1)
        left = {row[0] for row in data_files(spark, path).select(month).distinct().collect()}
        if {partition.partition("/")[0] for partition in emptied} - left:
            replace_enriched(spark, read_enriched(spark, path), path)


def rewrite_changed(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Store new versions of the enriched table's rows, writing only partitions in which a row changed.

    ``rows`` is a written table with all rows of the enriched table, its
    partition columns and ``changed``.
    """
    names = [tuple(row) for row in rows.where("changed").select(PARTITION_COLUMN, LOAD_COLUMN).distinct().collect()]
    if names:
        touched = F.broadcast(spark.createDataFrame(names, rows.select(PARTITION_COLUMN, LOAD_COLUMN).schema).toDF("month", "load"))
        chosen = rows.join(touched, F.col(PARTITION_COLUMN).eqNullSafe(F.col("month")) & (F.col(LOAD_COLUMN) == F.col("load")), "left_semi")
        by = [PARTITION_COLUMN, LOAD_COLUMN]
        rewrite(spark, path, chosen.select(*ENRICHED_COLUMNS, *by), by, partition_folders(names))


def delete_rows(spark: SparkSession, path: str, schema: str, by: str, predicate: Column) -> list[str]:
    """Delete the rows of a table for which ``predicate`` is true, writing only partitions that hold one.

    ``schema`` has all columns; ``by`` is the text column that the table is
    partitioned by.  Returns the values of ``by`` whose partitions were written.
    """
    finish_rewrites(spark, path)
    stored = spark.read.schema(schema).parquet(path)
    names = sorted(row[0] for row in stored.where(predicate).select(by).distinct().collect())
    if names:
        kept = stored.where(F.col(by).isin(names)).where(~F.coalesce(predicate, F.lit(False)))
        rewrite(spark, path, kept, [by], [f"{by}={name}" for name in names])
    return names
