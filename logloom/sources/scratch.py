"""Intermediate tables of one run, kept in the cluster's shared checkpoint folder.

A written table cuts the lineage: when an executor is lost, later stages read
the files again instead of recomputing everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.tables import remove_own_folder, work_dir


class Scratch:
    """Named tables under one new folder, removed as soon as no later step reads them."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = work_dir(spark, purpose)
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` returned."""
        for table in tables:
            remove_own_folder(self.spark, table.scratch_path)


def tasks_for(rows: int, rows_per_task: int) -> int:
    """Number of equal groups that hold about ``rows_per_task`` rows each."""
    return max(1, -(-rows // rows_per_task))
