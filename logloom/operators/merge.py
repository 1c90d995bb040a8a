"""Keyed comparisons and row-level changes between an event batch and the
enriched table.

The event key is (gamer_name, game_event_utc, game_event_name).  By default
keys compare with plain equality, so a key with a NULL part never matches
and such rows are inserted on every merge; ``null_safe=True`` opts out.

When the incoming batch is small (the usual incremental case), the batch's
distinct keys are broadcast and the enriched table is only scanned, never
shuffled: a semi join finds the keys that already exist (joining on the event
month too lets dynamic partition pruning skip months the batch lacks), and the
batch is then anti-joined against that small result.  A large batch (a
backfill) uses a plain anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.rewrite import finish_rewrites
from logloom.sources.tables import (
    EVENT_KEY,
    PARTITION_COLUMN,
    event_month,
    read_enriched,
    remove_own_folder,
    work_dir,
    write_enriched,
)

# Largest number of distinct batch keys that is broadcast to the target scan.  They pass
# through the driver, for every batch anew.
DEFAULT_BROADCAST_KEYS = 500_000


def _key_condition(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], null_safe: bool) -> Column:
    parts = [
        left[lk].eqNullSafe(right[rk]) if null_safe else (left[lk] == right[rk])
        for lk, rk in zip(left_keys, right_keys)
    ]
    return reduce(lambda a, b: a & b, parts)


def unmatched_rows(
    source: DataFrame,
    target: DataFrame,
    keys: list[str] = EVENT_KEY,
    null_safe: bool = False,
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS,
    key_bound: int | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Source rows whose key equals no target key (``WHEN NOT MATCHED``).

    Up to ``broadcast_keys`` distinct source keys are broadcast to the target's
    scan, which reads the source twice; 0 always joins directly.
    ``key_bound`` is a known upper bound on the number of these keys; without
    it they are counted.  ``partition`` names a partition column present in
    both ``target`` and ``source`` that is a function of the keys (e.g. the
    event month); the probe then also joins on it, so dynamic partition
    pruning skips target partitions the batch lacks.
    """
    probe_keys = keys + ([partition] if partition else [])
    tk = target.select(*probe_keys)
    sk = source.select(*probe_keys).distinct()
    if broadcast_keys and key_bound is None:
        key_bound = sk.count()
    if broadcast_keys and key_bound <= broadcast_keys:
        probe = F.broadcast(sk.toDF(*[f"_s_{k}" for k in probe_keys]))
        cond = _key_condition(tk, probe, probe_keys, [f"_s_{k}" for k in probe_keys], null_safe)
        present = tk.join(probe, cond, "left_semi").select(*keys).distinct()
    else:
        present = tk.select(*keys)
    pk = present.toDF(*[f"_t_{k}" for k in keys])
    return source.join(pk, _key_condition(source, pk, keys, [f"_t_{k}" for k in keys], null_safe), "left_anti")


def matched_rows(
    target: DataFrame,
    source: DataFrame,
    target_keys: list[str],
    source_keys: list[str],
    null_safe: bool = False,
) -> DataFrame:
    """Target rows whose key occurs in the source, once each (``WHEN MATCHED``)."""
    sk = source.select(*source_keys).toDF(*[f"_s_{k}" for k in source_keys])
    return target.join(sk, _key_condition(target, sk, target_keys, list(sk.columns), null_safe), "left_semi")


def update_matched(
    target: DataFrame,
    source: DataFrame,
    target_keys: list[str],
    source_keys: list[str],
    assignments: dict[str, Column],
) -> DataFrame:
    """The target with ``assignments`` applied to rows matched by the source.

    Source keys are made distinct first, so several matching source rows
    update a target row once and the row count never changes.
    """
    sk = source.select(*source_keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in source_keys])
    ).distinct()
    sk = sk.toDF(*[f"_s_{k}" for k in source_keys]).withColumn("_matched", F.lit(True))
    joined = target.join(sk, _key_condition(target, sk, target_keys, [f"_s_{k}" for k in source_keys], False), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = [
        F.when(matched, assignments[c]).otherwise(target[c]).alias(c) if c in assignments else target[c]
        for c in target.columns
    ]
    return joined.select(*cols)


def rows_to_insert(
    source: DataFrame,
    target: DataFrame,
    keys: list[str] = EVENT_KEY,
    null_safe: bool = False,
    one_per_key: bool = False,
    key_bound: int | None = None,
    partition: str | None = None,
) -> DataFrame:
    """The rows an insert-only merge adds: unmatched source rows, optionally one per key."""
    new = unmatched_rows(source, target, keys, null_safe, key_bound=key_bound, partition=partition)
    if partition:
        new = new.drop(partition)
    if one_per_key:
        new = new.dropDuplicates(keys)
    return new


def insert_new(
    spark: SparkSession, batch: DataFrame, target: str, load_id: str, null_safe: bool = False, one_per_key: bool = False
) -> None:
    """Insert-only merge of enriched ``batch`` rows into the table at ``target``.

    The batch is computed and written once, then counted and compared from
    there.  New rows are stored under ``load_id``.  Merging the same load again
    compares with the table without that load and replaces its rows, so a
    replay adds nothing.
    """
    finish_rewrites(spark, target)
    folder = work_dir(spark, "batch")
    batch = batch.withColumn(PARTITION_COLUMN, event_month(batch))
    batch.write.parquet(folder)
    saved = spark.read.schema(batch.schema).parquet(folder)
    new = rows_to_insert(
        saved,
        read_enriched(spark, target, exclude_load=load_id, with_month=True),
        EVENT_KEY,
        null_safe,
        one_per_key,
        key_bound=saved.count(),
        partition=PARTITION_COLUMN,
    )
    write_enriched(new, target, "overwrite", load_id=load_id, replace_load=True)
    remove_own_folder(spark, folder)


def keep_unless(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; rows where it is NULL survive."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
