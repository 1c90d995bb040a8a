"""Per-gamer event sequences: next event, session lengths and their ranking.

The next event of a gamer is a ``lead`` over the gamer's rows in time order.
A plain ``Window.partitionBy(gamer)`` puts all events of one gamer into one
task, and a single very active gamer can hold a large share of all events.
``next_in_order`` therefore splits every gamer's timeline into time buckets
(days by default), runs ``lead`` inside each (gamer, bucket) and then patches
the last row of each bucket with the first row of the gamer's next non-empty
bucket, found through a small window over one row per (gamer, bucket).  The
result equals the unsplit ``lead``; no task holds more than one bucket of one
gamer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.localtime import minutes_crossed
from logloom.sources.tables import ensure_checkpoint_dir

_BUCKET = "_seq_bucket"
_NEXT = "_next"
_FIRST = "_bucket_first"
_FOLLOW = "_follow"
_GROUP = "_seq_group"
_NO_GROUP = "_seq_no_group"

# Bucket keys for NULL order values: below every real bucket, as NULLs sort first.
_NULL_BUCKET = -(2**62)


def time_bucket(ts: Column | str, granularity: str = "day") -> Column:
    """A bucket number that never decreases as ``ts`` increases."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(ts)).cast("long")
    if granularity == "day":
        b = day
    elif granularity == "hour":
        b = day * 24 + F.hour(ts)
    elif granularity == "month":
        b = F.year(ts).cast("long") * 12 + F.month(ts)
    else:
        raise ValueError("granularity must be 'hour', 'day' or 'month'")
    return F.coalesce(b, F.lit(_NULL_BUCKET))


def next_in_order(df: DataFrame, group: str, order: list[str], granularity: str = "day") -> DataFrame:
    """Add ``_next``: a struct of the ``order`` columns of the following row.

    Rows are ordered by ``order`` ascending (NULLs first) within each value of
    ``group`` (NULL is a group of its own); ``_next`` is NULL on the last row.
    The first ``order`` column drives the time buckets.
    """
    # Plain, never-NULL keys let the window, the grouping and the join share one shuffle.
    parts = [_GROUP, _NO_GROUP, _BUCKET]
    b = df.withColumns(
        {
            _GROUP: F.coalesce(F.col(group).cast("string"), F.lit("")),
            _NO_GROUP: F.col(group).isNull(),
            _BUCKET: time_bucket(order[0], granularity),
        }
    )
    key = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*parts).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = b.withColumn(_NEXT, F.lead(key).over(w))

    firsts = b.groupBy(*parts).agg(F.min(key).alias(_FIRST))
    following = F.lead(_FIRST).over(Window.partitionBy(_GROUP, _NO_GROUP).orderBy(_BUCKET))
    follow = firsts.select(*parts, following.alias(_FOLLOW))
    # Only the last row of a bucket has no next row inside it.  ``follow`` grows with the events, so it is never broadcast.
    return inside.join(follow.hint("merge"), parts, "left").select(*df.columns, F.coalesce(_NEXT, _FOLLOW).alias(_NEXT))


def next_event(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """Each event with the same gamer's following event in UTC order."""
    x = next_in_order(
        enriched.select("gamer_name", "game_event_utc", "game_event_name"),
        "gamer_name",
        ["game_event_utc", "game_event_name"],
        granularity,
    )
    return x.select(
        "gamer_name",
        "game_event_utc",
        "game_event_name",
        F.col(f"{_NEXT}.game_event_utc").alias("next_event_utc"),
        F.col(f"{_NEXT}.game_event_name").alias("next_event_name"),
    )


def session_lengths(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """Every event paired with the gamer's next event in local-time order.

    ``game_session_length`` counts minute boundaries crossed on the local wall
    clock, 0 for the last event.  Event names are not tested, so the gap from
    a logout to the next login is a row too; daylight-saving changes can make
    a length negative.
    """
    x = next_in_order(
        enriched.select("gamer_name", "game_event_ltz", "game_event_utc", "game_event_name"),
        "gamer_name",
        ["game_event_ltz", "game_event_utc", "game_event_name"],
        granularity,
    )
    logout = F.col(f"{_NEXT}.game_event_ltz")
    return x.select(
        "gamer_name",
        F.col("game_event_ltz").alias("login"),
        logout.alias("logout"),
        F.coalesce(minutes_crossed("game_event_ltz", logout), F.lit(0)).cast("long").alias("game_session_length"),
    )


def login_sessions(enriched: DataFrame, extra: list[str] | None = None, granularity: str = "day") -> DataFrame:
    """Sessions on the UTC clock: rows named exactly 'login' that have a following row.

    Rows are ordered per (non-NULL) gamer by UTC time, then event name; a
    session lasts the minute boundaries crossed until the following row,
    whatever its name.  ``extra`` columns of the login row are kept, and they
    also break ties (NULLs first), so copies of one event that differ only in,
    say, country are assigned the same way on every run.
    """
    extra = extra or []
    base = enriched.where(F.col("gamer_name").isNotNull()).select(
        "gamer_name", "game_event_utc", "game_event_name", *extra
    )
    x = next_in_order(base, "gamer_name", ["game_event_utc", "game_event_name", *extra], granularity)
    nxt = F.col(f"{_NEXT}.game_event_utc")
    return x.where((F.col("game_event_name") == "login") & F.col(_NEXT).isNotNull()).select(
        "gamer_name",
        *extra,
        F.col("game_event_utc").alias("login_utc"),
        nxt.alias("next_utc"),
        minutes_crossed("game_event_utc", nxt).alias("minutes"),
    )


def rank_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a global order without a single-task window.

    Rows are range-partitioned and sorted on the order; each row gets its
    partition id and its index inside the partition (from
    ``monotonically_increasing_id``, which counts rows in partition order).
    That numbered layout is checkpointed to the shared checkpoint folder, so
    the per-partition counts and the numbered rows come from one
    materialisation.  Each row is then shifted by the row count of all earlier
    partitions (one small row per partition, broadcast).  The result is
    returned in position order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pid, mid = "_rank_pid", "_rank_mid"
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy(pid).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = counts.select(
        pid,
        F.coalesce(
            F.sum("_rank_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rank_offset"),
    )
    # One row per partition of ``numbered``: a bounded table, safe to broadcast.
    local = F.col(mid) - F.shiftleft(F.col(pid).cast("long"), 33)
    ranked = numbered.join(F.broadcast(offsets), pid).withColumn(
        position, (F.col("_rank_offset") + local + 1).cast("long")
    )
    return ranked.drop(pid, mid, "_rank_offset").orderBy(position)


def longest_sessions(enriched: DataFrame, granularity: str = "day") -> DataFrame:
    """All session rows from longest to shortest with a 1-based ``position``.

    Ties go by gamer name (NULLs last), login, then logout (NULLs last).
    """
    s = session_lengths(enriched, granularity)
    order = [
        F.col("game_session_length").desc(),
        F.col("gamer_name").asc_nulls_last(),
        F.col("login").asc_nulls_first(),
        F.col("logout").asc_nulls_last(),
    ]
    ranked = rank_rows(s, order)
    return ranked.select("position", "gamer_name", "login", "logout", "game_session_length")
