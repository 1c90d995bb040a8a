"""A table of play sessions that follows the landing table, late events included.

The table keeps every distinct login and logout, partitioned by UTC day, and
with each event the gamer's next one of the same day.  A batch of new rows
rewrites only the days of its events, so an event that arrives months late
costs one old day.  What a day holds depends on the set of its events alone:
batches may come in any order, overlap, or be repeated after a stop.

Sessions that run past midnight are closed when the table is read, from the
first event of the gamer's next active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.localtime import minutes_crossed
from logloom.operators.sessions import next_in_order
from logloom.sources.rewrite import finish_rewrites, rewrite
from logloom.sources.tables import table_exists
from logloom.streaming import change_stream
from logloom.streaming.merge import LANDING_STREAM_SCHEMA

DAY = "event_day"
# At equal times a login comes before a logout, as false sorts before true.
EVENT = ["gamer_name", "event_utc", "is_logout"]
SESSION_TABLE_SCHEMA = (
    f"gamer_name string, event_utc timestamp_ntz, is_logout boolean, next_utc timestamp_ntz, next_is_logout boolean, {DAY} date"
)


def session_events(landing: DataFrame) -> DataFrame:
    """The distinct logins and logouts of landing rows; rows without gamer or time, and other events, do not count."""
    named = landing.where(F.col("user_event").isin("login", "logout") & F.col("user_login").isNotNull())
    return (
        named.where(F.col("datetime_iso8601").isNotNull())
        .select(
            F.col("user_login").alias("gamer_name"),
            F.col("datetime_iso8601").alias("event_utc"),
            (F.col("user_event") == "logout").alias("is_logout"),
        )
        .distinct()
    )


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not table_exists(spark, table):
        return spark.createDataFrame([], SESSION_TABLE_SCHEMA)
    return spark.read.schema(SESSION_TABLE_SCHEMA).parquet(table)


def add_events(spark: SparkSession, landing: DataFrame, table: str) -> None:
    """Bring the session table up to date with some landing rows, which it may have seen before."""
    finish_rewrites(spark, table)
    new = session_events(landing)
    day = F.to_date("event_utc")
    # One value per calendar day.
    days = [row[0] for row in new.select(day).distinct().collect()]
    if not days:
        return
    events = new.union(_stored(spark, table).where(F.col(DAY).isin(days)).select(*EVENT)).distinct()
    # Hours split the day of a very active gamer over several tasks.
    ordered = next_in_order(events, "gamer_name", EVENT[1:], "hour")
    same_day = F.to_date("_next.event_utc") == day
    rows = ordered.select(
        *EVENT,
        F.when(same_day, F.col("_next.event_utc")).alias("next_utc"),
        F.when(same_day, F.col("_next.is_logout")).alias("next_is_logout"),
        day.alias(DAY),
    )
    rewrite(spark, table, rows, [DAY], [f"{DAY}={each}" for each in days])


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """One row per login: gamer, time, and the time of the gamer's next event if that is a logout.

    ``logout_utc`` and ``minutes`` (minute boundaries crossed) are null while
    the gamer plays, and where another login follows instead.
    """
    stored = _stored(spark, table)
    # One row per gamer and day; only the last event of a day needs it.
    firsts = stored.groupBy("gamer_name", DAY).agg(F.min(F.struct("event_utc", "is_logout")).alias("first"))
    following = F.lead("first").over(Window.partitionBy("gamer_name").orderBy(DAY))
    logins = stored.where("not is_logout")
    # The first events grow with the table, so they are never broadcast.
    last = logins.where("next_utc is null").join(firsts.withColumn("following", following).hint("merge"), ["gamer_name", DAY])
    columns = ["gamer_name", F.col("event_utc").alias("login_utc")]
    sessions = logins.where("next_utc is not null").select(*columns, F.when(F.col("next_is_logout"), F.col("next_utc")).alias("logout_utc"))
    sessions = sessions.union(last.select(*columns, F.when(F.col("following.is_logout"), F.col("following.event_utc"))))
    return sessions.withColumn("minutes", minutes_crossed("login_utc", F.col("logout_utc")).cast("long"))


def follow_sessions(spark: SparkSession, landing: str, consumer: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the session table current from the landing table's files, starting with those already there.

    Progress lies in the folder ``consumer``, from which a stopped job goes on.
    By default the job takes what is pending and ends; with a ``trigger`` such
    as ``{"processingTime": "5 minutes"}`` it keeps running.
    """
    return change_stream.consume(
        spark, landing, LANDING_STREAM_SCHEMA, consumer, lambda rows, batch_id: add_events(spark, rows, table), trigger
    )
