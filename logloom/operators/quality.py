"""Data-quality reports: address parsing, range-table checks, events the
enrichment drops, lines that cannot be loaded, and repeated event keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.documents import document_object, field_text, parse_document
from logloom.functions.eventtime import parse_event_time
from logloom.functions.localtime import day_name, time_of_day_label, utc_date, wall_epoch_micros
from logloom.functions.once import with_columns_once
from logloom.functions.ip import SLASH16_WIDTH, int_to_ipv4, ip_bucket, ipv4_to_int, is_ipv4
from logloom.operators.enrich import IP_INT, with_ip_int
from logloom.operators.rangejoin import BUCKET, explode_range_buckets, range_join
from logloom.sources.tables import ENRICHED_COLUMNS, EVENT_KEY


def parse_ips(landing: DataFrame, ip_col: str = "ip_address") -> DataFrame:
    """One row per distinct address text: validity, integer value, /16 key, row count.

    Rows are counted first, so each distinct text is parsed once.
    """
    counted = landing.where(F.col(ip_col).isNotNull()).groupBy(ip_col).agg(F.count(F.lit(1)).alias("rows"))
    ip_int = ipv4_to_int(ip_col)
    return counted.select(
        F.col(ip_col).alias("ip_address"),
        is_ipv4(ip_col).alias("valid"),
        ip_int.alias("ip_int"),
        ip_bucket(ip_int).alias("join_key"),
        "rows",
    )


def lookup_ip(ranges: DataFrame, address: str) -> DataFrame:
    """Ranges holding one address given as text; none for an invalid address."""
    value = ipv4_to_int(F.lit(address))
    return ranges.where(value.between(F.col("start_ip_int"), F.col("end_ip_int")))


def jvm_time_zones(spark: SparkSession) -> DataFrame:
    """The zone names the JVM (and so Spark's time functions) knows, ~600 rows."""
    names = sorted(spark._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def validate_ip_ranges(spark: SparkSession, ranges: DataFrame, width: int = SLASH16_WIDTH) -> DataFrame:
    """One row per (range, problem) for the problems listed in ``RANGE_PROBLEMS``.

    Overlaps are found without comparing all pairs: ranges are listed under
    every bucket they touch, and within a bucket, sorted by start, a range
    overlaps another exactly when an earlier one ends at or after its start or
    the next one starts at or before its end.
    """
    s, e = F.col("start_ip_int"), F.col("end_ip_int")
    r = ranges.select("start_ip_int", "end_ip_int", "start_ip", "end_ip", "join_key", "timezone")

    def problem(df: DataFrame, name: str) -> DataFrame:
        return df.select("start_ip_int", "end_ip_int", F.lit(name).alias("problem"))

    inverted = problem(r.where(s > e), "inverted")
    null_tz = problem(r.where(F.col("timezone").isNull()), "null_timezone")
    zones = F.broadcast(jvm_time_zones(spark))  # a fixed catalogue of names, not data
    bad_tz = problem(
        r.where(F.col("timezone").isNotNull()).join(zones, F.col("timezone") == zones["zone"], "left_anti"),
        "bad_timezone",
    )
    text = problem(
        r.where(
            ~F.coalesce(F.col("start_ip") == int_to_ipv4(s), F.lit(False))
            | ~F.coalesce(F.col("end_ip") == int_to_ipv4(e), F.lit(False))
        ),
        "text_mismatch",
    )
    key = problem(r.where(~F.coalesce(F.col("join_key") == ip_bucket(s, width), F.lit(False))), "join_key_mismatch")
    spans = problem(r.where((s <= e) & (ip_bucket(s, width) != ip_bucket(e, width))), "spans_buckets")

    b = explode_range_buckets(r.select("start_ip_int", "end_ip_int"), "start_ip_int", "end_ip_int", width)
    w = Window.partitionBy(BUCKET).orderBy("start_ip_int", "end_ip_int")
    prev_end = F.max(e).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(s).over(w)
    flagged = b.select("start_ip_int", "end_ip_int", prev_end.alias("_prev_end"), next_start.alias("_next_start"))
    overlaps = flagged.where(
        (F.col("_prev_end") >= s) | (F.col("_next_start") <= e)
    ).select("start_ip_int", "end_ip_int").distinct()
    overlap = problem(overlaps, "overlap")

    parts = [inverted, overlap, null_tz, bad_tz, text, key, spans]
    return reduce(DataFrame.unionByName, parts)


def unlocated_events(landing: DataFrame, ranges: DataFrame) -> DataFrame:
    """Landing rows that the enrichment drops, with the first reason that applies:
    no_time, no_ip, bad_ip, no_range, no_timezone.

    Every test is a filter or a semi/anti range join against the (broadcast)
    range table, so the landing table is never shuffled or grouped.
    """
    lineage = ["log_file_name", "log_file_row_id"]
    events = with_ip_int(landing.select(*lineage, "ip_address", "datetime_iso8601"))
    simple = (
        F.when(F.col("datetime_iso8601").isNull(), "no_time")
        .when(F.col("ip_address").isNull(), "no_ip")
        .when(F.col(IP_INT).isNull(), "bad_ip")
    )
    early = events.withColumn("reason", simple).where(F.col("reason").isNotNull())
    valid = events.where(F.col("datetime_iso8601").isNotNull() & F.col(IP_INT).isNotNull())
    bounds = ["start_ip_int", "end_ip_int"]
    zoned = ranges.where(F.col("timezone").isNotNull()).select(*bounds)
    unzoned = valid.transform(lambda df: range_join(df, zoned, IP_INT, *bounds, how="left_anti"))
    in_range = range_join(unzoned, ranges.select(*bounds), IP_INT, *bounds, how="left_semi")
    no_range = range_join(unzoned, ranges.select(*bounds), IP_INT, *bounds, how="left_anti")
    out = [
        early,
        in_range.withColumn("reason", F.lit("no_timezone")),
        no_range.withColumn("reason", F.lit("no_range")),
    ]
    return reduce(DataFrame.unionByName, [df.select(*lineage, "ip_address", "reason") for df in out])


def line_problems(lines: DataFrame, raw_col: str = "raw_log") -> DataFrame:
    """Each staged line with the first reason it cannot be loaded cleanly, or NULL.

    Reasons in order: malformed_json, bad_timestamp, missing_user_login,
    missing_user_event, bad_ip (an ip_address present but not a valid IPv4).
    The line is parsed once, in its own projection, and the checks read fields
    of that parsed value.
    """
    parsed = with_columns_once(lines, {"_doc": parse_document(raw_col)})
    doc = F.col("_doc")
    fields = with_columns_once(
        parsed,
        {
            "_is_obj": document_object(doc).isNotNull(),
            "_ts": parse_event_time(field_text(doc, "datetime_iso8601")),
            "_login": field_text(doc, "user_login"),
            "_event": field_text(doc, "user_event"),
            "_ip": field_text(doc, "ip_address"),
        },
    )
    reason = (
        F.when(~F.col("_is_obj"), "malformed_json")
        .when(F.col("_ts").isNull(), "bad_timestamp")
        .when(F.col("_login").isNull(), "missing_user_login")
        .when(F.col("_event").isNull(), "missing_user_event")
        .when(F.col("_ip").isNotNull() & ~F.coalesce(is_ipv4("_ip"), F.lit(False)), "bad_ip")
    )
    return fields.withColumn("reason", reason).drop("_doc", "_is_obj", "_ts", "_login", "_event", "_ip")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    return line_problems(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "file_row", "reason", "raw_log"
    )


def duplicate_event_keys(enriched: DataFrame) -> DataFrame:
    """Event keys carried by two or more rows, with row and distinct-version counts."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in EVENT_KEY])
    return (
        enriched.where(complete)
        .groupBy("gamer_name", "game_event_name", "game_event_utc")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*ENRICHED_COLUMNS)).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def repair_time_labels(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Set weekday and label from the stored local time; flag the rows that changed.

    ``keep`` names further columns to return.
    """
    dow = day_name("game_event_ltz")
    tod = time_of_day_label(F.hour("game_event_ltz"))
    changed = ~(F.col("dow_name").eqNullSafe(dow) & F.col("tod_name").eqNullSafe(tod))
    return enriched.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("dow_name", "tod_name")],
        dow.alias("dow_name"),
        tod.alias("tod_name"),
        changed.alias("changed"),
        *keep,
    ).select(*ENRICHED_COLUMNS, "changed", *keep)


def arrival_lag(landing: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC load date: rows loaded, rows with an event time, rows whose event
    is more than ``late_after_days`` days older than its load, and the largest
    lag in whole days.

    Late events are accepted by the merge however old they are; this shows how
    many arrive late and how far back they reach, which decides how many months
    an incremental merge touches.
    """
    lag_micros = F.unix_micros("load_ltz") - wall_epoch_micros("datetime_iso8601")
    lag_days = F.floor(lag_micros / 86_400_000_000).cast("long")
    return (
        landing.withColumn("_lag_days", lag_days)
        .groupBy(utc_date("load_ltz").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("datetime_iso8601").alias("timed_rows"),
            F.count_if(F.col("_lag_days") > late_after_days).cast("long").alias("late_rows"),
            F.max("_lag_days").alias("max_lag_days"),
        )
    )
