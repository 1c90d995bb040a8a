"""Staged JSON log files: listing, in-place scans with lineage, and shredding.

A stage is a folder of JSON Lines files, addressed by paths relative to it
(``<feed>/<yyyy>/<mm>/<dd>/<name>.json``).  Inside the library a stage is a
DataFrame of its lines, ``file_name, file_row, file_modified, raw_log``:
``read_stage_lines`` builds it from real files, and a table already in that
shape can stand in for a stage.

Reading files: JSON scans expose no line number, so each file is read whole
(``wholetext``) and split into numbered lines.  Parallelism is therefore per
file and each file must fit in one task's memory, which holds for log files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.documents import document_object, field_text, is_json_object, parse_document
from logloom.functions.eventtime import parse_event_time
from logloom.functions.once import with_columns_once


def relative_name(path: Column, stage_root: str) -> Column:
    """A ``_metadata.file_path`` URI as a plain path relative to the stage.

    The URI percent-encodes characters such as spaces; ``url_decode`` would
    also turn a literal '+' into a space, so '+' is protected first.
    """
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    root = stage_root.rstrip("/") + "/"
    # Strip everything up to and including the stage root, however it is prefixed.
    return F.regexp_replace(decoded, r"^.*?" + _regex_literal(root.split("://", 1)[-1].lstrip("/")), "")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def split_lines(text: Column) -> Column:
    """Lines of a file's text; a final newline does not start an empty line."""
    body = F.regexp_replace(text, r"\r?\n\z", "")
    return F.split(body, r"\r?\n")


def array_records(text: Column) -> Column:
    """Records of a file holding one top-level JSON array, each as compact JSON text.

    NULL when the text is not a JSON array.
    """
    elements = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    return F.transform(elements, lambda v: F.to_json(v))


def file_records(text: Column, layout: str) -> Column:
    """The records of a file: its lines (``lines``), the elements of its
    top-level array (``array``), or either, chosen per file by its first
    non-blank character (``auto``)."""
    if layout == "lines":
        return split_lines(text)
    if layout == "array":
        return array_records(text)
    if layout == "auto":
        return F.when(F.ltrim(text).startswith("["), array_records(text)).otherwise(split_lines(text))
    raise ValueError("layout must be 'lines', 'array' or 'auto'")


def files_to_lines(files: DataFrame, stage_root: str, layout: str = "lines") -> DataFrame:
    """Whole-file rows (``value`` + ``_metadata``) to numbered record rows."""
    f = files.select(
        relative_name(F.col("_metadata.file_path"), stage_root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        file_records(F.col("value"), layout).alias("_lines"),
    )
    return f.select(
        "file_name", "file_modified", F.posexplode("_lines").alias("_pos", "raw_log")
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("file_row"), "file_modified", "raw_log")


def read_stage_lines(spark: SparkSession, stage_root: str, subpath: str = "", layout: str = "lines") -> DataFrame:
    """Every record of the ``*.json`` files under ``stage_root/subpath``, numbered from 1.

    ``layout`` says how a file holds its records: one per line (JSON Lines),
    as the elements of one top-level array, or ``auto`` to decide per file.
    """
    path = stage_root.rstrip("/") + ("/" + subpath.strip("/") if subpath else "")
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .load(path)
    )
    return files_to_lines(files, stage_root, layout)


def in_feeds(lines: DataFrame, feeds: list[str], name_col: str = "file_name") -> DataFrame:
    """Lines of files whose name starts with one of ``feeds`` ('pipeline' etc.)."""
    cond = F.lit(False)
    for feed in feeds:
        cond = cond | F.col(name_col).startswith(feed.rstrip("/") + "/")
    return lines.where(cond)


def stage_list(lines: DataFrame) -> DataFrame:
    """One row per staged file: feed, line count, modification time."""
    counted = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.max("file_modified").alias("last_modified")
    )
    return counted.select(
        "file_name", F.substring_index("file_name", "/", 1).alias("feed"), "line_count", "last_modified"
    )


def scan_documents(lines: DataFrame) -> DataFrame:
    """Lines with their parsed JSON value (NULL when not valid JSON); nothing is dropped."""
    return lines.select("file_name", "file_row", parse_document("raw_log").alias("document"))


TYPED_FIELDS = ["agent", "user_event", "datetime_iso8601", "user_login", "ip_address"]


def typed_logs(lines: DataFrame, fields: list[str] = TYPED_FIELDS) -> DataFrame:
    """Typed fields of every line that is a JSON object, keeping the document.

    Both feed versions share one projection: a key a document lacks reads as
    NULL.  ``datetime_iso8601`` is parsed as UTC wall time.
    """
    parsed = with_columns_once(lines.select("file_name", "file_row", "raw_log"), {"_doc": parse_document("raw_log")})
    parsed = parsed.select("file_name", "file_row", F.col("_doc").alias("raw_log")).where(is_json_object("raw_log"))
    cols = []
    for name in fields:
        value = field_text("raw_log", name)
        if name == "datetime_iso8601":
            value = parse_event_time(value)
        cols.append(value.alias(name))
    return parsed.select("file_name", "file_row", *cols, "raw_log")


def landing_rows(lines: DataFrame, load_time: Column) -> DataFrame:
    """Typed landing rows with lineage for lines that are JSON objects."""
    typed = typed_logs(lines, ["datetime_iso8601", "user_event", "user_login", "ip_address"])
    return typed.select(
        F.col("file_name").alias("log_file_name"),
        F.col("file_row").alias("log_file_row_id"),
        load_time.alias("load_ltz"),
        "datetime_iso8601",
        "user_event",
        "user_login",
        "ip_address",
    )


def list_files(spark: SparkSession, stage_root: str) -> DataFrame:
    """Name, size and modification time of every file of a real stage, at any folder depth.

    The figures come from the storage's file listing; no file is read.  Empty
    files, and names that start with '_' or '.', are hidden from Spark and do
    not appear.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(stage_root)
    return files.select(
        relative_name(F.col("_metadata.file_path"), stage_root).alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("last_modified"),
    )


def _value_type(value: Column) -> Column:
    """The JSON type of a ``variant``."""
    name = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def key_profile(lines: DataFrame) -> DataFrame:
    """Per feed, which top-level keys the documents carry, with which types of value, how often and since when.

    Lines that are not JSON objects do not count.
    """
    fields = F.transform(
        F.map_entries(document_object(parse_document("raw_log"))),
        lambda field: F.struct(field["key"].alias("key_name"), _value_type(field["value"]).alias("value_type")),
    )
    # An entry without a key stands for the document itself, so one pass also counts the feed's documents.
    document = F.array(F.struct(F.lit(None).cast("string").alias("key_name"), F.lit(None).cast("string").alias("value_type")))
    entries = lines.select(
        F.substring_index("file_name", "/", 1).alias("feed"), "file_modified", F.explode(F.concat(fields, document)).alias("entry")
    )
    counts = entries.groupBy("feed", "entry.key_name", "entry.value_type").agg(
        F.count("*").alias("documents"), F.min("file_modified").alias("first_modified"), F.max("file_modified").alias("last_modified")
    )
    in_feed = F.max(F.when(F.col("key_name").isNull(), F.col("documents"))).over(Window.partitionBy("feed"))
    shares = counts.withColumn("share_of_feed", F.col("documents") / in_feed).where("key_name is not null")
    return shares.select("feed", "key_name", "value_type", "documents", "share_of_feed", "first_modified", "last_modified")
