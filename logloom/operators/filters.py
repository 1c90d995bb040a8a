"""Row filters over the enriched table and over raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.documents import has_string_value_containing, is_json_object, parse_document
from logloom.functions.once import with_columns_once


def name_ends_with(enriched: DataFrame, suffix: str, column: str = "gamer_name") -> DataFrame:
    """Rows whose name ends with ``suffix``: case-sensitive, no trimming."""
    return enriched.where(F.col(column).endswith(F.lit(suffix)))


def name_contains_ignoring_case(enriched: DataFrame, text: str, column: str = "gamer_name") -> DataFrame:
    """Rows whose name contains ``text`` when both are lower-cased."""
    return enriched.where(F.lower(F.col(column)).contains(F.lower(F.lit(text))))


def equal_to(df: DataFrame, values: dict) -> DataFrame:
    """Rows where every named column equals its value (NULL never matches)."""
    cond = F.lit(True)
    for col, value in values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def documents_containing(lines: DataFrame, text: str, raw_col: str = "raw_log") -> DataFrame:
    """Lines that are JSON objects with a top-level string value containing ``text``.

    A plain substring test on the line text filters first, so only candidate
    lines are parsed.
    """
    candidates = lines.where(F.col(raw_col).contains(F.lit(text)) | F.col(raw_col).contains("\\"))
    parsed = with_columns_once(candidates, {"_doc": parse_document(raw_col)})
    return parsed.where(is_json_object("_doc") & has_string_value_containing("_doc", text)).drop("_doc")


def saturday_evening_count(enriched: DataFrame, suffix: str = "nova") -> DataFrame:
    """Events on Saturday 'Early evening' (stored labels) of names ending in ``suffix``."""
    rows = equal_to(enriched, {"dow_name": "Sat", "tod_name": "Early evening"})
    return name_ends_with(rows, suffix).agg(F.count(F.lit(1)).alias("event_count"))
