"""Column expressions shared by the operators; all run inside the JVM."""

from logloom.functions.documents import (
    document_object,
    field_text,
    is_json_object,
    parse_document,
)
from logloom.functions.eventtime import parse_event_time
from logloom.functions.ip import ip_bucket, ipv4_to_int, is_ipv4
from logloom.functions.localtime import (
    TIME_OF_DAY_LABELS,
    day_name,
    minute_ordinal,
    minutes_crossed,
    time_of_day_label,
    time_of_day_lookup,
    to_local_time,
)

__all__ = [
    "TIME_OF_DAY_LABELS",
    "day_name",
    "document_object",
    "field_text",
    "ip_bucket",
    "ipv4_to_int",
    "is_ipv4",
    "is_json_object",
    "minute_ordinal",
    "minutes_crossed",
    "parse_document",
    "parse_event_time",
    "time_of_day_label",
    "time_of_day_lookup",
    "to_local_time",
]
