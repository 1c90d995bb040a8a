"""Parse the event time text of a log document into ``timestamp_ntz``.

Accepted forms are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, and the
ISO form ``yyyy-MM-ddTHH:mm:ss[.f]Z``.  Event times are UTC already, so the
``Z`` is dropped rather than applied.  Anything else, and impossible dates such
as 2025-02-30, give NULL.  Fractions beyond microseconds are truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z)\z"
)


def parse_event_time(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    wall = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(EVENT_TIME_PATTERN), wall.try_cast("timestamp_ntz"))
