"""JSON log documents as Spark ``variant`` values.

A line is a usable document only when it parses as a JSON object.  Parsing
never raises: malformed text (and text with duplicate keys) gives NULL, so a
scan over dirty input keeps going and the bad lines can be quarantined.
Top-level keys are case-sensitive; a missing key and a JSON null both read
as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


END_OF_TEXT = "end of the parsed line"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: Column | str) -> Column:
    """Text to ``variant``; NULL when the text is not one valid JSON value.

    The parser ignores what follows the first value.  The text is therefore
    parsed as the first element of a list, whose second element must follow.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{END_OF_TEXT}"]')))
    alone = F.transform(
        F.array(listed),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == END_OF_TEXT, F.try_variant_get(pair, "$[0]", "variant")
        ),
    )
    return F.get(alone, F.lit(0))


def document_object(doc: Column | str) -> Column:
    """The document as ``map<string, variant>``; NULL unless it is an object."""
    return F.try_variant_get(_col(doc), "$", "map<string,variant>")


def is_json_object(doc: Column | str) -> Column:
    return document_object(doc).isNotNull()


def field_text(doc: Column | str, key: str) -> Column:
    """A top-level field as text, exactly as stored (no trimming or case change)."""
    return F.try_variant_get(_col(doc), f"$.{key}", "string")


def has_string_value_containing(doc: Column | str, text: str) -> Column:
    """True when some top-level *string* value contains ``text`` (keys not searched)."""
    return F.exists(
        F.map_values(document_object(doc)),
        lambda v: (F.schema_of_variant(v) == F.lit("STRING"))
        & F.try_variant_get(v, "$", "string").contains(F.lit(text)),
    )
