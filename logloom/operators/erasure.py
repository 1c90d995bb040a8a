"""Finding the records of given gamers in log documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.documents import document_object


def document_names(document: str, names: list[str]) -> Column:
    """Whether the text of some top-level value of a JSON object equals one of ``names``, under any key."""
    values = F.map_values(document_object(document))
    return F.exists(values, lambda value: F.coalesce(F.try_variant_get(value, "$", "string").isin(names), F.lit(False)))


def text_names(line: str, names: list[str]) -> Column:
    """Whether a line holds one of ``names`` between double quotes."""
    return reduce(lambda a, b: a | b, [F.contains(F.col(line), F.lit(f'"{name}"')) for name in names])
