"""Evaluate expensive column expressions exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their defining expressions.  For cheap expressions that is
a win; for a JSON parse it means parsing the same text again for every
reference.  Computing the columns inside a generator (``inline`` of a
one-element array of structs) stops that: a filter on a generated column
cannot move below the generator, so the expressions run once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row even under later filters."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
