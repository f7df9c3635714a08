"""Evaluate expensive expressions exactly once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting the expressions themselves; a parse referenced by a
filter and by the output is then evaluated twice or more.  Computing the
values inside a generator (``inline`` of a one-element array) keeps them in
one place: filters above a generator stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*df.columns, F.inline(F.array(packed)))
