"""Strict reading of JSON text that has to be exactly one object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType


END = "_end"


def json_items(text: Column, schema: StructType) -> Column:
    """The text read as the start of a JSON array that ends with a marker; null if that isn't valid JSON."""
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]'))
    return F.from_json(marked, ArrayType(StructType([*schema.fields, StructField(END, IntegerType())])), {"allowSingleQuotes": "false"})


def only_object(items: Column) -> Column:
    """The record if there is exactly one before the marker and it is an object.

    Text after an object, two objects in a row, arrays, scalars and truncated
    text all give null: the marker is missing or isn't second.
    """
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))[END] == 1), F.get(items, F.lit(0)))


def json_type(text: Column, field: str) -> Column:
    """Type of one top-level field as text, such as ``STRING``; null when it is absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
