"""Accessors for cells: the VARIANT values of a scraped record, usually strings or string arrays.

A missing cell is SQL null, while JSON null is a value. All accessors except `cell_kind` return
null for both. Non-string values are serialized as compact JSON, with object fields sorted by key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    is_variant_null,
    schema_of_variant,
    when,
)

JSON_TYPES = ("null", "string", "list", "number", "boolean", "object")


def cell_kind(cell: Column) -> Column:
    """Return the cell's type as one of `JSON_TYPES`, or null if the cell is missing."""
    schema = schema_of_variant(cell)
    return (
        when(schema == "STRING", "string")
        .when(schema.startswith("ARRAY"), "list")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(cell.isNotNull(), "number")
    )


def is_non_null(cell: Column) -> Column:
    """Check whether the cell is present and not JSON null."""
    return cell.isNotNull() & ~is_variant_null(cell)


def as_string_array(cell: Column) -> Column:
    """Cast a JSON array to an array of strings. Return null for any other type."""
    return cell.try_cast("array<string>")


def cell_text(cell: Column) -> Column:
    """Convert the cell to a string, joining an array's non-null elements with spaces."""
    return coalesce(array_join(as_string_array(cell), " "), cell.cast("string"))


def cell_list(cell: Column) -> Column:
    """Convert the cell to an array of strings, wrapping a non-array value as a single element."""
    return coalesce(
        as_string_array(cell), when(is_non_null(cell), array(cell.cast("string")))
    )


def as_string(cell: Column) -> Column:
    """Return the cell's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(cell) == "STRING", cell.cast("string"))


def as_integer(cell: Column) -> Column:
    """Return the cell's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(cell) == "BIGINT", cell.try_cast("bigint"))
