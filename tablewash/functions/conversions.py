"""Strict conversions from strings to numbers, dates and booleans.

Spark's built-in casts also accept strings such as '1d', 'NaN' or '2023-1-2 noon'. These conversions
validate the format first, ignoring leading and trailing spaces, and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

# Placeholder strings that export tools write for missing values.
NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_non_blank(text: Column) -> Column:
    """Check whether the string contains a character other than a space."""
    return trim(text) != ""


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def marker_to_null(text: Column) -> Column:
    """Replace empty strings and `NULL_MARKERS` with null."""
    return when(~text.isin("", *NULL_MARKERS), text)


def to_integer(text: Column) -> Column:
    """Parse an optional sign followed by digits as a 64-bit integer."""
    return when(_matches_format(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    number = text.try_cast("double")
    return when(_matches_format(text, _DECIMAL_PATTERN) & is_finite(number), number)


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_matches_format(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def to_flag(text: Column) -> Column:
    """Return true for exactly 'True' and false for anything else, including null."""
    return text.eqNullSafe("True")


def infer_text_type(text: Column) -> Column:
    """Infer the narrowest type (boolean, integer, decimal, date or text); null if empty or null."""
    return (
        when(text.isin("True", "False"), "boolean")
        .when(to_integer(text).isNotNull(), "integer")
        .when(to_decimal(text).isNotNull(), "decimal")
        .when(to_iso_date(text).isNotNull(), "date")
        .when(text != "", "text")
    )
