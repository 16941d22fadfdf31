"""Row filters with explicit null handling.

In SQL a comparison with null is neither true nor false, so both `x != y` and its negation drop
the row. Data quality checks must not silently lose rows that way.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tablewash.functions.cells import cell_kind
from tablewash.functions.text import combine_patterns, matches
from tablewash.operators.columns import column


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def is_untrue(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~is_true(condition)


def drop_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where the condition is true; rows where it is null are kept."""
    return frame.filter(is_untrue(condition))


def filter_nulls(frame: DataFrame, name: str, nulls: bool = True) -> DataFrame:
    """Return the rows where a column is null, or where it is non-null if `nulls=False`."""
    return frame.filter(column(name).isNull() if nulls else column(name).isNotNull())


def filter_blank(frame: DataFrame, name: str) -> DataFrame:
    """Return the rows where a string column is null or empty."""
    return drop_where(frame, column(name) != "")


def filter_flag(frame: DataFrame, name: str, value: str) -> DataFrame:
    """Return the rows whose flag equals `value`, dropping the now constant flag column."""
    return frame.filter(column(name) == value).drop(name)


def filter_out_of_domain(
    frame: DataFrame, name: str, allowed_values: Sequence[object]
) -> DataFrame:
    """Return the rows whose value is null or not in `allowed_values`."""
    return drop_where(frame, column(name).isin(*allowed_values))


def filter_mismatch(frame: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the rows where two columns differ or either is null."""
    return drop_where(frame, column(left_col) == column(right_col))


def filter_non_string(frame: DataFrame, name: str) -> DataFrame:
    """Return the rows whose cell contains a list, number, boolean or object."""
    return frame.filter(~cell_kind(column(name)).isin("string", "null"))


def is_unmatched(text: Column, patterns: Iterable[str]) -> Column:
    """Return true for non-null text that contains no match for any of the patterns."""
    return ~matches(text, combine_patterns(patterns))
