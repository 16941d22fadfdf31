"""Lenient and strict type casting of string columns."""

from collections.abc import Callable, Mapping
from functools import cache, reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, inline_outer, lit, struct, when

from tablewash.errors import ConversionError
from tablewash.functions.conversions import is_non_blank
from tablewash.operators.columns import column
from tablewash.operators.filters import is_true

Conversions = Mapping[str, Callable[[Column], Column]]

_MAX_ERROR_EXAMPLES = 5


@cache
def _convert_column(name: str, convert: Callable[[Column], Column]) -> Column:
    return convert(column(name))


@cache
def _is_unparseable(name: str, convert: Callable[[Column], Column]) -> Column:
    return _convert_column(name, convert).isNull() & is_true(is_non_blank(column(name)))


@cache
def _cell_if_unparseable(name: str, convert: Callable[[Column], Column]) -> Column:
    cell = struct(lit(name).alias("column_name"), column(name).alias("raw_text"))
    return when(_is_unparseable(name, convert), cell)


def has_unparseable(conversions: Conversions) -> Column:
    """Return whether any of the columns has non-blank text that converts to null. Never null."""
    return reduce(or_, starmap(_is_unparseable, conversions.items()))


def unparseable_cells(conversions: Conversions) -> Column:
    """Return the cells flagged by `has_unparseable` as (column_name, raw_text) structs."""
    return array_compact(array(*starmap(_cell_if_unparseable, conversions.items())))


def cast_lenient(frame: DataFrame, conversions: Conversions) -> DataFrame:
    """Convert the given columns; unparseable values become null."""
    return frame.withColumns(
        {name: _convert_column(name, conversions[name]) for name in conversions}
    )


def cast_strict(frame: DataFrame, conversions: Conversions) -> DataFrame:
    """Convert the given columns; raise `ConversionError` if any value is unparseable.

    Validation runs eagerly, on these columns only. A lazily failing cast would be skipped for
    the rows and columns that a later step drops, or would fail halfway through a write.
    """
    invalid_df = frame.filter(has_unparseable(conversions))
    invalid_cells = invalid_df.select(inline_outer(unparseable_cells(conversions)))
    # Without orderBy, take() would scan a fully valid table a few partitions at a time.
    examples = invalid_cells.orderBy("column_name", "raw_text").take(
        _MAX_ERROR_EXAMPLES
    )
    if examples:
        examples_text = ", ".join(
            f"{cell.column_name}={cell.raw_text!r}" for cell in examples
        )
        raise ConversionError(f"Unreadable values, such as {examples_text}")
    return cast_lenient(frame, conversions)
