"""Selecting, renaming, deriving and filling columns.

Column names are treated literally, including dots, and a missing column is an error. Spark's own
`drop` and `withColumnsRenamed` silently ignore missing columns, which hides upstream renames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablewash.errors import SchemaMismatchError, TooManyColumnsError

MAX_COLUMNS = 10_000


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not split it at dots.

    Pass the result as a column name, not in SQL text, where Spark would expand any `${variable}`.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def nested_columns(schema: StructType) -> dict[str, DataType]:
    """Return the names and types of a schema's array, map and struct columns."""
    nested_types = (ArrayType, MapType, StructType)
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, nested_types)
    }


def require_columns(frame: DataFrame, names: Iterable[str]) -> None:
    """Raise `SchemaMismatchError` if any of the named columns is missing."""
    missing = sorted(set(names) - set(frame.columns))
    if missing:
        raise SchemaMismatchError(f"No columns {missing} among {frame.columns}")


def collect_pivot_values(values: DataFrame) -> list:
    """Collect the sorted, distinct non-null values of a single-column DataFrame to pivot on."""
    distinct_rows = values.dropna().distinct().limit(MAX_COLUMNS + 1).collect()
    if len(distinct_rows) > MAX_COLUMNS:
        raise TooManyColumnsError(
            f"{values.columns[0]} has over {MAX_COLUMNS} distinct values"
        )
    return sorted(row[0] for row in distinct_rows)


def select_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(frame, names)
    return frame.select(*map(column, names))


def drop_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    require_columns(frame, names)
    return frame.drop(*names)


def rename_columns(frame: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    require_columns(frame, new_names)
    return frame.toDF(*(new_names.get(name, name) for name in frame.columns))


def derive_column(
    frame: DataFrame, name: str, source: str, derive: Callable[[Column], Column]
) -> DataFrame:
    """Add a column computed from the non-null values of `source`; the other rows get null."""
    value = column(source)
    return frame.withColumn(name, when(value.isNotNull(), derive(value)))


def compute_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a plain column's expression into every filter that references it. A generator,
    which here yields exactly one row, acts as an optimisation barrier.
    """
    return frame.withColumn(name, explode_outer(array(value)))


def fill_nulls(frame: DataFrame, names: Sequence[str], value: object = 0) -> DataFrame:
    """Replace nulls in the named columns with `value`."""
    fill_value = lit(value)
    return frame.withColumns(
        {name: coalesce(quoted(name), fill_value) for name in names}
    )


def fill_zero_from(frame: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace zeros in each column with its fallback column's value, then drop the fallbacks.

    Only zero is treated as a missing-value sentinel; nulls are preserved.
    """
    filled_cols = {
        name: when(column(name) == 0, column(fallback)).otherwise(column(name))
        for name, fallback in fallbacks.items()
    }
    return drop_columns(frame.withColumns(filled_cols), list(fallbacks.values()))


def stack(label_col: str, variants: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator that unpivots a row into one row per variant, named in `label_col`."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(key) for key, value in values.items()),
        )
        for name, values in variants.items()
    ]
    return inline_outer(array(*structs))


def union_labelled(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each row's source name."""
    labelled_frames = (
        frame.select(lit(name).alias(label_col), "*") for name, frame in frames.items()
    )
    return reduce(DataFrame.unionByName, labelled_frames)


def add_placeholder_rows(
    frame: DataFrame, label_col: str, names: Iterable[str]
) -> DataFrame:
    """Add a row per name, null except for `label_col`, so that reports include empty groups."""
    single_row_df = frame.sparkSession.range(1, numPartitions=1)
    placeholder_df = single_row_df.select(explode(lit(list(names))).alias(label_col))
    return frame.unionByName(placeholder_df, allowMissingColumns=True)
