"""Grouped counts in long and wide format. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tablewash.operators.columns import column, collect_pivot_values
from tablewash.operators.ordering import with_position


def group_count(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-null `value_col` values per group. Rows with a null key are skipped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(value_col).alias("row_count"))
    )


def pivot_counts(
    df: DataFrame,
    key: str,
    pivot_col: str,
    value_col: str,
    output_names: Mapping[object, str],
) -> DataFrame:
    """Count non-null `value_col` values, with a row per key and a column per `pivot_col` value.

    `output_names` maps each pivot value to its column name. Conditional counts need one shuffle,
    whereas `groupBy().pivot()` needs two, and they return 0 rather than null.
    """
    pivot_value = column(pivot_col)
    has_value = column(value_col).isNotNull()
    counts = [
        count_if(has_value & (pivot_value == v)).alias(name)
        for v, name in output_names.items()
    ]
    filtered_df = df.filter(column(key).isNotNull() & pivot_value.isin(*output_names))
    return filtered_df.groupBy(key).agg(*counts) if counts else filtered_df.select(key)


def infer_pivot_columns(df: DataFrame, pivot_col: str) -> dict[object, str]:
    """Map each distinct value to a column name for `pivot_counts`, e.g. 0.5 to 'rating_0.5'."""

    def format_value(value: object) -> object:
        return (
            np.format_float_positional(value, trim="0")
            if isinstance(value, float)
            else value
        )

    return {
        value: f"{pivot_col}_{format_value(value)}"
        for value in collect_pivot_values(df.select(pivot_col))
    }


def value_counts(df: DataFrame, col_name: str, count_nulls: bool = False) -> DataFrame:
    """Return a frequency table of a column.

    `place` is the 1-based rank by descending `row_count`, then by value with nulls last.
    """
    value = column(col_name)
    filtered_df = df if count_nulls else df.filter(value.isNotNull())
    counts = filtered_df.groupBy(value).agg(F.count("*").alias("row_count"))
    ranked_df = with_position(counts, [desc("row_count"), value.asc_nulls_last()])
    return ranked_df.select((col("position") + 1).alias("place"), value, "row_count")


def count_stages(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return one (stage, row_count) row per named count aggregate, computed in a single pass."""
    totals = df.agg(*(count.alias(stage) for stage, count in stages.items()))
    return totals.unpivot([], list(stages), "stage", "row_count")
