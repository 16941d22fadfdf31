"""Exact quantiles and summary statistics for groups of any size.

Spark's `percentile` and `median` collect all distinct values of a group in one task. This module
counts the occurrences of each value first, then ranks the distinct values across the cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, floor, lit, sqrt, when

from tablewash.functions.conversions import is_finite
from tablewash.operators.columns import column, add_placeholder_rows
from tablewash.operators.joins import join_balanced
from tablewash.operators.ordering import with_position

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _ranked_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's distinct values with their frequency (`copies`) and `position`.

    Each row also has its group's value count `n` and `mean`.
    """
    counts = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*group_cols, column(value_col).cast("double").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_position(counts, [*group_cols, "value"], weight="copies")
    group_stats = ranked.groupBy(*group_cols).agg(
        F.min("position").alias("start"),
        F.sum("copies").alias("n"),
        expr("sum(value * copies) / sum(copies)").alias("mean"),
    )
    joined = join_balanced(ranked, group_stats, group_cols, match_nulls=True)
    return joined.withColumn("position", col("position") - col("start"))


def _quantile(probability: float) -> Column:
    value = col("value")
    position = col("position")
    target = (col("n") - 1) * probability
    lower = F.max(when(position <= floor(target), value))
    upper = F.max(when(position <= ceil(target), value))
    return lower + (upper - lower) * F.max(target - floor(target))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, and one column per entry of `quantiles`.

    Quantile p of n sorted values is at the zero-based position p(n - 1), with linear interpolation
    if that is not an integer.
    """
    aggs = (_quantile(p).alias(label) for label, p in quantiles.items())
    return _ranked_values(df, value_col, group_cols).groupBy(*group_cols).agg(*aggs)


def describe_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, quartiles and max of finite values.

    Returns one row per `column_name`, even for a column with no values. The table is scanned once.
    """
    value = col("value")
    count = coalesce(F.sum("copies"), lit(0))
    numeric_cols = [column(name).cast("double").alias(name) for name in names]
    values = df.unpivot([], numeric_cols, "column_name", "value").filter(
        is_finite(value)
    )
    ranked = _ranked_values(values, "value", ["column_name"])
    sum_of_squares = F.sum(col("copies") * (value - col("mean")) ** 2)
    return (
        add_placeholder_rows(ranked, "column_name", names)
        .groupBy("column_name")
        .agg(
            count.alias("count"),
            F.max("mean").alias("mean"),
            when(count > 1, sqrt(sum_of_squares / (count - 1))).alias("stddev"),
            F.min(value).alias("min"),
            *(_quantile(p).alias(label) for label, p in QUARTILES.items()),
            F.max(value).alias("max"),
        )
    )


def far_outliers(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows more than 3 * IQR outside their group's quartiles, with the quartiles added.

    These bounds are Tukey's outer fences, which are robust to outliers. `df` is read twice.
    """
    joined = join_balanced(
        df,
        exact_quantiles(df, value_col, group_cols, QUARTILES),
        group_cols,
        match_nulls=True,
    )
    margin = 3 * (col("q75") - col("q25"))
    return joined.filter(
        ~column(value_col).between(col("q25") - margin, col("q75") + margin)
    )
