"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tablewash.concurrency import estimate_tasks_for_bytes

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG_REGISTERS = 14
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000
# Top-k sketches are pre-aggregated in this many tasks before the final single-task merge.
MERGE_TASKS = 64


def build_distinct_sketches(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the exact `row_count` and a storable HLL `sketch` of non-null values per key."""
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    return (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(value_col), LOG_REGISTERS).alias("sketch"),
        )
    )


def merge_distinct_sketches(sketches_df: DataFrame, key_col: str) -> DataFrame:
    """Merge `build_distinct_sketches` outputs into `row_count` and `distinct_estimate` per key."""
    return sketches_df.groupBy(key_col).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approximate_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    input_bytes: int,
) -> DataFrame:
    """Return one (pct, value_count, estimate) row per percentile and group with non-null values."""
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    estimates_by_pct = map_from_arrays(lit(list(percentiles)), estimates)
    # A single task merges each group's sketches, so coalesce to avoid one sketch per small file.
    summary_df = (
        df.dropna(subset=[value_col])
        .coalesce(estimate_tasks_for_bytes(df.sparkSession, input_bytes))
        .groupBy(group_col)
        .agg(count("*").alias("value_count"), estimates_by_pct.alias("estimates"))
    )
    return summary_df.select("*", explode("estimates").alias("pct", "estimate")).select(
        group_col, "pct", "value_count", "estimate"
    )


def frequent_values(
    df: DataFrame, names: Sequence[str], min_support: float
) -> DataFrame:
    """Find the frequent values in each named column. The columns must have the same data type.

    Returns (column_name, value, value_count, count_estimate). Every value with a relative frequency
    of at least `min_support` is included, and none below half that. `value_count` is the column's
    exact non-null count, and the estimation error is less than `0.1 * min_support * value_count`.
    """
    max_items_tracked = math.ceil(40 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches_df = (
        df.unpivot([], list(names), "column_name", "value")
        .dropna()
        .withColumn("task", spark_partition_id() % MERGE_TASKS)
        .groupBy("column_name", "task")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS part"),
        )
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("n").alias("value_count"),
        expr(f"approx_top_k_combine(part, {max_items_tracked}) AS whole"),
    )
    return (
        merged_df.selectExpr("*", f"inline(approx_top_k_estimate(whole, {top_k}))")
        .filter(col("count") >= 0.75 * min_support * col("value_count"))
        .selectExpr(
            "column_name", "item AS value", "value_count", "count AS count_estimate"
        )
    )
