"""Deduplication by key, top-N per group, and detection of conflicts between duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, min_by, struct, when

from tablewash.operators.columns import column, quoted
from tablewash.operators.joins import join_balanced
from tablewash.operators.screening import split_by_batch_keys
from tablewash.storage import materialize


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark trims every input partition to `limit` rows per group before the shuffle (a partial
    WindowGroupLimit), so even a heavily skewed group shuffles little data.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row by `order`; null keys form one group.

    `dropDuplicates` is non-deterministic: it keeps an arbitrary row, which can change on a retry.
    """
    return top_per_group(frame, keys, order, 1, "_place").drop("_place")


def split_duplicate_candidates(
    materialized_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split into possible duplicates and rows with a unique key. Key comparison is null-safe.

    Only keys are shuffled. `materialized_df` must return the same rows every time it is read.
    """
    key_counts = materialized_df.groupBy(column(key)).agg(count("*").alias("_copies"))
    return split_by_batch_keys(
        materialized_df, materialize(key_counts.filter(col("_copies") > 1)), [key]
    )


def keep_first_with_count(frame: DataFrame, key: str, order: str) -> DataFrame:
    """Keep each key's first row by the unique column `order`, with its row count as `copies`."""
    row = struct(*(quoted(name) for name in frame.columns if name != key))
    return (
        frame.groupBy(key)
        .agg(min_by(row, order).alias("first"), count("*").alias("copies"))
        .select(key, "first.*", "copies")
    )


def first_non_null_values(frame: DataFrame, key: str, order: str) -> DataFrame:
    """Return one row per key with each column's first non-null value by the unique column `order`.

    `filled_columns` lists the columns that were null in the first row and filled from a later one.
    """
    value_cols = [name for name in frame.columns if name not in (key, order)]
    sort_keys = {
        name: when(column(name).isNotNull(), col(order)) for name in value_cols
    }
    filled_cols = (
        when(F.min(sort_key) > F.min(order), name)
        for name, sort_key in sort_keys.items()
    )
    return frame.groupBy(key).agg(
        F.min(order).alias(order),
        *(
            min_by(column(name), sort_key).alias(name)
            for name, sort_key in sort_keys.items()
        ),
        array_compact(array(*filled_cols)).alias("filled_columns"),
    )


def find_conflicts(frame: DataFrame, key: str, order: str) -> DataFrame:
    """Return one row per non-null key and column with conflicting values; null counts as a value.

    All columns other than `key` and `order` must have the same type. `first_value` is the value
    that `keep_first` would keep.
    """
    value_cols = [quoted(name) for name in frame.columns if name not in (key, order)]
    duplicate_keys = frame.groupBy(key).count().filter(col("count") > 1)
    return (
        join_balanced(frame, duplicate_keys, [key], "left_semi")
        .unpivot([key, order], value_cols, "column_name", "value")
        .groupBy(key, "column_name", "value")
        .agg(count("*").alias("rows"), F.min(order).alias(order))
        .groupBy(key, "column_name")
        .agg(
            count("*").alias("value_count"),
            min_by("value", order).alias("first_value"),
            (F.sum("rows") - min_by("rows", order)).alias("dissenting_rows"),
        )
        .filter(col("value_count") > 1)
    )
