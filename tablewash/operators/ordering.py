"""Global row numbering and slicing without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewash.storage import checkpoint, materialize

# The lower bits of `monotonically_increasing_id` hold the row index within a partition.
_IDS_PER_PARTITION = 2**33
# A slice that ends within this many rows uses a top-k query instead of a full sort.
TOP_K_ROWS = 10_000


def _partition_offset(df: DataFrame, weight: Column) -> Column:
    """Return the total `weight` of all rows with a lower `_part`. Collects one sum per partition."""
    totals = dict(df.groupBy("_part").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")


def with_row_index(df: DataFrame, name: str = "serial") -> DataFrame:
    """Add a consecutive zero-based row index in the existing row order, without shuffling rows."""
    local_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    indexed = materialize(
        df.withColumns({"_part": spark_partition_id(), name: local_index})
    )
    global_index = _partition_offset(indexed, lit(1)) + col(name)
    return indexed.withColumn(name, global_index).drop("_part")


def with_position(
    df: DataFrame, order: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add `position`: the number of preceding rows in `order`, or their total `weight`.

    Only rows of weight 0 may tie in `order`. Rows are range-partitioned, numbered in parallel and
    offset by the size of the preceding partitions. Range boundaries are sampled, so the partitions
    are persisted to keep them stable across retries.
    """
    partitioned = df.repartitionByRange(*order)
    if weight is None:
        return with_row_index(partitioned.sortWithinPartitions(*order), "position")
    partitioned = checkpoint(partitioned.withColumn("_part", spark_partition_id()))
    row_weight = col(weight)
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        _partition_offset(partitioned, row_weight)
        + F.sum(row_weight).over(window)
        - row_weight
    )
    return partitioned.withColumn("position", position).drop("_part")


def head_rows(df: DataFrame, order: str, count: int = 5) -> DataFrame:
    """Return the first `count` rows sorted by the `order` column."""
    return df.orderBy(order).limit(count)


def tail_rows(df: DataFrame, order: str, count: int = 5) -> DataFrame:
    """Return the last `count` rows sorted by the `order` column, in ascending order."""
    return df.orderBy(desc(order)).limit(count).orderBy(order)


def slice_rows(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Return the rows whose zero-based `position` by the unique `order` column is in [start, stop).

    Only that column is ranked, and the other columns are read only for the slice's key range, so a
    slice at a large offset stays cheap on a wide table.
    """
    keys = df.select(order)
    positions = with_position(
        head_rows(keys, order, stop) if stop <= TOP_K_ROWS else keys, [order]
    )
    slice_keys = materialize(positions.filter(col("position").between(start, stop - 1)))
    min_key, max_key = (
        slice_keys.agg(agg_fn(order)).scalar() for agg_fn in (F.min, F.max)
    )
    return df.filter(col(order).between(min_key, max_key)).join(slice_keys, order)
