"""Row-level diffs between two versions of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewash.operators.columns import column, compute_once, nested_columns, quoted
from tablewash.storage import checkpoint

# Tables are compared by one checksum per bucket, so this also caps the number of rows broadcast.
CHECKSUM_BUCKETS = 2**16
CHECKSUM_BUCKETS_PER_PERIOD = 32


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return one row per unique, non-null key that was 'added', 'removed' or 'changed'.

    For changed rows, `changed_columns` lists the columns of `before` that differ. Comparisons are
    null-safe.
    """
    value_cols = [name for name in before.columns if name != key]
    row = struct(*map(quoted, value_cols))
    old = col("old")
    new = col("new")
    before, after = before.select(key, row.alias("old")), after.select(
        key, row.alias("new")
    )
    joined_df = before.join(after, key, "full")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = array(
        *(when(~old[name].eqNullSafe(new[name]), name) for name in value_cols)
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        key,
        change_type.alias("change"),
        when(change_type == "changed", array_compact(changed_cols)).alias(
            "changed_columns"
        ),
    )


def row_differences(
    expected: DataFrame, actual: DataFrame, period: Column | None = None
) -> DataFrame:
    """Return the rows whose counts differ between two keyless tables.

    `surplus` is a row's count in `actual` minus its count in `expected`.

    Rows are hashed into buckets, and only the buckets whose checksums differ are compared row by
    row. Identical tables are therefore scanned, but their rows are never shuffled.

    An entire extra or missing batch would cause a mismatch in every bucket. Passing a `period`,
    such as the row's day, confines each period to a few buckets, so that most rows of the other
    periods still skip the row-level comparison.
    """
    col_names = expected.columns
    nested_cols = nested_columns(expected.schema)
    surplus = col("surplus")
    row_hash = col("row_hash")
    # xxhash64 skips nulls, including those in arrays, so null positions must be encoded explicitly.
    hash_inputs = [
        to_json(column(name)) if name in nested_cols else column(name)
        for name in col_names
    ]
    bucket_hash = row_hash
    if period is not None:
        bucket_hash = xxhash64(period, pmod(row_hash, CHECKSUM_BUCKETS_PER_PERIOD))
    bucketed_df = (
        expected.withColumn("surplus", lit(-1))
        .unionByName(actual.withColumn("surplus", lit(1)))
        # As a plain projection over many aliased columns, the hash takes exponential time to plan.
        .transform(
            compute_once, "row_hash", xxhash64(*hash_inputs, *map(isnull, hash_inputs))
        )
        .withColumn("bucket", pmod(bucket_hash, CHECKSUM_BUCKETS))
    )
    checksums = bucketed_df.groupBy("bucket").agg(
        F.sum(surplus).alias("count_gap"),
        F.sum(surplus * shiftright(row_hash, 32)).alias("gap"),
    )
    mismatched_buckets = checkpoint(checksums.filter("count_gap != 0 OR gap != 0"))
    return (
        bucketed_df.join(broadcast(mismatched_buckets), "bucket", "left_semi")
        .groupBy(*map(quoted, col_names))
        .agg(F.sum(surplus).alias("surplus"))
        .filter(surplus != 0)
    )
