"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join partition only if both sides come directly from a
shuffle. A side that was just aggregated or deduplicated on the key normally reuses its
partitioning, which leaves a hot key in one task. Null-safe equality hashes the key differently, so
both sides are shuffled for the join and the hot key is split. A side is broadcast only if Spark
determines that it is small enough.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame

from tablewash.operators.columns import column, fill_nulls, rename_columns


def join_balanced(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `keys`, keeping the left side's key columns."""
    if not match_nulls:
        keys_not_null = reduce(and_, (column(key).isNotNull() for key in keys))
        right = right.filter(keys_not_null)
        left = left.filter(keys_not_null) if how in ("inner", "left_semi") else left
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (column(key).eqNullSafe(column(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str],
    match_nulls: bool = False,
) -> DataFrame:
    """Inner-join on `key`, adding each side's suffix to the non-key columns they have in common."""
    common_cols = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        rename_columns(df, {name: name + suffix for name in common_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return join_balanced(left, right, [key], match_nulls=match_nulls)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, missing: object = None
) -> DataFrame:
    """Left-join a lookup table with one row per key, filling unmatched rows with `missing`."""
    joined = join_balanced(df, rename_columns(lookup, {lookup_key: key}), [key], "left")
    if missing is None:
        return joined
    return fill_nulls(
        joined, [name for name in lookup.columns if name != lookup_key], missing
    )
