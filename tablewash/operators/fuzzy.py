"""An exact similarity join on strings within edit distance two, without a cross join.

Each string is split into five segments. Two edits affect at most two of them, so the other three
also occur in the edited string: those before the edited segments as its prefix, those after them
as its suffix, and those between shifted by at most one character. Hashes of the unedited segments
(signatures) serve as equi-join keys, and only strings that share a signature are compared.

Many strings can share a signature, such as 'untitled project' followed by anything. Their edited
segments are again within edit distance two, so an oversized block is split recursively on just
those segments, until it is small enough or at most two characters remain.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from tablewash.concurrency import estimate_tasks_for_rows
from tablewash.operators.joins import join_balanced
from tablewash.storage import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 5
# Change in segment length caused by a deletion, substitution or insertion.
LENGTH_DELTAS = (-1, 0, 1)
# A block with more indexed strings than this is split further.
BLOCK_ROWS = 16


def _generate_signatures(df: DataFrame, length_deltas: Sequence[int]) -> DataFrame:
    """Explode each row into one row per pair of edited segments and their `length_deltas`.

    The unedited segments of `_rest` are hashed into `_signature`, and the edited ones become the
    new `_rest`.
    """
    choices = [
        f"named_struct('i', {i}, 'j', {j}, 'shift', {delta_i}, 'growth', {delta_i + delta_j})"
        for i, j in combinations(range(NUM_SEGMENTS), 2)
        for delta_i, delta_j in product(length_deltas, repeat=2)
    ]
    text, choice = col("_rest"), col("_choice")
    i, j, shift, total_delta = (choice[name] for name in ("i", "j", "shift", "growth"))
    original_length = col("_length") - total_delta
    boundary_offsets = (
        (i, 0),
        (i + 1, shift),
        (j, shift),
        (j + 1, total_delta),
        (NUM_SEGMENTS, total_delta),
    )
    ends = [
        (original_length * segment / NUM_SEGMENTS).cast("int") + offset
        for segment, offset in boundary_offsets
    ]
    prefix, segment_i, middle, segment_j, suffix = (
        substring(text, start + 1, end - start) for start, end in zip([0, *ends], ends)
    )
    return (
        df.withColumn("_length", length(text))
        .withColumn("_choice", explode(expr(f"array({', '.join(choices)})")))
        .withColumn(
            "_signature",
            xxhash64("_signature", original_length, i, j, prefix, middle, suffix),
        )
        .withColumn("_rest", concat(segment_i, segment_j))
        .drop("_length", "_choice")
    )


def candidate_pairs(
    probe_df: DataFrame,
    index_df: DataFrame,
    probe_col: str,
    index_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return a superset of the pairs with equal `keys` and similar strings; pairs may repeat."""
    signature = xxhash64(lit(0), *keys)
    blocking_keys = [*keys, "_signature"]
    probe_df, index_df = (
        materialize(side.withColumns({"_rest": col(text_col), "_signature": signature}))
        for side, text_col in ((probe_df, probe_col), (index_df, index_col))
    )
    candidate_dfs = []
    while True:
        # The exploded rows compress so well that Spark, sizing by bytes, would put millions in one
        # partition or broadcast them. Derive the partition count from the row count instead.
        exploded_row_count = comb(NUM_SEGMENTS, 2) * (
            len(LENGTH_DELTAS) ** 2 * probe_df.count() + index_df.count()
        )
        num_partitions = estimate_tasks_for_rows(
            index_df.sparkSession, exploded_row_count
        )
        probe_df = _generate_signatures(
            probe_df.repartition(num_partitions), LENGTH_DELTAS
        )
        index_df = materialize(
            _generate_signatures(index_df.repartition(num_partitions), (0,))
        )
        splittable_df = index_df.filter(length("_rest") > MAX_EDITS).repartition(
            num_partitions, "_signature"
        )
        block_sizes = splittable_df.groupBy("_signature").count()
        oversized_blocks = materialize(block_sizes.filter(col("count") > BLOCK_ROWS))
        small_block_df = join_balanced(
            index_df, oversized_blocks, ["_signature"], "left_anti"
        )
        left, right = (
            side.drop("_rest").repartition(num_partitions, *blocking_keys)
            for side in (probe_df, small_block_df)
        )
        # Build the hash table from the small blocks and stream the probe side, which may be skewed.
        candidate_dfs.append(
            left.join(right.hint("shuffle_hash"), blocking_keys).drop("_signature")
        )
        if oversized_blocks.isEmpty():
            return reduce(DataFrame.union, candidate_dfs)
        remaining_dfs = (
            join_balanced(side, oversized_blocks, ["_signature"], "left_semi")
            for side in (probe_df, index_df)
        )
        probe_df, index_df = (
            materialize(side.repartition(num_partitions, *side.columns).distinct())
            for side in remaining_dfs
        )


def join_within_two_edits(
    probe_df: DataFrame,
    index_df: DataFrame,
    probe_col: str,
    index_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct pairs with equal `keys` and a Levenshtein distance (`edits`) of up to 2.

    Pass the smaller table as `probe_df`, and deduplicate the strings on both sides first.
    """
    candidates = candidate_pairs(probe_df, index_df, probe_col, index_col, keys)
    edit_distance = levenshtein(probe_col, index_col, MAX_EDITS)
    return candidates.withColumn("edits", edit_distance).filter("edits >= 0").distinct()
