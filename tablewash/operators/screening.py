"""Prefilter a large table to the rows that may match a batch, without shuffling the table.

The batch's keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is
broadcast. A row whose bit is unset has no matching key in the batch. A row whose bit is set may
match, and goes on to the exact comparison. A fuller bitmap gives more false positives, but never
changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tablewash.operators.columns import column

# Number of 64-bit words in the bitmap, and therefore the maximum number of rows broadcast.
BITMAP_WORDS = 2**20


def split_by_batch_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `batch` on `keys` and those that cannot.

    Matching is null-safe. `batch` must be deterministic, returning the same keys on every read.
    """
    key_hash = xxhash64(*(column(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = batch.groupBy(word_index.alias("_word_no")).agg(
        bit_or(bit_mask).alias("_word")
    )

    joined = rows.withColumn("_word_no", word_index).join(
        broadcast(bitmap), "_word_no", "left"
    )
    may_match = coalesce(col("_word").bitwiseAND(bit_mask), lit(0)) != 0
    temp_cols = ("_word_no", "_word")
    return joined.filter(may_match).drop(*temp_cols), joined.filter(~may_match).drop(
        *temp_cols
    )
