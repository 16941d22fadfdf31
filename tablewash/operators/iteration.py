"""Join a large table to new values on every iteration without reshuffling it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tablewash.operators.joins import join_balanced
from tablewash.storage import cached, materialize

# Use a broadcast join if all keys and their numeric values fit within this size.
MAX_BROADCAST_BYTES = 64 * 2**20
# Otherwise partition the rows by key, salting any key with more rows than this.
ROWS_PER_SALT = 1_000_000

Join = Callable[[DataFrame], DataFrame]


@contextmanager
def repeated_join(rows: DataFrame, key: str, numbers: int = 4) -> Iterator[Join]:
    """Yield a function that inner-joins `rows` to a DataFrame of per-key numeric values.

    `numbers` is the maximum number of values per key, used to estimate the broadcast size. `rows`
    must be distinct and should be materialized. It is shuffled at most once, however often the
    function is called.
    """
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    bytes_per_key = octet_length(col(key).cast("string")) + 8 * numbers
    if (salt_counts.agg(F.sum(bytes_per_key)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        yield lambda values: rows.join(broadcast(values), key)
        return

    hot_keys = materialize(salt_counts.filter("_salts > 1"))
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_balanced(df, hot_keys, [key], "left")
        return joined.withColumn("_salt", salt).drop("_salts")

    join_keys = [key, "_salt"]
    with cached(
        add_salt(rows, row_salt)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as partitioned:
        yield lambda values: partitioned.join(
            add_salt(values, all_salts), join_keys
        ).drop("_salt")
