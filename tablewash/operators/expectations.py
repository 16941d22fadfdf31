"""Data quality checks that validate a job's assumptions about a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct


@dataclass(frozen=True)
class Expectation:
    """A row-level predicate (`test`) and its maximum failure rate. Null results are ignored."""

    name: str
    test: Column
    tolerance: float


def check(df: DataFrame, *expectations: Expectation) -> DataFrame:
    """Evaluate expectations in a single pass; return a row each with its counts and `holds`."""
    results = [
        struct(
            lit(expectation.name).alias("expectation"),
            count(expectation.test).alias("checked_rows"),
            count_if(~expectation.test).alias("failing_rows"),
            lit(expectation.tolerance).alias("tolerance"),
        )
        for expectation in expectations
    ]
    counts = df.agg(array(*results).alias("outcomes")).select(inline("outcomes"))
    return counts.withColumn("holds", expr("failing_rows <= tolerance * checked_rows"))
