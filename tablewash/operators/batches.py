"""Splitting a backlog into batches, so that a long backfill can commit incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx


def split_by_arrival(
    backlog: DataFrame, arrival_col: str, max_batches: int
) -> list[DataFrame]:
    """Split into at most `max_batches` similarly sized batches, ordered by non-null `arrival_col`.

    Rows with equal values stay in one batch. Each batch is a range filter pushed down to the scan.
    """
    arrival = col(arrival_col)
    quantiles = [(i + 1) / max_batches for i in range(max_batches)]
    # Collect the boundaries as strings to avoid time zone conversion in Python.
    boundaries_agg = array_distinct(percentile_approx(arrival, quantiles)).cast(
        "array<string>"
    )
    boundary_strings = backlog.agg(boundaries_agg).first()[0] or []
    boundaries = [
        lit(text).cast(backlog.schema[arrival_col].dataType)
        for text in boundary_strings[:-1]
    ]
    lower_filters = [lit(True), *(arrival > boundary for boundary in boundaries)]
    upper_filters = [*(arrival <= boundary for boundary in boundaries), lit(True)]
    return [
        backlog.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]
