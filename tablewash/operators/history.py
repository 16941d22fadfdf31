"""Build versions (SCD Type 2) and sessions from logs of states or events.

A window partitioned by key alone would put all of a hot key's rows in one task. Rows are first
aggregated within short time buckets, so the per-key window sees only one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    lag,
    lead,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tablewash.operators.joins import join_balanced
from tablewash.operators.ordering import with_position
from tablewash.storage import checkpoint


def build_versions(
    states: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `tracked_cols` into one version.

    Each version has `version_no`, `valid_from` and `valid_to`. `time_col` must be a timestamp that
    is unique per key; a null timestamp sorts first. Comparisons are null-safe.
    """
    hour_keys = [key, "day", "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy(time_col)
    key_window = Window.partitionBy(key)
    asc_window = key_window.orderBy("day", "hour")
    desc_window = key_window.orderBy(desc("day"), desc("hour"))
    state, change_no = col("state"), col("step")

    changes = checkpoint(
        states.select(
            key,
            time_col,
            col(time_col).cast("date").alias("day"),
            hour(time_col).alias("hour"),
            struct(*tracked_cols).alias("state"),
        )
        .withColumn("is_change", ~state.eqNullSafe(lag(state).over(hour_window)))
        .filter("is_change")
        .withColumns(
            {
                "step": row_number().over(hour_window),
                "next": lead(time_col).over(hour_window),
            }
        )
    )
    # The first row of an hour does not start a new version if it matches the key's previous state.
    is_continuation = (
        col("first_state").eqNullSafe(lag("last_state").over(asc_window)).cast("int")
    )
    version_count = col("steps") - col("skipped")
    first_valid_from = when(col("skipped") == 0, col("first_time")).otherwise(
        col("second_time")
    )
    hourly_stats = (
        changes.groupBy(*hour_keys)
        .agg(
            count("*").alias("steps"),
            min_by(state, change_no).alias("first_state"),
            max_by(state, change_no).alias("last_state"),
            F.min(time_col).alias("first_time"),
            F.min("next").alias("second_time"),
        )
        .withColumn("skipped", is_continuation)
        .select(
            *hour_keys,
            "skipped",
            (F.sum(version_count).over(asc_window) - col("steps")).alias("offset"),
            F.min(first_valid_from)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("later"),
        )
    )
    return (
        join_balanced(changes, hourly_stats, hour_keys, match_nulls=True)
        .filter(change_no > col("skipped"))
        .select(
            key,
            (col("offset") + change_no).cast("int").alias("version_no"),
            "state.*",
            col(time_col).alias("valid_from"),
            coalesce("next", "later").alias("valid_to"),
        )
    )


def join_as_of(
    events: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left-join each event to its key's latest state with `valid_from` at or before the event time.

    A plain join on the key would pair each event of a hot key with all of its states. Instead, both
    inputs are unioned and sorted, and each event is matched to the closest preceding state.
    """
    state = struct(*(name for name in states.columns if name != key)).alias("state")
    state_starts = states.select(key, col("valid_from").alias(time_col), state)
    timeline = events.unionByName(state_starts, allowMissingColumns=True).withColumn(
        "is_start", col("state").isNotNull().cast("int")
    )
    # The hash spreads events with the same key and timestamp across tasks.
    order = [key, time_col, desc("is_start"), xxhash64(*events.columns)]
    ranked = with_position(timeline, order, weight="is_start")
    ranked_states = ranked.filter("is_start = 1").selectExpr(
        key, "position + 1 AS position", "state.*"
    )
    ranked_events = ranked.filter("is_start = 0").select(*events.columns, "position")
    return join_balanced(ranked_events, ranked_states, [key, "position"], "left").drop(
        "position"
    )


def sessionize(
    intervals: DataFrame, key: str, start: str, end: str, gap: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals at most `gap` apart into sessions, summing the `sums` columns.

    An event is a zero-length interval and a session is also an interval, so existing sessions can
    be passed in together with new events.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(c).alias(c) for c in sums),
    ]
    # Intervals that start in the same bucket of width `gap` always belong to the same session.
    buckets = intervals.groupBy(key, (col(start) - pmod(start, gap)).alias("slot")).agg(
        *aggs
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", col(start) - prev_max_end > gap)
        .withColumn("session_no", count_if("opens").over(key_window))
        .groupBy(key, "session_no")
        .agg(*aggs)
        .drop("session_no")
    )
