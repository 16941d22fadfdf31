"""Point-in-time matching of web captures against a URL blocklist, as of each fetch time.

The blocklist is a change log. An entry (pattern, action, effective_at, expires_at) is active until
it expires or is superseded by the pattern's next entry. A pattern is either a domain, which also
matches its subdomains, or a host with a path, which also matches its subpaths. The actions are
`block` and `allow`; any other action only ends the previous entry.

Joining on the pattern alone would pair every capture of a popular host with that host's full
history. Instead, each interval is binned into a time grid whose cell width is close to the
interval's length. A pattern's intervals do not overlap, so each cell holds only a few, and a
capture probes one cell in each grid its pattern uses. All joins are equi-joins, so adaptive query
execution can split skewed keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    timestamp_diff,
    transform,
)

from tablewash.operators.columns import column
from tablewash.operators.joins import join_balanced
from tablewash.storage import materialize

ACTIONS = ("allow", "block")
# Cell width grows by a factor of 2**GRID_BITS from one grid to the next.
GRID_BITS = 3

_SECONDS_PER_DAY = 86_400
# Sentinel that is later than any valid timestamp.
_MAX_EPOCH_SECONDS = 2**44
_SCHEME_PATTERN = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
_URL_PATTERN = (
    rf"^\s*(?:{_SCHEME_PATTERN})?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def _extract_host(url: Column) -> Column:
    return regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), r"^(?:www|\*)\.|\.$", ""
    )


def _extract_path_segments(url: Column) -> Column:
    return regexp_extract_all(regexp_extract(url, _URL_PATTERN, 2), lit("/[^/]+"), 0)


def _to_epoch_seconds(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp, date or epoch column to epoch seconds, treating naive times as UTC."""
    if dict(df.dtypes)[col_name] in ("date", "timestamp_ntz"):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_diff("second", epoch, col(col_name).cast("timestamp_ntz"))
    return col(col_name).cast("bigint")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return (pattern, action, valid_from, valid_to) in epoch seconds, with an exclusive end.

    For entries with the same pattern and second, precedence is `block`, then `allow`, then any
    other action, with ties broken by the latest expiry. A null `effective_at` means an unbounded
    start. Entries without a host are ignored.
    """
    pattern = col("pattern")
    start = col("valid_from")
    priority = coalesce(array_position(lit(list(ACTIONS)), col("action")), lit(0))
    expiry = coalesce(
        _to_epoch_seconds(entries, "expires_at"), lit(_MAX_EPOCH_SECONDS)
    ).alias("expiry")
    changes = (
        entries.filter(_extract_host(pattern) != "")
        .groupBy(
            concat(
                _extract_host(pattern), array_join(_extract_path_segments(pattern), "")
            ).alias("pattern"),
            coalesce(
                _to_epoch_seconds(entries, "effective_at"), lit(-_MAX_EPOCH_SECONDS)
            ).alias("valid_from"),
        )
        .agg(F.max(struct(priority, expiry, "action")).alias("entry"))
    )
    changes = materialize(changes.withColumn("day", floor(start / _SECONDS_PER_DAY)))

    # To limit skew, each window partition holds one day of a pattern or one row per day,
    # never the pattern's full history.
    next_day_first_change = (
        lead("first").over(Window.partitionBy("pattern").orderBy("day")).alias("later")
    )
    days = changes.groupBy("pattern", "day").agg(F.min(start).alias("first"))
    next_change_in_day = lead(start).over(
        Window.partitionBy("pattern", "day").orderBy(start)
    )
    changes = changes.withColumn("sooner", next_change_in_day)
    return (
        join_balanced(
            changes,
            days.select("pattern", "day", next_day_first_change),
            ["pattern", "day"],
        )
        .withColumn("valid_to", least("sooner", "later", "entry.expiry"))
        .select("pattern", "entry.action", "valid_from", "valid_to")
        .filter(col("action").isin(*ACTIONS) & (start < col("valid_to")))
    )


def _candidate_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return (visit, pattern) for each pattern matching a URL, up to the blocklist's max depth."""
    depth_aggs = (
        F.max(regexp_count("pattern", lit(separator))) for separator in (r"\.", "/")
    )
    max_dots, max_slashes = (depth or 0 for depth in intervals.agg(*depth_aggs).first())
    url = col("visit.url")
    url_parts = visits.select(
        "visit",
        _extract_host(url).alias("host"),
        _extract_path_segments(url).alias("segments"),
    )
    domain_suffixes = transform(
        F.slice(split("host", r"\."), 1, max_dots + 1),
        lambda _, i: call_function("substring_index", "host", lit("."), -i - 1),
    )
    path_prefixes = transform(
        F.slice("segments", 1, max_slashes),
        lambda _, i: concat("host", array_join(F.slice("segments", 1, i + 1), "")),
    )
    return url_parts.select(
        "visit", explode(concat(domain_suffixes, path_prefixes)).alias("pattern")
    )


def _join_active_entries(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each (visit, pattern) to the interval that contains the visit's time."""
    start = col("valid_from")
    end_inclusive = col("valid_to") - 1
    fetch_time = col("visit.time")

    def to_cell(epoch_seconds: Column) -> Column:
        return call_function("shiftright", epoch_seconds, "grid")

    grid = ceil(length(F.bin(end_inclusive - start)) / GRID_BITS) * GRID_BITS
    intervals = intervals.withColumn("grid", grid.cast("int"))
    binned_intervals = intervals.withColumn(
        "cell", explode(sequence(to_cell(start), to_cell(end_inclusive)))
    )
    grids = intervals.select("pattern", "grid").distinct()
    probes = join_balanced(probes, grids, ["pattern"]).withColumn(
        "cell", to_cell(fetch_time)
    )
    candidates = join_balanced(probes, binned_intervals, ["pattern", "grid", "cell"])
    return candidates.filter(fetch_time.between(start, end_inclusive))


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the matching entry's `pattern` and `listed_since` to each capture.

    `captures` must have `url` and `fetched_at` columns. Among the active entries, the longest
    matching pattern takes precedence. Times are compared in whole seconds. Matching ignores the
    scheme, user info, port, query and fragment, as well as the host's case and a leading `www.`.

    All rows are preserved, including duplicates. Existing columns with the output names are
    overwritten. Null or hostless URLs are never blocked, and an empty blocklist blocks nothing.
    A capture with a null `fetched_at` is matched only against open-ended entries.
    """
    intervals = materialize(validity_intervals(entries))
    fetch_time = coalesce(
        _to_epoch_seconds(captures, "fetched_at"), lit(_MAX_EPOCH_SECONDS - 1)
    ).alias("time")
    visit = struct("url", fetch_time).alias("visit")
    longest_match = max_by(struct("pattern", "action", "valid_from"), length("pattern"))
    matches = (
        _join_active_entries(
            _candidate_patterns(captures.select(visit), intervals), intervals
        )
        .groupBy("visit")
        .agg(longest_match.alias("entry"))
    )
    row = struct(
        *map(column, captures.drop("blocked", "pattern", "listed_since").columns)
    )
    keyed_captures = captures.select(visit, row.alias("row"))
    return join_balanced(
        keyed_captures, matches, ["visit"], "left", match_nulls=True
    ).select(
        "row.*",
        col("entry.action").eqNullSafe("block").alias("blocked"),
        "entry.pattern",
        nullif("entry.valid_from", lit(-_MAX_EPOCH_SECONDS)).alias("listed_since"),
    )
