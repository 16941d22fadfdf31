"""Lenient money, date and duration parsers for finding values that the load misses or misparses.

The load does not use these parsers, so the film table stays comparable with earlier loads.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, find_in_set, lit, lower, when

from tablewash.functions.dates import MONTHS
from tablewash.functions.money import strip_citations
from tablewash.functions.text import (
    combine_patterns,
    capture_groups,
    matches,
    strip_pattern,
)

_NUMBER_PATTERN = r"\d++(?:[,.]\d++)*+"
_STANDARD_NUMBER_PATTERN = r"\A(?:\d+|\d{1,3}(?:,\d{3})++)(?:\.\d+)?\z"
_DOT_GROUPED_NUMBER_PATTERN = r"\A\d{1,3}(?:\.\d{3}){2,}+\z"
_SCALE_PATTERN = r"(?:thousand|k|[mb](?:illi?ons?|il|n)?)(?![a-z])"
_LOWER_BOUND_PATTERN = (
    rf"{_NUMBER_PATTERN}\s*(?:{_SCALE_PATTERN})?\s*(?:[-–—]|to)\s*(?:US)?\$?\s*(?=\d)"
)
# Capture groups: range lower bound, number, scale, and the first letter of any other trailing word.
_AMOUNT_PATTERN = rf"(?i)\$\s*({_LOWER_BOUND_PATTERN})?({_NUMBER_PATTERN})\s*(?:({_SCALE_PATTERN})|([a-z]))?"
# Minimum values for amounts without a scale. The higher one applies if an unknown word follows.
_LEAST_AMOUNT, _LEAST_BEFORE_WORD = 3000, 100_000
_SCALE_MULTIPLIERS = {"t": 1e3, "k": 1e3, "m": 1e6, "b": 1e9}

_MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS.split()]
_MONTH_PATTERN = rf"({'|'.join(_MONTH_ABBREVIATIONS)})[a-z]*\.?"
_FULL_DATE_PATTERNS = (
    r"\b(\d{4})[-/.](\d\d?)[-/.](\d\d?)\b",
    rf"\b{_MONTH_PATTERN}\s(\d\d?),?\s(\d{{4}})\b",
    rf"\b(\d\d?)\s{_MONTH_PATTERN},?\s(\d{{4}})\b",
)

_DURATION_PATTERNS = (
    r"\b(?:(\d+):)?(\d+):(\d\d)\b",
    r"\b(\d+(?:\.\d+)?)\s*h(?:ours?|rs?)?(?:[\s,.]|and)*+(\d*)",
    r"\b(\d+(?:\.\d+)?)\s*m",
)


def read_dollars(text: Column) -> Column:
    """Parse the first dollar amount, including formats like '$35M', '$10000000' or '$12.073.771'.

    Returns the upper bound of a range, and null for irregular digit grouping or an unknown scale.
    """
    _, digits, scale_word, trailing_word = capture_groups(
        strip_citations(text), _AMOUNT_PATTERN
    )
    number = (
        when(matches(digits, _DOT_GROUPED_NUMBER_PATTERN), strip_pattern(digits, r"\."))
        .when(matches(digits, _STANDARD_NUMBER_PATTERN), strip_pattern(digits, ","))
        .try_cast("double")
    )
    multipliers = (
        when(lower(scale_word).startswith(prefix), factor)
        for prefix, factor in _SCALE_MULTIPLIERS.items()
    )
    min_amount = when(trailing_word.isNull(), _LEAST_AMOUNT).otherwise(
        _LEAST_BEFORE_WORD
    )
    return number * coalesce(*multipliers, when(number >= min_amount, 1.0))


def money_misreading(text: Column, loaded: Column) -> Column:
    """Classify the load's parse error for an amount, or return null if no known error applies."""
    lower_bound = capture_groups(strip_citations(text), _AMOUNT_PATTERN)[0]
    return when(loaded.isNull(), "unread").when(lower_bound.isNotNull(), "range")


def duration_misreading(text: Column, loaded: Column) -> Column:
    """Classify the load's parse error for a duration, or return null if no known error applies."""
    return (
        when(loaded == 0, "unread")
        .when(matches(text, r"\A\D*\d+\.\d+\s*[hm]"), "fraction")
        .when(
            matches(text, r"\A\D*\d+\s*h[a-z]*\s*(?:[,.]|and)\s*\d"), "detached_minutes"
        )
        .when(matches(text, r"\A\D*\d+:\d\d"), "clock")
    )


def parse_full_date(text: Column) -> Column:
    """Parse the first date with a day, including formats like 'Jul 4, 1996' or '4 July 1996'."""
    groups = capture_groups(text, combine_patterns(_FULL_DATE_PATTERNS))
    numeric = groups[:3]
    month_first = groups[3:6]
    day_first = groups[6:]
    year = coalesce(numeric[0], month_first[2], day_first[2])
    month_name = coalesce(month_first[0], day_first[1])
    month_number = find_in_set(month_name, lit(",".join(_MONTH_ABBREVIATIONS))).cast(
        "string"
    )
    day = coalesce(numeric[2], month_first[1], day_first[0])
    date_str = concat_ws("-", year, coalesce(numeric[1], month_number), day)
    return when(year != "0000", date_str.try_cast("date"))


def read_minutes(text: Column) -> Column:
    """The first duration, also if written '1 hour, 45 minutes', '1.5 hours' or '1:45:00'."""
    parts = capture_groups(text, "(?i)" + combine_patterns(_DURATION_PATTERNS))
    seconds_per_unit = (3600, 60, 1, 3600, 60, 60)
    values = (coalesce(part.cast("double"), lit(0.0)) for part in parts)
    total_seconds = sum(
        value * factor for value, factor in zip(values, seconds_per_unit)
    )
    return when(coalesce(*parts).isNotNull(), total_seconds / 60)
