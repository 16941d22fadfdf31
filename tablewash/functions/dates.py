"""Convert free text and epoch seconds to dates and timestamps, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from tablewash.functions.binding import let
from tablewash.functions.text import combine_patterns, extract_first_match

# English month names and the four supported date formats, in priority order. The day patterns
# only match days 10 to 31, so 'July 4, 1996' falls back to the year-only format.
MONTHS = "January February March April May June July August September October November December"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS.split())})"
DATE_PATTERNS = {
    "full": _MONTH_PATTERN + r"\s[123]\d,\s\d{4}",
    "numeric": r"\d{4}.[01]\d.[123]\d",
    "month": _MONTH_PATTERN + r"\s\d{4}",
    "year": r"\d{4}",
}

SECONDS_PER_DAY = 86_400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def date_token(text: Column) -> Column:
    """Extract the first substring in a supported date format, or null if there is none."""
    return extract_first_match(text, combine_patterns(DATE_PATTERNS.values()))


def token_date(token: Column) -> Column:
    """Convert a `date_token` to a date, or null if invalid. Month and day default to 1."""
    year = regexp_extract(token, "[0-9]{4}", 0)
    month_name = regexp_extract(token, "^[A-Za-z]+", 0)
    month = find_in_set(month_name, lit(",".join(MONTHS.split())))
    day = regexp_substr(token, lit("[0-9]{2}(?=,)"))
    # Spark's date cast accepts 'yyyy', 'yyyy-M' and 'yyyy-M-d'.
    date_str = when(
        month > 0, concat_ws("-", year, month.cast("string"), day)
    ).otherwise(regexp_replace(token, "(?s)(.{4}).(..).(..)", "$1-$2-$3"))
    return when(year != "0000", date_str.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse the first date in the text, or return null."""
    return let(date_token(text), token_date)


def epoch_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC; null outside years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return when(in_range, epoch + seconds.cast("interval second"))


def to_epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01; null outside years 1 to 9999."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return when(in_range, floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside years 1 to 9999."""
    return date_from_unix_date(to_epoch_day(seconds))


def to_decade(date: Column) -> Column:
    """Return the first year of the date's decade."""
    year = F.year(date)
    return year - year % 10
