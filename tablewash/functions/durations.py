"""Parse free-text running times such as '1h 45m' or '102 minutes' into minutes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tablewash.functions.binding import let
from tablewash.functions.text import capture_groups

# Matches hours with optional extra minutes, or minutes only.
DURATION_PARTS_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# The two minutes-only formats whose coverage is profiled.
DURATION_PATTERNS = {
    "minutes": r"(?i)^\d*\s*minutes$",
    "short": r"(?i)^\d*\s*m",
}


def extract_duration_parts(text: Column) -> list[Column]:
    """Extract the hours, extra minutes and standalone minutes as strings; null where missing."""
    return capture_groups(text, DURATION_PARTS_PATTERN)


def _to_minutes(text: Column) -> Column:
    zero = lit(0.0)
    hours, extra_minutes, minutes = (
        coalesce(part.cast("double"), zero) for part in extract_duration_parts(text)
    )
    # Only one regex alternative can match, so the parts can be summed.
    return when(text.isNotNull(), hours * 60 + extra_minutes + minutes)


def parse_minutes(text: Column) -> Column:
    """Parse the first duration as minutes. Return 0, the catalogue's 'unknown', if unparseable."""
    return let(text, _to_minutes)
