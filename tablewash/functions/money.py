"""Free-text amounts such as '$21.5 million' or '$1,234,567' to dollars."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tablewash.functions.binding import let
from tablewash.functions.text import (
    combine_patterns,
    extract_first_match,
    replace_pattern,
    strip_pattern,
)

# Patterns for the two supported amount formats, a range's lower bound, and a citation marker.
MONEY_PATTERNS = {
    "scaled": r"(?i)\$\s*\d+\.?\d*\s*[mb]illi?on",
    "grouped": r"(?i)\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"


def collapse_ranges(text: Column) -> Column:
    """Keep the upper end of a range: '$10–12 million' becomes '$12 million'.

    Everything up to the line's last such dash goes, so '$5 million (1998-99)' loses its amount.
    """
    return replace_pattern(text, RANGE_START_PATTERN, "$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as '[2]', which can appear between a number and its scale."""
    return strip_pattern(text, CITATION_PATTERN)


def money_token(text: Column) -> Column:
    """Extract the first substring in a supported amount format, or null if there is none."""
    return extract_first_match(text, combine_patterns(MONEY_PATTERNS.values()))


def token_dollars(token: Column) -> Column:
    """Convert a `money_token` to dollars. Dots are decimal points, so '$1.234.567' returns null."""
    multiplier = (
        when(token.rlike("[mM]"), 1e6).when(token.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return strip_pattern(token, r"[^\d.]").try_cast("double") * multiplier


def parse_money(text: Column) -> Column:
    """Parse the first dollar amount in the text, or return null."""
    return let(money_token(text), token_dollars)
