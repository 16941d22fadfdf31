r"""Regex helpers for scraped text.

In patterns passed to these functions, `\s` matches any Unicode whitespace (non-breaking spaces are
common in scraped pages), `\d` matches 0-9, and line feed is the only line terminator. Prefix a
pattern with `(?i)` for case-insensitive matching.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    trim,
    upper,
    when,
)


def _to_java_pattern(pattern: str) -> str:
    def translate_escape(escape_match: re.Match) -> str:
        return r"\p{IsWhite_Space}" if escape_match[0] == r"\s" else escape_match[0]

    return "(?du)" + re.sub(r"\\.", translate_escape, pattern)


def combine_patterns(patterns: Iterable[str]) -> str:
    """Combine the patterns into one alternation that tries them in order at each position."""
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text."""
    return text.rlike(_to_java_pattern(pattern))


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return the first match, or null if there is none."""
    return regexp_substr(text, lit(_to_java_pattern(pattern)))


def capture_groups(text: Column, pattern: str) -> list[Column]:
    """Return one column per capture group of the first match; null if empty or unmatched."""
    java_pattern = _to_java_pattern(pattern)
    empty_string = lit("")
    group_indices = range(1, re.compile(pattern).groups + 1)
    return [
        nullif(regexp_extract(text, java_pattern, index), empty_string)
        for index in group_indices
    ]


def replace_pattern(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match with a literal string."""
    return regexp_replace(
        text, _to_java_pattern(pattern), re.sub(r"[\\$]", r"\\\g<0>", replacement)
    )


def strip_pattern(text: Column, pattern: str) -> Column:
    """Remove every match."""
    return replace_pattern(text, pattern, "")


def classify_format(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the name of the first entry in `patterns` that matches the text, or null."""
    return coalesce(
        *(when(matches(text, pattern), name) for name, pattern in patterns.items())
    )


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(replace_pattern(text, r"\s+", " "))


def text_shape(text: Column) -> Column:
    """The layout of a text: '$10–12 million' becomes '$9–9 a'."""
    for pattern, placeholder in ((r"\p{L}+", "a"), (r"\d+", "9"), (r"\s+", " ")):
        text = replace_pattern(text, pattern, placeholder)
    return text


def words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
