"""Find and replace text spans using native Spark expressions.

Offsets are in code points, and end offsets are exclusive. Runtime is near-linear in the text
length, regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    concat,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    nvl,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tablewash.functions.binding import let

CONTEXT_CHARS = 32


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan over `size` integers, doubling the stride at each step."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        )

    exponents = sequence(lit(0), length(F.bin(size)) - 1)
    return aggregate(exponents, values.cast("array<int>"), scan_step)


def find_spans(text: Column, pattern: Column, kind: Column) -> Column:
    """Return the leftmost non-overlapping matches as (kind, start, end, value, before, after).

    The `before` and `after` context stops at the adjacent match. Matches must be non-empty.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            _prefix_scan(offset_deltas, F.size(matches), add),
            lambda end, i: struct(
                kind.alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(F.size(matches) > 0, split(text, pattern))
        return let(gaps, lambda gaps: build_spans(matches, gaps))

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span with a placeholder. Overlapping spans merge and use the first one's."""

    def rebuild_text(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        # UTF-32 is fixed-width, so substrings can be indexed directly; UTF-8 needs a linear scan.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(entry: Column, i: Column) -> Column:
            prev_end = nvl(get(max_ends, i - 1), lit(0))
            start = entry["start"]
            segment = concat(slice_text(prev_end, start), placeholder(entry["span"]))
            return when(start >= prev_end, segment)

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(
            sorted_spans["span"]["end"], F.size(sorted_spans), greatest
        )
        bindings = struct(
            encode(text, "UTF-32").alias("wide"), max_ends.alias("reaches")
        )
        return let(
            bindings,
            lambda bindings: rebuild_text(
                bindings["wide"], sorted_spans, bindings["reaches"]
            ),
        )

    def build_sort_key(span: Column) -> Column:
        return struct(span["start"].alias("start"), -span["end"], span.alias("span"))

    sorted_spans = sort_array(transform(spans, build_sort_key))
    return when(F.size(spans) > 0, let(sorted_spans, apply_replacements)).otherwise(
        text
    )
