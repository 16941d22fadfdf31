"""Strict parsing of JSON text into records.

A record is a MAP<STRING, VARIANT>. Unlike an inferred struct, it distinguishes a missing key from
JSON null, a string from an array under the same key, and keys that differ only in case.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    to_variant_object,
    transform,
    translate,
    try_parse_json,
    when,
    zip_with,
)

from tablewash.functions.binding import let

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse the text as exactly one JSON value of the given schema, or return null.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array and followed by a random sentinel that the input cannot predict. The array contains
    exactly these two elements only if the text is a single value.
    """
    sentinel_json = (
        f'[{{"{_SENTINEL}":0}}]'
        if schema.startswith("array")
        else f'{{"{_SENTINEL}":0}}'
    )
    parsed = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}")),
        f"{_SENTINEL} array<{schema}>, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )

    def extract_value(wrapper: Column) -> Column:
        values = wrapper[_SENTINEL]
        is_single_value = (size(values) == 2) & get(values, 1).cast("string").contains(
            _SENTINEL
        )
        return when(wrapper["fault"].isNull() & is_single_value, values[0])

    return let(parsed, extract_value)


def _blank_string_literals(text: Column) -> Column:
    """Empty every string literal so that its contents cannot be mistaken for an object or array."""
    return regexp_replace(text, _STRING_LITERAL_PATTERN, '""')


def _parse_with_duplicate_keys(text: Column, is_cell: bool = False) -> Column:
    """Parse a record that has duplicate keys in a nested object (slow fallback path).

    VARIANT cannot represent such an object. A cell that contains one is parsed one level further,
    so it remains an array or object; only at deeper levels is it kept as a JSON string.
    """

    def to_cell(raw_value: Column, masked_value: Column) -> Column:
        parsed = try_parse_json(coalesce(raw_value, lit("null")))
        if not is_cell:
            as_array = to_variant_object(from_json(raw_value, "array<string>"))
            as_object = to_variant_object(
                _parse_with_duplicate_keys(raw_value, is_cell=True)
            )
            parsed = coalesce(
                parsed, when(raw_value.startswith("["), as_array).otherwise(as_object)
            )
        return coalesce(
            when(~masked_value.eqNullSafe(""), parsed), raw_value.cast("variant")
        )

    def to_record(raw_map: Column) -> Column:
        masked_map = from_json(_blank_string_literals(text), "map<string,string>")
        cells = zip_with(map_values(raw_map), map_values(masked_map), to_cell)
        return _build_map_keep_last(map_keys(raw_map), cells)

    return let(_parse_strict(text, "map<string,string>"), to_record)


def _build_map_keep_last(keys: Column, values: Column) -> Column:
    def get_last_values(reversed_values: Column) -> Column:
        reversed_keys = reverse(keys)
        return transform(
            distinct_keys,
            lambda key: reversed_values[array_position(reversed_keys, key) - 1],
        )

    distinct_keys = array_distinct(keys)
    return map_from_arrays(distinct_keys, let(reverse(values), get_last_values))


def parse_object(text: Column) -> Column:
    """Parse the text into a record, or return null if it is not exactly one JSON object.

    Duplicate keys are preserved; see `deduplicate_keys`.
    """
    return coalesce(_parse_strict(text, RECORD_TYPE), _parse_with_duplicate_keys(text))


def parse_array_elements(text: Column) -> Column:
    """Return the array elements as strings, or null if the text is not exactly one JSON array."""
    return _parse_strict(text, "array<string>")


def parse_object_array(text: Column) -> Column:
    """Parse a JSON array into records, with null for non-object elements; null if not an array."""
    parsed_per_element = zip_with(
        parse_array_elements(text),
        from_json(_blank_string_literals(text), "array<string>"),
        lambda element, masked_element: when(
            masked_element.startswith("{"), parse_object(element)
        ),
    )
    return coalesce(_parse_strict(text, f"array<{RECORD_TYPE}>"), parsed_per_element)


def skeleton(text: Column) -> Column:
    """Reduce a JSON fragment to its brackets, plus a quote per segment with an odd quote count."""
    non_structural = r'(?:[^"\\\[\]{}]++|\\.)'
    return regexp_replace(text, f'(?s)(?:{non_structural}|"{non_structural}*+")++', "")


def has_closed_strings(marks: Column) -> Column:
    """Check whether a `skeleton` that starts outside a string literal also ends outside one."""
    return regexp_count(marks, lit('"')) % 2 == 0


def nesting_change(marks: Column) -> Column:
    """Return the net change in nesting depth of a `skeleton` that starts outside a string."""
    brackets = regexp_replace(marks, '"[^"]*"?', "")
    return length(translate(brackets, "]}", "")) - length(translate(brackets, "[{", ""))


def deduplicate_keys(record: Column) -> Column:
    """Deduplicate the record's keys, keeping the last value for each."""
    keys = map_keys(record)
    deduplicated = _build_map_keep_last(keys, map_values(record))
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(record)
