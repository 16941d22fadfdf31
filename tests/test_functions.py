"""Example-based tests for the column expressions. The malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, to_json

from tablewash.functions import cells, conversions, dates, durations, money, text
from tablewash.functions import records as record_functions
from tablewash.plans import wiki
from tests.support import collect_as_dict, make_df, make_records_df, rows_of


def assert_column_results(func, cases: dict, input_type: str = "string") -> None:
    input_df = make_df([(value,) for value in cases], f"given {input_type}")
    assert (
        collect_as_dict(
            input_df.withColumn("result", func(F.col("given"))), "given", "result"
        )
        == cases
    )


def test_parse_money_supports_scaled_and_plain_amounts():
    assert_column_results(
        money.parse_money,
        {
            "$21.5 million": 21_500_000,
            "$ 1.25 Billion": 1_250_000_000,
            "$3 millon": 3_000_000,
            "$3\u00a0million": 3_000_000,
            "US$4 million (est.)": 4_000_000,
            "$1,234,567": 1_234_567,
            "$10 million–$12 million": 10_000_000,
            "$1.234": 1.234,
        },
    )


def test_parse_money_returns_null_for_unparseable_input():
    texts = [
        "$1.234.567",
        "$1,234 million",
        "$123.4M",
        "$123400000",
        "£3 million",
        "$٣ million",
    ]
    assert_column_results(
        money.parse_money,
        dict.fromkeys([*texts, "$10–12 million", "$4[2] million", "", None]),
    )


def test_budget_normalization_strips_ranges_and_citations():
    assert_column_results(
        lambda col: money.parse_money(wiki.normalize_budget_text(col)),
        {
            "$10–12 million": 12_000_000,
            "$10 million–$12 million": 12_000_000,
            "$4[2] million": 4_000_000,
            "$5 million (co-production)": 5_000_000,
            "$5 million (1998-99)": None,
            "$5 million\n(1998-99)": 5_000_000,
        },
    )


def test_parse_date_supports_four_formats():
    assert_column_results(
        dates.parse_date,
        {
            "July 14, 1996": date(1996, 7, 14),
            "December\u00a031,\u00a01996": date(1996, 12, 31),
            "1996/07/14": date(1996, 7, 14),
            "14 July 1996": date(1996, 7, 1),
            "July 4, 1996": date(1996, 1, 1),
            "1996-07-04": date(1996, 1, 1),
            "july 14, 1996": date(1996, 1, 1),
            "1995 (festival) July 14, 1996": date(1995, 1, 1),
            **dict.fromkeys(["February 31, 1996", "1996-13-14", "0000", "TBA", None]),
        },
    )


def test_parse_minutes():
    assert_column_results(
        durations.parse_minutes,
        {
            "102 minutes": 102,
            "1h 45m": 105,
            "2 hours": 120,
            "90–95 minutes": 95,
            "1 hour, 45 minutes": 60,
            "1.5 hours": 300,
            "95 Minutes": 0,
            "unknown": 0,
            None: None,
        },
    )


def test_conversions_accept_only_expected_format():
    invalid = dict.fromkeys(
        ["", " ", "1d", "NaN", "Infinity", "0x1", "\t1", "1\n", "١", None]
    )
    assert_column_results(
        conversions.to_integer, {" +07 ": 7, "2.0": None, str(2**63): None, **invalid}
    )
    decimals = {" -1.5e2 ": -150, ".5": 0.5, "5.": 5}
    assert_column_results(
        conversions.to_decimal, {**decimals, "1e999": None, **invalid}
    )
    invalid_dates = dict.fromkeys(
        ["2023-02-29", "2023-1-2", "2023", "0000-01-01", "2023-01-02 noon"]
    )
    assert_column_results(
        conversions.to_iso_date, {" 2024-02-29 ": date(2024, 2, 29), **invalid_dates}
    )
    assert_column_results(
        conversions.to_flag, {"True": True, "true": False, "False": False, None: False}
    )


def test_epoch_conversions_ignore_session_time_zone():
    # 02:30 on this date falls in a DST gap in the test session's time zone.
    timestamps = {
        1_678_588_200: datetime(2023, 3, 12, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    }
    timestamps |= {
        dates.MIN_EPOCH_SECONDS: datetime.min,
        dates.MAX_EPOCH_SECONDS + 1: None,
        -(2**63): None,
    }
    assert_column_results(dates.epoch_timestamp, timestamps, "bigint")
    expected_dates = {seconds: ts and ts.date() for seconds, ts in timestamps.items()}
    assert_column_results(dates.epoch_date, expected_dates, "bigint")


def test_text_helpers():
    assert_column_results(
        text.text_shape, {"$10–12 Million": "$9–9 a", "Zoë\u00a0 7": "a 9", "": ""}
    )
    assert_column_results(text.squeeze_spaces, {" a\u00a0\n b ": "a b"})
    assert_column_results(
        text.words, {"Straße, STRASSE 7": ["strasse", "strasse", "7"]}
    )
    assert_column_results(
        lambda col: text.replace_pattern(col, r"\\s", "$1\\"), {"a\\s b": "a$1\\ b"}
    )
    assert_column_results(
        lambda col: text.classify_format(col, dates.DATE_PATTERNS),
        {"July 14, 1996": "full", "in July 1996": "month", "soon": None},
    )


@pytest.mark.parametrize(
    ("value", "kind", "as_text", "as_list"),
    [
        ("[1]", "string", "[1]", ["[1]"]),
        (["a", None, "b"], "list", "a b", ["a", None, "b"]),
        (["a", ["é", 1]], "list", 'a ["é",1]', ["a", '["é",1]']),
        ([], "list", "", []),
        (1.5, "number", "1.5", ["1.5"]),
        (True, "boolean", "true", ["true"]),
        ({"a": None}, "object", '{"a":null}', ['{"a":null}']),
        (None, "null", None, None),
    ],
)
def test_cell_accessors_handle_all_json_types(value, kind, as_text, as_list):
    accessors = (cells.cell_kind, cells.cell_text, cells.cell_list)
    result_df = make_records_df({"key": value}).select(
        *(
            accessor(F.col("record")[key])
            for key in ("key", "Key")
            for accessor in accessors
        )
    )
    assert tuple(result_df.first()) == (kind, as_text, as_list, None, None, None)


def collect_as_dicts(df, record_col) -> list:
    json_rows = df.orderBy("record_no").select(to_json(record_col)).collect()
    return [json.loads(row[0] or "null") for row in json_rows]


def test_record_parsing_requires_exactly_one_json_object():
    texts = ["", "null", "[{}]", "{'a': 1}", '{"a": NaN}', '{"a": 1']
    texts += ["{} x", "{}{}", "{},{}", "{}]}", '{"a":1}],"x":[1', '{"a":1},{}],"x":[1']
    assert collect_as_dicts(make_records_df(*texts, " {} "), F.col("record")) == [
        *[None] * len(texts),
        {},
    ]


def test_duplicate_json_key_keeps_last_value():
    nested = '{"a": 0, "b": {"x": 1, "x": 2}, "a": "1", "c": [2], "d": null}'
    records_df = make_records_df('{"a": 1, "b": 2, "a": null}', nested)
    assert [row[0] for row in records_df.select(size("record")).collect()] == [2, 4]
    assert collect_as_dicts(records_df, F.col("record")) == [
        {"a": None, "b": 2},
        {"a": "1", "b": {"x": 2}, "c": [2], "d": None},
    ]


def test_list_type_is_preserved_when_nested_object_has_duplicate_keys():
    records_df = make_records_df('{"a": ["x", null, {"k": 1, "k": 2}]}')
    cell = F.col("record")["a"]
    result_df = records_df.select(cells.cell_kind(cell), cells.cell_text(cell))
    assert rows_of(result_df) == [("list", 'x {"k":1,"k":2}')]


def test_merge_synonyms_uses_highest_priority_key_even_if_null():
    pages_df = make_records_df(
        {"Writer(s)": "A", "Screenplay by": "B", "Story by": "C", "other": 1},
        {"Released": None, "Release Date": "A", "Release date": "B"},
    )
    merged = record_functions.merge_synonyms(F.col("record"), wiki.SYNONYMS)
    assert collect_as_dicts(pages_df, merged) == [
        {"Writer(s)": "C", "other": 1},
        {"Release date": None},
    ]


def test_nest_keys_omits_empty_map():
    nested = record_functions.nest_keys(F.col("record"), wiki.ALT_TITLE_KEYS, "alt")
    pages_df = make_records_df(
        {"French": "Le Port", "Hangul": None, "french": 1}, {"title": "T"}
    )
    assert collect_as_dicts(pages_df, nested) == [
        {"french": 1, "alt": {"French": "Le Port", "Hangul": None}},
        {"title": "T"},
    ]
