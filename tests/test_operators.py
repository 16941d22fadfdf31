"""Tests for the relational operators on small tables with nulls, duplicates and unusual names."""

import json

import pytest
from pyspark.sql.functions import col

from tablewash.errors import ConversionError, SchemaMismatchError, TooManyColumnsError
from tablewash.functions.cells import cell_text
from tablewash.functions.conversions import to_integer
from tablewash.operators import binning, casting, columns, counting, filters, joins
from tablewash.operators import records as record_operators
from tablewash.operators.batches import split_by_arrival
from tablewash.operators.dedup import keep_first
from tablewash.operators.ordering import TOP_K_ROWS, slice_rows, tail_rows
from tablewash.operators.quantiles import describe_numeric
from tablewash.queries import scrape
from tests.support import (
    collect_as_dict,
    make_df,
    make_records_df,
    rows_of,
    write_dataset,
)


def test_unknown_columns_raise_schema_mismatch():
    df = make_df([(1,)], "`rating_0.5` int")
    assert columns.select_columns(df, ["rating_0.5"]).columns == ["rating_0.5"]
    for operator in (
        columns.select_columns,
        columns.drop_columns,
        columns.rename_columns,
    ):
        with pytest.raises(SchemaMismatchError):
            operator(df, {"missing": "other"})


def test_fill_zero_from_replaces_only_zeros():
    df = make_df(
        [(1, 5, 7), (2, 0, 7), (3, None, 7), (4, 0, None)], "no int, `a.1` int, b int"
    )
    filled_df = columns.fill_zero_from(df, {"a.1": "b"})
    assert rows_of(filled_df) == [(1, 5), (2, 7), (3, None), (4, None)]
    assert rows_of(columns.fill_nulls(filled_df, ["a.1"])) == [
        (1, 5),
        (2, 7),
        (3, 0),
        (4, 0),
    ]


def test_filters_retain_null_rows():
    rows = [(1, "x", "x"), (2, "", "x"), (3, None, None), (4, " ", " ")]
    df = make_df(rows, "no int, a string, b string")
    assert rows_of(filters.filter_blank(df, "a"), "no") == [(2,), (3,)]
    assert rows_of(filters.filter_mismatch(df, "a", "b"), "no") == [(2,), (3,)]
    assert rows_of(filters.filter_out_of_domain(df, "a", ["x", ""]), "no") == [
        (3,),
        (4,),
    ]
    assert rows_of(filters.drop_where(df, col("b") == "x"), "no") == [(3,), (4,)]


def test_strict_cast_fails_fast_and_lenient_cast_returns_null():
    df = make_df([("1",), (" ",), (None,), ("1.5",)], "n string")
    with pytest.raises(ConversionError, match="n='1.5'"):
        casting.cast_strict(df, {"n": to_integer})
    assert rows_of(casting.cast_lenient(df, {"n": to_integer})) == [(None,)] * 3 + [
        (1,)
    ]


def test_keep_first_ignores_physical_order_and_is_idempotent():
    df = make_df(
        [(i, [None, "a", "b"][i % 3]) for i in range(30, 0, -1)], "no int, key string"
    )
    deduped_df = keep_first(df.repartition(5), ["key"], ["no"])
    assert rows_of(deduped_df) == rows_of(keep_first(deduped_df, ["key"], ["no"]))
    assert rows_of(deduped_df) == [(1, "a"), (2, "b"), (3, None)]


def test_null_join_keys_match_only_when_enabled():
    left_df = make_df([(1, "a"), (None, "b"), (0, "c")], "key int, value string")
    right_df = make_df([(1, "x"), (1, "y"), (None, "z")], "key int, value string")
    joined_df = joins.join_suffixed(left_df, right_df, "key", ("_l", "_r"))
    assert joined_df.columns == ["key", "value_l", "value_r"]
    assert rows_of(joined_df) == [(1, "a", "x"), (1, "a", "y")]
    assert (
        joins.join_suffixed(
            left_df, right_df, "key", ("_l", "_r"), match_nulls=True
        ).count()
        == 3
    )


def test_pivot_counts_with_inferred_columns():
    rows = [(1, 1, 4.0), (1, 1, 4.0), (None, 2, 3.7), (1, None, 4.0), (1, 3, None)]
    ratings_df = make_df(rows, "user int, film int, rating double")
    pivot_columns = counting.infer_pivot_columns(ratings_df, "rating")
    pivot_df = counting.pivot_counts(
        ratings_df, "film", "rating", "user", pivot_columns
    )
    assert pivot_df.columns == ["film", "rating_3.7", "rating_4.0"]
    films_df = make_df([(1,), (2,), (9,), (None,)], "id int")
    assert rows_of(joins.join_lookup(films_df, pivot_df, "id", "film", missing=0)) == [
        (None, 0, 0),
        (1, 0, 2),
        (2, 0, 0),
        (9, 0, 0),
    ]


def test_exceeding_column_limit_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyColumnsError):
        columns.collect_pivot_values(spark.range(columns.MAX_COLUMNS + 1))


def test_pivot_records_preserves_keys_differing_only_by_case():
    record = {
        "Budget": "a",
        "budget": "b",
        "budget_2": "c",
        "record_no": "d",
        "": "e",
        "a.`b": "f",
    }
    pages_df = make_records_df(record, {})
    wide_df = record_operators.pivot_records(
        pages_df, next(record_operators.key_groups(pages_df, 99)), cell_text
    )
    assert (
        wide_df.count() == 2
        and len({name.lower() for name in wide_df.columns}) == len(record) + 1
    )
    assert (
        collect_as_dict(record_operators.unpivot_records(wide_df), "field", "cell")
        == record
    )


@pytest.mark.parametrize("top_k_rows", [TOP_K_ROWS, 0])
def test_slices_select_by_position_not_key_value(monkeypatch, top_k_rows):
    monkeypatch.setattr("tablewash.operators.ordering.TOP_K_ROWS", top_k_rows)
    df = make_df([(i * i - 50,) for i in range(40)], "no int").repartition(4)
    assert rows_of(slice_rows(df, "no", 38, 45)) == [
        (38 * 38 - 50, 38),
        (39 * 39 - 50, 39),
    ]
    assert rows_of(slice_rows(df, "no", 2, 4)) == [(-46, 2), (-41, 3)]
    assert [row.no for row in tail_rows(df, "no", 2).collect()] == [
        38 * 38 - 50,
        39 * 39 - 50,
    ]


def test_summary_and_histogram_skip_null_and_non_finite_values():
    values = [1.0, 2.0, 3.0, 4.0, None, float("nan"), float("-inf")]
    df = make_df(
        [(value, None, 2) for value in values], "a double, none double, same int"
    )
    summary_df = describe_numeric(df, ["a", "none"]).drop("stddev")
    assert rows_of(summary_df) == [
        ("a", 4, 2.5, 1, 1.75, 2.5, 3.25, 4),
        ("none", 0, *[None] * 6),
    ]
    assert rows_of(binning.histogram(df, "a", 3)) == [
        (0, 1, 2, 1),
        (1, 2, 3, 1),
        (2, 3, 4, 2),
    ]
    assert rows_of(binning.histogram(df, "same", 2)) == [(0, 1.5, 2, 0), (1, 2, 2.5, 7)]
    assert binning.histogram(df, "none").isEmpty()


def test_batches_cover_all_rows_and_keep_equal_arrival_times_together():
    arrivals = [1] * 10 + list(range(2, 12))
    batches = [
        rows_of(b)
        for b in split_by_arrival(make_df(zip(arrivals), "at bigint"), "at", 4)
    ]
    assert [arrival for batch in batches for (arrival,) in batch] == arrivals
    assert len(batches) == 3 and batches[0] == [(1,)] * 10


def test_records_to_table_preserves_cells_when_keys_exceed_column_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(columns, "MAX_COLUMNS", 10)
    monkeypatch.setattr(scrape, "KEYS_PER_TABLE", 10)
    pages = [{"title": "T", f"key {i}": str(i)} for i in range(25)] + [{}]
    data_dir = write_dataset(
        tmp_path / "data", wiki_records=enumerate(map(json.dumps, pages))
    )
    expected = [
        (i, key, "string", text)
        for i, record in enumerate(pages)
        for key, text in record.items()
    ]
    assert rows_of(scrape.records_to_table(spark, data_dir, str(tmp_path))) == sorted(
        expected
    )
    first_table_df = spark.read.parquet(str(tmp_path / "wide_records"))
    assert first_table_df.count() == len(pages) and "title" in first_table_df.columns
