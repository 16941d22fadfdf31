"""Tests for the queries that review the cleaning rules. Pages and malformed values are synthetic."""

import json
import random
import unicodedata
from datetime import date, timedelta

import pytest

from tablewash.cli import main
from tablewash.queries import review
from tests.support import collect_as_dict, film, page, rows_of, write_dataset


@pytest.fixture
def scrape(tmp_path):
    """Provide a function that writes a dataset with the given scraped pages, numbered from 0."""

    def write(*pages: dict, **tables) -> str:
        return write_dataset(
            tmp_path, wiki_records=enumerate(map(json.dumps, pages)), **tables
        )

    return write


def test_source_format_change_fails_expectations(spark, scrape):
    fields = {"Budget": "10 million dollars", "Length": "90 min", "Released": "1999"}
    data_dir = scrape(
        *(page(i, fields) for i in range(9)),
        {"Born": "1950"},
        film_metadata=[film(i, title="T", release_date="2000-01-01") for i in range(9)],
        ratings=[(1, 1, 4.0, 0), (1, 2, 8.0, 0), (1, 3, None, 0)],
    )
    result_df = review.check_assumptions(spark, data_dir)
    assert rows_of(
        result_df.filter("NOT holds"), "expectation", "checked_rows", "failing_rows"
    ) == [
        ("budget_is_readable", 9, 9),
        ("rating_is_valid", 3, 2),
    ]
    assert (
        collect_as_dict(result_df, "expectation", "checked_rows")[
            "box_office_is_readable"
        ]
        == 0
    )
    assert main(["check", data_dir]) == 1


def test_recover_measures_reports_only_misparsed_values(spark, scrape):
    cases = [
        ("Budget", "$35M", 35e6),
        ("Budget", "$10000000 by some accounts", 1e7),
        ("Budget", "$12.073.771", 12_073_771),
        ("Budget", "$5 million (1998-99)", 5e6),
        ("Box office", "$10–12 million", 12e6),
        ("Box office", "$4[2] million", 4e6),
        ("Box office", "$1,250 million", 1.25e9),
        ("Length", "1 hour, 45 minutes", 105),
        ("Length", "1.5 hours", 90),
        ("Length", "1:45:30", 105.5),
        ("Length", "95 Minutes", 95),
        ("Budget", "$500 thousand", 5e5),
        ("Budget", "$2.5 mil", 2.5e6),
        ("Box office", "$12 million—$15 million", 15e6),
        ("Budget", "$12 million—$15 million", None),
        ("Budget", "$10 to $12 million", None),
        ("Budget", "$12,5 million", None),
        ("Budget", "$4500 crore", None),
        ("Budget", "$2M in tax credits, $9 million in all", None),
        ("Budget", "$21.5 million", None),
        ("Budget", "£3 million", None),
        ("Length", ["1h", None, "45m"], None),
        ("Length", "", None),
    ]
    data_dir = scrape(*(page(i, {key: text}) for i, (key, text, _) in enumerate(cases)))
    recovered = collect_as_dict(
        review.recover_measures(spark, data_dir), "record_no", "recovered"
    )
    assert recovered == {i: value for i, (_, _, value) in enumerate(cases) if value}


def test_recover_release_dates_restores_exact_date_in_all_formats(spark, scrape):
    formats = [
        "{0:%B} {0.day}, {0.year}",
        "{0.day} {0:%B %Y}",
        "{0:%b} {0.day}, {0.year}",
        "({0})",
    ]
    days = [date(1996, 1, 2) + timedelta(days=i * 5) for i in range(72)]
    texts = [formats[i % 4].format(day) for i, day in enumerate(days)]
    pages = (
        page(i, {"Released": text})
        for i, text in enumerate([*texts, "31 Feb 1996", None])
    )
    result_df = review.recover_release_dates(spark, scrape(*pages))

    def is_parsed_correctly(day: date, format_index: int) -> bool:
        is_two_digit_may_day = day.month == 5 and day.day > 9
        return [day.day > 9, day.day == 1, is_two_digit_may_day, day.day > 9][
            format_index
        ]

    expected = {
        i: day for i, day in enumerate(days) if not is_parsed_correctly(day, i % 4)
    }
    assert collect_as_dict(result_df, "record_no", "recovered") == expected


def test_fill_from_duplicates_uses_first_non_null_value(spark, scrape):
    choice = random.Random(5).choice
    samples = [
        (choice(range(12)), choice([None, f"T{i}"]), choice([None, [], ["A"]]))
        for i in range(40)
    ]
    pages = [
        page(film_id, {"url": "u", "title": title, "Starring": cast})
        for film_id, title, cast in samples
    ]
    expected = {}
    for film_id, *values in samples:
        merged = expected.setdefault(film_id, [*values, set()])
        for index, column in enumerate(("title", "starring")):
            if merged[index] is None and values[index] is not None:
                merged[index] = values[index]
                merged[2].add(column)
    result_df = review.fill_from_duplicates(
        spark, scrape(*pages, {"Director": "D", "imdb_link": ""})
    )
    assert {
        int(row.imdb_id[2:]): [row.title, row.starring, set(row.filled_columns)]
        for row in result_df.collect()
    } == expected


def test_fill_from_duplicates_ignores_mislinked_pages(spark, scrape):
    original = {"url": "dune_road", "title": "Dune Road", "year": 1999}
    duplicates = [
        {**original, "title": "Dune Road (film)"},
        {**original, "url": "mirror", "year": "1999"},
        {**original, "url": "remake", "year": 2015},
        {**original, "url": "other", "title": "Oak"},
        {},
    ]
    pages = [page(i, original) for i in range(len(duplicates))]
    pages += [
        page(i, {**duplicate, "Starring": "B. Moss"})
        for i, duplicate in enumerate(duplicates)
    ]
    result_df = review.fill_from_duplicates(spark, scrape(*pages))
    casts = [cast for _, cast in rows_of(result_df, "imdb_id", "starring")]
    assert casts == [["B. Moss"], ["B. Moss"], None, None, None]


def test_name_matching_normalizes_case_and_unicode_but_preserves_accents(spark, scrape):
    decomposed = unicodedata.normalize("NFD", "Zoë Vale")
    names = [
        "Zoë Vale",
        "Zoë Vale",
        "ZOË VALE",
        decomposed,
        "Zoe Vale",
        "B. MOSS",
        "B. Moss",
        None,
    ]
    data_dir = scrape(*(page(i, {"Starring": [name]}) for i, name in enumerate(names)))
    assert collect_as_dict(
        review.person_name_variants(spark, data_dir), "person", "usual_spelling"
    ) == {
        "ZOË VALE": "Zoë Vale",
        decomposed: "Zoë Vale",
        "B. MOSS": "B. Moss",
    }


def test_duplicate_films_resolve_to_id_with_most_ratings(spark, scrape):
    shared_fields = {"title": "Dune Road", "release_date": "1999-01-01"}
    rows = [
        film(1, **shared_fields),
        film(2, **{**shared_fields, "title": " dune road (1999 film)"}),
        film(3, imdb_id="tt0000002"),
        film(4, **{**shared_fields, "release_date": "2010-01-01"}),
        *(film(i, imdb_id="0", release_date="1999-01-01") for i in (5, 6)),
        *(film(i, imdb_id=None, title="Undated") for i in (7, 8)),
    ]
    ratings = [
        (1, 2, 4.0, 0),
        (2, 2, 4.0, 0),
        (1, 3, 1.0, 0),
        (None, 3, 1.0, 0),
        (1, 4, 1.0, 0),
    ]
    result_df = review.duplicate_films(
        spark, scrape(film_metadata=rows, ratings=ratings)
    )
    columns = ("movie_id", "rating_count", "keep_movie_id", "combined_count")
    assert rows_of(result_df, *columns) == [(1, 0, 2, 3), (2, 2, 2, 3), (3, 1, 2, 3)]


def test_repaired_films_reflects_each_repair_type(spark, scrape):
    unlinked = {"Director": "A. Vale", "year": 2000}
    data_dir = scrape(
        page(1, {"Budget": "$7 million"}),
        page(2, {"Budget": "$35M"}),
        page(3, {"url": "three"}),
        page(3, {"url": "three", "Starring": ["B. Moss"], "Director": "C. Reed"}),
        page(1, {"url": "wrongly linked", "Starring": ["D. Fenn"]}),
        {**unlinked, "title": "Dune Road (film)"},
        {**unlinked, "title": "Oat"},
        page(6),
        film_metadata=[
            film(1, budget="0"),
            film(2, budget="0"),
            film(3),
            film(4, title="Dune Road", release_date="1999-01-01"),
            film(5, title="Oak", release_date="2000-01-01"),
            film(6, overview="First line"),
            {"row_no": 7, "adult": "second line", "belongs_to_collection": "1.5"},
        ],
    )
    result_df = review.repaired_films(spark, data_dir)
    assert rows_of(
        result_df, "kaggle_id", "change", "changed_columns", "budget", "director"
    ) == [
        (1, None, None, 7e6, ["A. Vale"]),
        (2, "changed", ["budget"], 35e6, ["A. Vale"]),
        (3, "changed", ["starring"], None, ["A. Vale"]),
        (4, "added", None, None, ["A. Vale"]),
        (6, "changed", ["popularity", "overview"], None, ["A. Vale"]),
    ]
