"""Tests for profiles and reports against hand-computed results on two small synthetic datasets.

A list of expected rows ending in `...` is partial: any additional result rows are ignored.
"""

import json
from datetime import date, datetime

import pytest

from tablewash.cli import get_named_queries
from tests.support import film, page, started_queries, write_dataset

SECONDS_PER_DAY = 86_400
DRAMA_GENRES = "[{'name': 'Drama'}]"
EXPECTED_SCORE = (40 + 25 * 80.5 / 21) / 35


def build_film_tables() -> dict:
    first_fields = {
        "Box office": ["$3 million", None],
        "Budget": "$1 million",
        "Length": "90 minutes",
    }
    first_fields |= {
        "Director": ["Ann", "Bo"],
        "Released": "July 14, 1999",
        "Language": "English",
    }
    second_fields = {"Box office": "$2,000,000,000", "Budget": "", "Length": "2 h"}
    pages = [
        page(1, first_fields),
        page(2, {**second_fields, "Director": "Ann", "Language": ["English"]}),
        page(
            3, {"Director": "Bo", "Box office": 7, "Released": "soon", "Language": None}
        ),
        page(1, {"Box office": []}),
        page(8, {"No. of episodes": 3}),
        {"Born": "1950"},
        [],
        page(9),
    ]
    films = [
        film(
            1,
            title="A",
            release_date="1999-12-31",
            budget="0",
            revenue="0",
            runtime="90",
        ),
        film(
            2,
            title="B",
            release_date="1990-01-01",
            budget="10",
            revenue="50",
            runtime="100",
        ),
        film(3, video="True"),
        film(4, release_date="2000-01-01", genres=DRAMA_GENRES, video=""),
        film(5, adult="True", budget="x"),
    ]
    drama_and_comedy = "[{'name': 'Drama'}, {'name': 'Comedy'}]"
    films[0] |= dict(
        genres=drama_and_comedy, vote_average="6", original_language="en", video="False"
    )
    films[1] |= dict(
        genres=DRAMA_GENRES, vote_average="9", original_language="de", video="False"
    )
    edge_case_ratings = [
        (1, 7, 0.5, None),
        (None, 1, 4.0, 0),
        (1, None, 4.0, 0),
        (1, 1, 3.7, 0),
        (1, 1),
    ]
    return {
        "wiki_records": enumerate(map(json.dumps, pages), 1),
        "wiki_files": [
            (1, "a", json.dumps([{"Born": 1950, "born": "x", "Budget": None}, {}]))
        ],
        "film_metadata": films,
        "ratings": [
            (user, n, 4.0, SECONDS_PER_DAY) for user in range(10) for n in (1, 2)
        ]
        + edge_case_ratings,
    }


def build_audience_tables() -> dict:
    release_dates = {1: "1970-01-31", 2: "1970-01-04", 3: "1999-01-01"}
    films = [film(n, title="A", release_date=day) for n, day in release_dates.items()]
    films += [
        films[0] | {"row_no": row_no, "title": title}
        for row_no, title in ((11, "B"), (12, None))
    ]
    runtimes = [*range(80, 120), 6000]
    films += [film(n, runtime=str(n), release_date="2001-01-01") for n in runtimes]
    return {
        "wiki_records": [(n, json.dumps(page(n))) for n in runtimes],
        "film_metadata": films,
        "ratings": [
            *((user, 1, 3.0, 2 * SECONDS_PER_DAY) for user in range(100, 128)),
            *((user, 1, 5.0, 31 * SECONDS_PER_DAY - 1) for user in range(1, 11)),
            *((user, 2, 2.0, 3 * SECONDS_PER_DAY) for user in range(100, 129)),
            *[(1, 2, 1.0, 31 * SECONDS_PER_DAY)] * 10,
            *[(200, 3, 0.5, 0), (200, 3, 4.0, None), (None, 3, 4.0, 5)],
        ],
        "rating_feed": [
            *[(1, 1, 1.0, 40 * SECONDS_PER_DAY, datetime(1970, 2, 10, 23))] * 10,
            *[(1, 2, 2.0, 41 * SECONDS_PER_DAY - 1, datetime(1970, 2, 12))] * 9,
            (1, 2, 9.0, 40 * SECONDS_PER_DAY, datetime(1970, 3, 1)),
        ],
    }


EXPECTED_FILM_ROWS = {
    "filter_non_string": [(1, "list", 2, "$3 million"), (3, "number", None, "7")],
    "filter_unmatched": [
        *[(2, "Budget", ""), (2, "Running time", "2 h")],
        *[(3, "Box office", "7"), (3, "Release date", "soon")],
    ],
    "group_count": [(1, 3.7, 1), (1, 4.0, 10), (2, 4.0, 10), (7, 0.5, 1)],
    "row_counts": [
        *[("wiki_raw", 8), ("wiki_director_and_link", 6), ("wiki_no_series", 5)],
        *[("wiki_deduplicated", 4), ("metadata_raw", 5), ("metadata_not_adult", 4)],
        *[("matched", 3), ("matched_no_conflict", 3), ("ratings_raw", 25)],
    ],
    "null_profile": [
        *[("ratings", "user_id", 1, 24), ("ratings", "rated_at", 2, 23)],
        *[("film_metadata", "video", 1, 4), ("film_metadata", "budget", 2, 3), ...],
    ],
    "schema_profile": [
        ("Box office", 4, 3, 0, 1, 2, 1, 0, 0),
        ("Language", 3, 4, 1, 1, 1, 0, 0, 0),
        ...,
    ],
    "format_coverage": [
        *[("Box office", "scaled", 3, 1), ("Box office", "grouped", 3, 1)],
        *[("Budget", "scaled", 2, 1), ("Budget", "grouped", 2, 0)],
        *[("Release date", "full", 2, 1), ("Release date", "numeric", 2, 0)],
        *[("Release date", "month", 2, 0), ("Release date", "year", 2, 1)],
        *[("Running time", "minutes", 2, 1), ("Running time", "short", 2, 1)],
    ],
    "value_counts": [
        *[("video", 1, "False", 2), ("video", 2, "True", 1)],
        *(
            ("original_language", rank, text, 1)
            for rank, text in enumerate(["de", "en", None], 1)
        ),
    ],
    "value_counts_mixed": [
        (False, None, 1),
        (False, ["English"], 1),
        (True, ["English"], 1),
    ],
    "constant_columns": [
        *[("film_metadata", "adult", True), ("film_metadata", "tagline", True)],
        *[("film_metadata", "video", False), ("wiki_records", "Language", False), ...],
    ],
    "pair_density": [
        *[("runtime", 15, 18, 1), ("runtime", 19, 19, 1), ("runtime", 0, 0, 1)],
        *[("budget", 19, 0, 1), ("budget", 0, 19, 1), ("budget", 0, 0, 1)],
        *[("revenue", 0, 0, 2), ("revenue", 19, 19, 1)],
        *[("revenue_under_billion", 0, 0, 1), ("release_date", 0, 0, 1)],
    ],
    "director_track_record": [
        ("Ann", 2, date(1990, 1, 1), date(1999, 12, 31), 3_000_050, 20, 4.0),
        ("Bo", 2, date(1999, 12, 31), date(1999, 12, 31), 3_000_000, 10, 4.0),
    ],
    "genre_decade_ratings": [
        ("genre_decade", "Comedy", 1990, 1, 10, 4.0),
        ("genre_decade", "Drama", 1990, 2, 20, 4.0),
        *[
            ("genre_decade", "Drama", 2000, 1, 0, None),
            ("genre_decade", None, None, 1, 0, None),
        ],
        *[("genre", "Comedy", None, 1, 10, 4.0), ("genre", "Drama", None, 3, 20, 4.0)],
        *[("genre", None, None, 1, 0, None), ("decade", None, 1990, 2, 20, 4.0)],
        *[("decade", None, 2000, 1, 0, None), ("decade", None, None, 1, 0, None)],
        ("total", None, None, 4, 20, 4.0),
    ],
    "top_films_by_genre": [
        ("Comedy", 1, 1, "A", 10, EXPECTED_SCORE),
        ("Drama", 1, 1, "A", 10, EXPECTED_SCORE),
        ("Drama", 2, 2, "B", 10, EXPECTED_SCORE),
    ],
    "budget_return_by_decade": [(1990, 2, 1, 1_000_010, 3_000_050, (3 + 5) / 2)],
    "join_coverage": [
        *[("imdb_id", "both", 3, 0, 3, 3), ("imdb_id", "left_only", 1, 0, 1, 0)],
        *[("imdb_id", "right_only", 1, 0, 0, 1), ("imdb_id", "no_id", 0, 0, 0, 0)],
        *[("movie_id", "both", 2, 0, 2, 23), ("movie_id", "left_only", 1, 0, 1, 0)],
        *[("movie_id", "right_only", 1, 0, 0, 1), ("movie_id", "no_id", 0, 0, 0, 1)],
    ],
    "rating_vote_agreement": [(1990, 2, (2 + 1) / 2, None)],
    "schema_drift": [
        *[("Born", 1 / 7, 0.5, "retyped"), ("born", 0.0, 0.5, "added")],
        *[("Budget", 2 / 7, 0.5, "same"), ("Length", 2 / 7, 0.0, "removed"), ...],
    ],
    "infer_column_types": [
        ("all", "budget", 0, 2, 0, 0, 1, "text"),
        ("not_adult", "budget", 0, 2, 0, 0, 0, "integer"),
        ("all", "release_date", 0, 0, 0, 3, 0, "date"),
        *[
            ("all", "video", 3, 0, 0, 0, 0, "boolean"),
            ("all", "tagline", 0, 0, 0, 0, 0, "empty"),
        ],
        ...,
    ],
}
EXPECTED_AUDIENCE_ROWS = {
    "rating_bursts": [
        (1, date(1970, 1, 3), 28, 0, 3.0),
        (1, date(1970, 1, 31), 10, 28, 5.0),
        (2, date(1970, 1, 4), 29, 0, 2.0),
    ],
    "burst_impact": [(1, 38, 134 / 38, 9, 89 / 29), (2, 39, 68 / 39, 1, 66 / 38)],
    "monthly_rating_trend": [
        (1, date(1970, 1, 1), 38, 134 / 38, 38, 134 / 38),
        (2, date(1970, 1, 1), 29, 2.0, 29, 2.0),
        (2, date(1970, 2, 1), 10, 1.0, 39, 68 / 39),
        (3, date(1970, 1, 1), 1, 0.5, 1, 0.5),
    ],
    "user_rating_profile": [
        (1, 11, 2, 15 / 11, 1.0, 1, 31 * SECONDS_PER_DAY - 1, 31 * SECONDS_PER_DAY),
        (200, 2, 1, 2.25, 2.25, 1, 0, 0),
        ...,
    ],
    "ratings_before_release": [(1, date(1970, 1, 31), date(1970, 1, 3), 28, 0, 38)],
    "rating_drift": [(1, 38, 134 / 38, 10, 1.0, (1120 / 38 / 37 / 38) ** 0.5, True)],
    "feed_lateness": [(0, 10, 10 / 19), (2, 9, 1.0)],
    "metadata_copy_conflicts": [(1, "title", 3, "A", 2)],
    "measure_outliers": [
        (6000, "tt0006000", 2000, "runtime", 6000.0, "metadata", 100.0)
    ],
}
EXPECTED_ROWS = EXPECTED_FILM_ROWS | EXPECTED_AUDIENCE_ROWS


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    queries = get_named_queries()
    write_dataset(root / "films", **build_film_tables())
    write_dataset(root / "audience", **build_audience_tables())

    def bind_to_dataset(name: str):
        folder = "films" if name in EXPECTED_FILM_ROWS else "audience"
        return lambda spark, root: queries[name](spark, f"{root}/{folder}")

    bound_queries = {name: bind_to_dataset(name) for name in EXPECTED_ROWS}
    with started_queries(request, bound_queries, spark, str(root)) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, name):
    actual = [list(row.values()) for row in results[name].result().to_pylist()]
    for row in filter(lambda row: row is not ..., EXPECTED_ROWS[name]):
        assert [
            pytest.approx(cell) if isinstance(cell, float) else cell for cell in row
        ] in actual
    assert ... in EXPECTED_ROWS[name] or len(actual) == len(EXPECTED_ROWS[name])
