"""Tests that the models recover known patterns in held-out rows of synthetic data."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tablewash.models import imputation, matching, segments, synonyms
from tablewash.plans import films, metadata, ratings
from tablewash.storage import materialize
from tests.support import collect_as_dict, film, make_df, page, make_records_df, rows_of

INVALID_RATINGS = [
    (None, 1, 4.0, 1),
    (1, None, 4.0, 1),
    (1, 1, None, 1),
    (1, 1, 9.0, 1),
]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(11)


@pytest.fixture
def taste_log(dice) -> list[tuple]:
    """Generate ratings where users prefer films with the same ID parity. IDs require 64 bits."""
    rows = []
    for user in range(150):
        for rated_at, film_id in enumerate(
            dice.sample(range(40), dice.choice([2, 15, 20, 38]))
        ):
            rating = (4.0 if user % 2 == film_id % 2 else 2.0) + dice.choice(
                [-0.5, 0.0, 0.5]
            )
            rows.append((2**40 + user, 2**41 + film_id, rating, rated_at))
    return rows


def make_catalog_df(rows: list[dict]):
    return metadata.catalog(make_df(rows, "film_metadata"))


def test_revenue_model_trains_only_on_older_films(dice):
    def make_film(film_id: int, **overrides) -> dict:
        budget = round(math.exp(dice.uniform(10, 19)))
        revenue = str(budget * dice.uniform(2, 4))
        release_date = f"{2000 + film_id % 20}-01-01"
        return (
            film(
                film_id, budget=str(budget), revenue=revenue, release_date=release_date
            )
            | overrides
        )

    edge_cases = [
        make_film(200, revenue="0"),
        make_film(201, release_date=None),
        make_film(202, budget="0"),
    ]
    rows = [
        *map(make_film, range(200)),
        *edge_cases,
        make_film(219, popularity="1e308", runtime="-5"),
    ]
    result_df, evaluation = imputation.impute_revenue(make_catalog_df(rows))
    assert evaluation.test_rows == 51 and evaluation.model < 0.2 * evaluation.baseline
    assert (
        Counter(collect_as_dict(result_df, "movie_id", "split").values())["unknown"]
        == 1
    )

    corrupted_rows = [
        r | {"revenue": "1"} if (r["release_date"] or "") > "2015" else r for r in rows
    ]
    rerun_df, _ = imputation.impute_revenue(make_catalog_df(corrupted_rows))
    predicted = collect_as_dict(result_df, "movie_id", "predicted_revenue")
    assert collect_as_dict(rerun_df, "movie_id", "predicted_revenue") == pytest.approx(
        predicted
    )
    assert all(0 < value < math.inf for value in predicted.values())


def test_genre_model_uses_full_overview_and_ignores_case(dice):
    keywords = {"Horror": "dread", "Comedy": "mixup", "Western": "canyon"}
    rows = []
    for i, (genre, keyword) in enumerate(list(keywords.items()) * 30):
        filler = dice.choices(["a", "the", "of"], k=500)
        overview = " ".join([*filler, keyword.upper() if i > 59 else keyword])
        release_date = "2020-01-01" if i > 59 else None
        genres = str([{"name": genre}])
        rows.append(
            film(i, overview=overview, genres=genres, release_date=release_date)
        )
    edge_cases = [
        film(100, overview="Dread!", genres="[]"),
        film(101, overview=" "),
        film(102, overview="?"),
    ]
    result_df, evaluation = imputation.impute_genre(make_catalog_df(rows + edge_cases))
    assert (evaluation.model, evaluation.baseline) == (1.0, pytest.approx(1 / 3))
    imputed = collect_as_dict(
        result_df.filter("split = 'unknown'"), "movie_id", "predicted_genre"
    )
    assert (
        imputed.keys() == {100, 102}
        and imputed[100] == "Horror"
        and imputed[102] in keywords
    )


def test_genre_model_keeps_rare_terms_in_large_vocabulary():
    filler = " ".join(f"w{i}" for i in range(70_000))
    examples = [("Comedy", filler), ("Horror", filler)] * 2 + [("Horror", "dread")] * 3
    examples += [("Comedy", "mixup")] * 4
    rows = [
        film(i, overview=o, genres=str([{"name": g}]))
        for i, (g, o) in enumerate(examples)
    ]
    result_df, _ = imputation.impute_genre(
        make_catalog_df([*rows, film(99, overview="dread")])
    )
    assert collect_as_dict(result_df, "movie_id", "predicted_genre")[99] == "Horror"


def test_predictions_are_null_without_training_rows():
    unlabeled_df = make_catalog_df([film(1, budget="5", overview="text")])
    assert rows_of(imputation.impute_revenue(unlabeled_df)[0]) == [
        (1, "unknown", None, None)
    ]
    assert rows_of(imputation.impute_genre(unlabeled_df)[0]) == [
        (1, "unknown", None, None)
    ]


def test_segment_films_clusters_by_rating_distribution(dice):
    distributions = [(0.5, 1.0), (2.0, 2.5), (3.0, 3.5), (4.0, 4.5), (1.5, 5.0)]
    rows = [
        (user, film_id, dice.choice(distributions[film_id % 5]), 0)
        for film_id in range(40)
        for user in range(19 if film_id > 34 else 90)
    ]
    counts_df = ratings.rating_counts(make_df(rows + INVALID_RATINGS, "ratings"))
    assignments = segments.segment_films(counts_df).collect()
    assert len(assignments) == 35
    assert len({(row.movie_id % 5, row.segment) for row in assignments}) == 5
    profiles = np.array([row[1:] for row in rows_of(counts_df)[:35]]) / 90
    for row in assignments:
        centroid_offset = profiles[row.movie_id] - profiles[row.movie_id % 5 :: 5].mean(
            axis=0
        )
        assert row.distance == pytest.approx(np.linalg.norm(centroid_offset))


def test_match_confidence_flags_mismatches_missed_by_date_rule(dice):
    def sample_attributes() -> tuple:
        title = "".join(dice.choices("abcdefgh", k=12))
        return (
            title,
            dice.randint(1970, 2020),
            dice.randint(60, 200),
            dice.randint(1, 300),
        )

    pages = []
    rows = []
    mismatched_ids = set(range(0, 200, 20))
    for i in range(200):
        title, year, minutes, millions = true_attributes = sample_attributes()
        metadata_fields = {
            "runtime": str(minutes),
            "budget": dice.choice([f"{millions}000000", "0", None]),
        }
        rows.append(
            film(i, title=title, release_date=str(date(year, 1, 1)), **metadata_fields)
        )
        title, year, minutes, millions = (
            sample_attributes() if i in mismatched_ids else true_attributes
        )
        page_fields = {"Length": f"{minutes} min", "Budget": f"${millions} million"}
        title = dice.choice([title, f"{title} (film)", title[1:].upper()])
        release_year = str(year + dice.randint(0, 1))
        pages.append(page(i, {"title": title, "Released": release_year, **page_fields}))
    pairs_df = films.matched_pairs(
        make_records_df(*pages), make_df(rows, "film_metadata")
    )
    scored_df = matching.match_confidence(pairs_df)
    assert {
        row.row_no for row in scored_df.filter("is_suspect").collect()
    } == mismatched_ids
    assert scored_df.filter(
        "breaks_date_rule OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_propose_synonyms_finds_renamed_keys_without_false_positives(dice):
    pages = []
    for i in range(300):
        fields = {
            "Box Office" if i % 4 == 0 else "Box office": f"${i} million",
            "Cut by" if i % 3 == 0 else "Edited by": f"Editor {dice.randrange(20)}",
            "Narrated by": f"Editor {dice.randrange(20)}",
            "Budget": f"${i} million",
            "": None,
        }
        pages.append(page(i, fields))
    proposals_df = synonyms.propose_synonyms(make_records_df(*pages, "[]")).filter(
        "status = 'new'"
    )
    assert collect_as_dict(proposals_df, "key", "field") == {
        "Box Office": "Box office",
        "Cut by": "Editor(s)",
    }


def test_propose_synonyms_finds_renamed_director_key(dice):
    keys = ["Director", "Director", "Directors"] * 100
    pages = ({"imdb_link": "x", key: f"Person {dice.randrange(20)}"} for key in keys)
    proposals_df = synonyms.propose_synonyms(make_records_df(*pages)).filter(
        "status = 'new'"
    )
    assert collect_as_dict(proposals_df, "key", "field") == {"Directors": "Director"}
