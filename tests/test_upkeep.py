"""Tests that merges are idempotent, independent of batching and order, and recover from failure."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from tablewash.plans import upkeep
from tablewash.plans.refresh import PublishedFilms
from tablewash.sinks.merged_table import MergedTable
from tests.support import collect_as_dict, film, make_df, page, make_records_df, rows_of


def make_timestamp(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_export_regardless_of_order(spark, tmp_path, order):
    def make_update(update_no: int, hour: int, row: dict) -> dict:
        return {**row, "update_no": update_no, "exported_at": make_timestamp(hour)}

    batches = [
        [
            make_update(1, 5, film(1, title="New")),
            make_update(2, 5, film(2, adult="True")),
        ],
        [
            make_update(3, 1, film(1, title="Late")),
            make_update(4, 1, film(2)),
            make_update(5, 1, film(4)),
        ],
    ]
    batches[0].append(make_update(6, 9, film(3, budget="lots")))
    catalog = upkeep.CurrentCatalog(spark, str(tmp_path))
    for batch_no in order:
        catalog.start(
            make_df([film(n, title="Old") for n in (1, 2, 3)], "film_metadata")
        )
        catalog.merge(make_df(batches[batch_no], "metadata_updates"))
    assert rows_of(catalog.read(), "movie_id", "title", "update_no", "outcome") == [
        (1, "New", 1, "updated"),
        (3, "Old", None, "untouched"),
        (4, None, 5, "inserted"),
    ]
    assert rows_of(catalog.quarantine.read(), "update_no", "reason") == [
        (6, "unreadable_value")
    ]


def test_later_scrape_only_inserts_new_films(spark, tmp_path):
    films = upkeep.ScrapedFilms(spark, str(tmp_path))
    films.start(
        make_records_df(
            page(1, {"title": "First"}), {"Director": "D", "imdb_link": None}
        )
    )
    for file_no in (1, 2, 2):
        pages = [
            page(number, {"title": f"From {file_no}"}) for number in (1, 2, file_no + 1)
        ]
        films.merge(
            make_df([(file_no, json.dumps(pages)), (9, "[")], "file int, text string")
        )
    assert collect_as_dict(films.read(), "title", "file") == {
        "First": None,
        "From 1": "1",
        "From 2": "2",
    }
    assert films.quarantine.count() == 1


def test_late_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    latest_ratings = upkeep.LatestRatings(spark, str(tmp_path))
    latest_ratings.start(
        make_df([(1, 1, 2.0, 50), (1, 2, 2.0, 50), (1, 3, 2.0, None)], "ratings")
    )
    rows = [
        (1, 1, 5.0, 49),
        (1, 2, 3.0, 50),
        (1, 2, 7.0, 60),
        (2, 1, 1.0, 1),
        (1, 1, 4.0, 2**40),
    ]
    feed_df = make_df([(*row, make_timestamp(0)) for row in rows], "rating_feed")
    with pytest.raises(Exception, match="disk full"):
        latest_ratings.merge(feed_df.filter(raise_error("disk full").isNull()))
    assert latest_ratings.read().count() == 2
    latest_ratings.merge(feed_df)
    latest_ratings.merge(feed_df)
    assert rows_of(latest_ratings.read()) == [
        (1, 1, 2.0, 50),
        (1, 2, 3.0, 50),
        (2, 1, 1.0, 1),
    ]


def test_each_delivery_is_counted_once_regardless_of_batching(
    spark, tmp_path, monkeypatch
):
    def make_deliveries_df(*hours: int):
        return make_df(
            [(1, n, 4.0, 0, make_timestamp(hour)) for hour in hours for n in (1, 2)],
            "rating_feed",
        )

    def fail_merge(*_):
        raise OSError("stopped before the commit")

    counts = upkeep.RatingDistributions(spark, str(tmp_path))
    counts.start(make_df([(1, 1, 4.0, 0)], "ratings"))
    counts.merge(make_deliveries_df(1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergedTable, "merge", fail_merge)
        counts.merge(make_deliveries_df(3))
    assert rows_of(counts.applied_deliveries()) == [
        (make_timestamp(1),),
        (make_timestamp(2),),
    ]

    restarted = upkeep.RatingDistributions(spark, str(tmp_path))
    restarted.merge(make_deliveries_df(2, 3))
    restarted.merge(make_deliveries_df(1, 2, 3))
    assert rows_of(restarted.read(), "movie_id", "rating_4_0") == [(1, 4), (2, 3)]


def test_published_films_reflect_updates_from_all_three_sources(
    spark, tmp_path, monkeypatch
):
    def read_published_rows() -> list[tuple]:
        return rows_of(table.read(), "kaggle_id", "imdb_id", "starring", "rating_4_0")

    def fail_build(*_) -> None:
        raise OSError("killed")

    table = PublishedFilms(spark, str(tmp_path))
    table.start(
        make_records_df(page(1, {"Starring": "B. Moss"}), page(2), page(4)),
        make_df([film(n) for n in (1, 2, 3)], "film_metadata"),
        make_df([(1, 3, 4.0, 0)], "ratings"),
    )
    initial_rows = read_published_rows()
    changes = enumerate([film(1, imdb_id="tt0000004"), film(2, adult="True")])
    updates = [
        {**row, "update_no": i, "exported_at": make_timestamp(1)} for i, row in changes
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(table, "_build", fail_build)
        table.merge_metadata(make_df(updates, "metadata_updates"))
    assert (
        read_published_rows()
        == initial_rows
        == [(1, "tt0000001", ["B. Moss"], 0), (2, "tt0000002", None, 0)]
    )

    feed_df = make_df([(2, 3, 4.0, 0, make_timestamp(1))], "rating_feed")
    table.merge_ratings(feed_df)
    table.merge_metadata(make_df(updates, "metadata_updates"))
    table.merge_scrape(
        make_df([("a", json.dumps([page(3)]))], "file string, text string")
    )
    table.merge_ratings(feed_df)
    assert read_published_rows() == [
        (1, "tt0000004", None, 0),
        (3, "tt0000003", None, 2),
    ]


@pytest.mark.parametrize("changed_share", [0, 1000], ids=["folded in", "kept beside"])
def test_invalid_or_unmatched_ratings_do_not_delete_or_restore_films(
    spark, tmp_path, monkeypatch, changed_share
):
    def read_published_rows() -> list[tuple]:
        return rows_of(table.read(), "kaggle_id", "title", "rating_4_0", "rating_1_0")

    def merge_export(hour: int, row: dict) -> None:
        update = {**row, "update_no": hour, "exported_at": make_timestamp(hour)}
        table.merge_metadata(
            make_df([update, update, {**update, "id": None}], "metadata_updates")
        )

    def merge_ratings(hour: int, *rows: tuple) -> None:
        table.merge_ratings(
            make_df([(*row, 0, make_timestamp(hour)) for row in rows], "rating_feed")
        )

    monkeypatch.setattr("tablewash.sinks.merged_table.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tablewash.sinks.merged_table.MAX_CHANGED_SHARE", changed_share)
    table = PublishedFilms(spark, str(tmp_path))
    table.start(
        make_records_df(page(1), page(2)),
        make_df([film(n, title="Old") for n in (1, 2, 3)], "film_metadata"),
        make_df([(1, 1, 1.0, 0)], "ratings"),
    )
    merge_export(1, film(2, adult="True"))
    invalid_ratings = [(None, 1, 4.0), (1, None, 4.0), (1, 1, None), (1, 1, 7.0)]
    merge_ratings(
        1,
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 2, 4.0),
        (1, 3, 4.0),
        (1, 9, 4.0),
        *invalid_ratings,
    )
    merge_ratings(2, (1, None, 4.0))
    merge_ratings(3)
    assert read_published_rows() == [(1, "Old", 2, 1)]
    assert rows_of(table.counts.applied_deliveries()) == [
        (make_timestamp(1),),
        (make_timestamp(2),),
    ]

    merge_export(2, film(2))
    texts = [("a", json.dumps([page(3), page(3)])), ("b", None)]
    table.merge_scrape(make_df(texts, "file string, text string"))
    merge_ratings(4, (2, 2, 1.0))
    merge_ratings(4, (2, 2, 1.0))
    assert read_published_rows() == [
        (1, "Old", 2, 1),
        (2, None, 1, 1),
        (3, "Old", 1, 0),
    ]
