"""Tests that streaming jobs recover from a crash between writing a batch and checkpointing it."""

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablewash.cli import main
from tablewash.plans.metadata import catalog
from tablewash.streaming import activity, ingest
from tests.support import film, make_df, page, rows_of, write_files, write_parquet

SECONDS_PER_DAY = 86_400
HEADER = "userId,movieId,rating,timestamp\n"


def make_timestamp(hours: int, seconds: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(hours=hours, seconds=seconds)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run_with_crash(tmp_path, monkeypatch):
    """Run a job on two input batches, crash it right after it writes the second, then restart it."""
    input_dir = tmp_path / "inbox"

    def inject_crash(write_batch):
        def write_then_crash(batch_df, label):
            write_batch(batch_df, label)
            raise OSError("killed")

        return write_then_crash

    def run(job, first_batch, second_batch, table="rating_feed", compact=False):
        def write_input(batch_no, batch):
            if isinstance(batch, dict):
                write_files(input_dir, **batch)
            else:
                write_parquet(input_dir / f"{batch_no}.parquet", batch, table)

        write_input(1, first_batch)
        job.run(str(input_dir))
        write_input(2, second_batch)
        flows = {
            name: (stream, inject_crash(write))
            for name, (stream, write) in job.flows(str(input_dir)).items()
        }
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(job, "flows", lambda _: flows)
            job.run(str(input_dir))
        if compact:
            job.compact()
        job.run(str(input_dir))
        return job.read()

    return run


def test_files_are_deduplicated_by_content(spark, folder, run_with_crash):
    job = ingest.RatingFileLoader(spark, folder)
    text = f"{HEADER}1,1,4,1\n1,1,4,1\n"
    second = {
        "resent": text,
        "new": f"{HEADER}2,1,3,2\nguest,1,3,2",
        "headless": "1,1,1,1",
    }
    ratings_df = run_with_crash(job, {"a": text, "copy": text}, second)
    assert rows_of(ratings_df) == [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (2, 1, 3.0, 2)]
    assert rows_of(job.quarantine.read(), "reason") == [
        ("not_a_number",),
        ("wrong_header",),
    ]


def test_duplicates_are_dropped_regardless_of_lateness(spark, folder, run_with_crash):
    job = ingest.FeedDeduplicator(spark, folder)
    years_later = make_timestamp(50_000)
    first = [(1, 1, 4.0, 5, make_timestamp(1))] * 2
    second = [
        (1, 1, 4.0, 5, years_later),
        (1, 1, 3.0, 5, years_later),
        (1, 1, 9.0, 5, make_timestamp(2)),
    ]
    assert rows_of(run_with_crash(job, first, second)) == [
        (1, 1, 3.0, 5),
        (1, 1, 4.0, 5),
    ]
    assert rows_of(job.quarantine.read(), "verdict") == [("off_scale",)]


def test_compaction_after_crash_does_not_duplicate_rows(spark, folder, run_with_crash):
    job = ingest.FeedDeduplicator(spark, folder)
    old = (1, 1, 4.0, 5)
    new = (2, 1, 1.0, 9 * SECONDS_PER_DAY)
    second = [
        (*old, make_timestamp(300)),
        (*new, make_timestamp(300)),
        (1, 1, 9.0, 5, make_timestamp(300)),
    ]
    assert rows_of(
        run_with_crash(job, [(*old, make_timestamp(1))], second, compact=True)
    ) == [old, new]
    assert job.quarantine.count() == 1
    for table in job.appended_tables:
        assert [segment.label for segment in table.segments()] == ["batch_000000001"]


def test_duplicate_file_is_skipped_after_cli_compaction(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    first = f"{HEADER}1,1,4,1"
    second = f"{HEADER}2,1,3,2"
    for files, options in (
        ({"a": first}, []),
        ({"b": second}, []),
        ({"c": first}, ["--compact"]),
    ):
        assert (
            main(
                [
                    "stream",
                    "rating-files",
                    write_files(input_dir, **files),
                    folder,
                    *options,
                ]
            )
            == 0
        )

    job = ingest.RatingFileLoader(spark, folder)
    assert rows_of(job.read()) == [(1, 1, 4.0, 1), (2, 1, 3.0, 2)]
    assert {len(table.segments()) for table in job.appended_tables} == {2}


def test_earliest_page_is_kept_when_it_arrives_late(spark, folder, run_with_crash):
    first = [
        (5, json.dumps(page(1, {"title": "Later", "Budget": "$1 million"}))),
        (6, "[]"),
    ]
    second = [(2, json.dumps(page(1, {"title": "Earlier"}))), (7, json.dumps(page(2)))]
    films_df = run_with_crash(
        ingest.PageCleaner(spark, folder), first, second, "wiki_records"
    )
    assert rows_of(films_df, "record_no", "title", "budget", "sightings") == [
        (2, "Earlier", None, 2),
        (7, None, None, 1),
    ]


def test_live_rating_counts(spark, folder, run_with_crash):
    first = [(1, 1, 4.0, None, make_timestamp(1)), (None, 2, 4.0, 1, make_timestamp(1))]
    second = [(1, 1, 4.0, None, make_timestamp(2)), (1, 3, 3.7, 1, make_timestamp(2))]
    counts_df = run_with_crash(activity.LiveRatingCounts(spark, folder), first, second)
    assert rows_of(counts_df, "movie_id", "rating_4_0") == [(1, 2), (2, 0)]


def test_daily_window_allows_exactly_two_days_of_lateness(
    spark, folder, run_with_crash
):
    job = activity.DailyActivity(spark, folder)
    first = [
        (1, 1, 4.0, 0, make_timestamp(1)),
        (1, 2, 1.0, 3 * SECONDS_PER_DAY, make_timestamp(72)),
    ]
    second = [
        (2, 1, 2.0, SECONDS_PER_DAY - 1, make_timestamp(72)),
        (3, 1, 5.0, 0, make_timestamp(72, 1)),
        (3, 3, 5.0, 0, make_timestamp(99)),
    ]
    assert rows_of(run_with_crash(job, first, second)) == [
        (1, date(1970, 1, 1), 2, 1, 3.0),
        (2, date(1970, 1, 4), 1, 0, 1.0),
        (3, date(1970, 1, 1), 0, 1, None),
    ]
    assert job.late_rows.count() == 2


def test_out_of_order_delivery_is_counted(spark, folder, run_with_crash):
    newer = [(1, 1, 4.0, 30 * SECONDS_PER_DAY, make_timestamp(720))]
    older = [(1, 1, 2.0, 0, make_timestamp(1))]
    assert rows_of(
        run_with_crash(activity.DailyActivity(spark, folder), newer, older)
    ) == [
        (1, date(1970, 1, 1), 1, 0, 2.0),
        (1, date(1970, 1, 31), 1, 0, 4.0),
    ]


def test_backfilled_file_with_old_mtime_is_processed_once(spark, folder, tmp_path):
    job = activity.LiveRatingCounts(spark, folder)
    input_dir = tmp_path / "inbox"
    for name, age_seconds in (("today", 0), ("backfill", 30 * SECONDS_PER_DAY)):
        write_parquet(
            input_dir / name, [(1, 1, 4.0, 0, make_timestamp(1))], "rating_feed"
        )
        os.utime(input_dir / name, (0, input_dir.stat().st_mtime - age_seconds))
        job.run(str(input_dir))
    job.run(str(input_dir))
    assert rows_of(job.read(), "rating_4_0") == [(2,)]


def test_language_volume_distinguishes_unmatched_films_from_null_language(
    spark, folder, run_with_crash
):
    films_df = catalog(
        make_df([film(1, original_language="en"), film(2)], "film_metadata")
    )
    first, second = (
        [(1, n, rating, 0, make_timestamp(1)) for n in (1, 2, 3)]
        for rating in (4.0, 2.0)
    )
    volume_df = run_with_crash(
        activity.LanguageVolume(spark, folder, films_df), first, second
    )
    assert rows_of(volume_df.drop("received_on")) == [
        (False, None, 2, 3.0),
        (True, None, 2, 3.0),
        (True, "en", 2, 3.0),
    ]


def test_late_rating_merges_two_sessions(spark, folder, run_with_crash):
    first = [
        (1, 1, 4.0, rated_at, make_timestamp(9)) for rated_at in (0, 3600, 5401)
    ] + [(2, 1, 1.0, 7, make_timestamp(9))]
    late = [(1, 1, 1.0, 1800, make_timestamp(99))]
    sessions_df = run_with_crash(activity.RatingSessions(spark, folder), first, late)
    assert rows_of(sessions_df) == [
        (1, 0, 3600, 3, 3.0),
        (1, 5401, 5401, 1, 4.0),
        (2, 7, 7, 1, 1.0),
    ]
