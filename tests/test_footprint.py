"""Shuffle and per-task memory usage of heavy jobs, measured from event logs on synthetic data."""

import json
from collections.abc import Callable
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from tablewash.analytics.audience import build_rater_profiles
from tablewash.analytics.linking import link_by_title
from tablewash.analytics.repairs import repair_films
from tablewash.operators.changes import row_differences
from tablewash.operators.overlap import nearest_by_overlap
from tablewash.plans import load, metadata, wiki
from tablewash.plans.refresh import PublishedFilms
from tablewash.sinks.folder_table import FolderTable
from tablewash.sources.dataset import METADATA_COLUMNS
from tablewash.storage import Folder, materialize
from tests.support import (
    film,
    make_df,
    page,
    make_records_df,
    rows_of,
    settings,
    write_files,
)


def max_broadcast_rows(events: list[dict]) -> int:
    """Return the row count of the largest broadcast in the event log."""
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    metric_ids = set()
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            metric_ids |= {
                m["accumulatorId"]
                for m in node["metrics"]
                if "output rows" in m["name"]
            }
    updates = (update for event in events for update in event.get("accumUpdates", []))
    return max(
        (rows for metric_id, rows in updates if metric_id in metric_ids), default=0
    )


@pytest.fixture
def footprint(spark, tmp_path_factory, monkeypatch):
    """Provide a function that runs a job without auto-broadcast and returns its rows and metrics."""
    monkeypatch.setattr("tablewash.operators.iteration.MAX_BROADCAST_BYTES", 0)
    jvm, sc = spark._jvm, spark._jsc.sc()

    def measure(job: Callable[[], DataFrame]) -> SimpleNamespace:
        log_dir = tmp_path_factory.mktemp("events")
        spark_conf = sc.getConf().set("spark.eventLog.compress", "false")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener_cls = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_cls(
            "job", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                result_df = materialize(job())
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        lines = (
            line
            for path in log_dir.rglob("events_*")
            for line in path.read_text().split("\n")
        )
        events = [json.loads(line) for line in lines if line]
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        return SimpleNamespace(
            rows=result_df,
            rows_read=sum(t["Input Metrics"]["Records Read"] for t in tasks),
            shuffled_bytes=sum(
                t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks
            ),
            task_rows=max(
                t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks
            ),
            task_bytes=max(t["Peak Execution Memory"] for t in tasks),
            broadcast_rows=max_broadcast_rows(events),
        )

    return measure


def make_ratings_df(num_rows: int, num_users: int, num_films: int) -> DataFrame:
    """Generate pseudo-random ratings, materialized as a single file."""
    return materialize(
        SparkSession.active()
        .range(num_rows, numPartitions=1)
        .selectExpr(
            f"pmod(xxhash64(id, 1), {num_users}) AS user_id",
            f"pmod(xxhash64(id, 2), {num_films}) AS movie_id",
            "(pmod(xxhash64(id, 3), 10) + 1) / 2 AS rating",
            "id * 600 AS rated_at",
        )
    )


def test_overlap_does_not_replicate_full_lists_of_heavy_users(footprint):
    ratings_df = make_ratings_df(30_000, 60, 10_000)
    run = footprint(
        lambda: nearest_by_overlap(ratings_df, "movie_id", "user_id", 10, 3, 30_000)
    )
    assert run.shuffled_bytes < 200 * 30_000


def test_overlap_prunes_pairs_outside_top_k_before_shuffle(footprint):
    ratings_df = make_ratings_df(40_000, 300, 1000)
    run = footprint(
        lambda: nearest_by_overlap(ratings_df, "movie_id", "user_id", 10, 3)
    )
    assert run.rows.count() == 10 * 1000
    assert run.shuffled_bytes < 120 * 40_000


def test_overlap_respects_broadcast_row_limit(footprint, monkeypatch):
    monkeypatch.setattr("tablewash.operators.overlap.MAX_BROADCAST_ROWS", 50)
    ratings_df = make_ratings_df(10_000, 500, 500)
    run = footprint(
        lambda: nearest_by_overlap(ratings_df, "movie_id", "user_id", 10, 3)
    )
    assert run.broadcast_rows == 50


def test_rater_profile_task_memory_does_not_grow_with_input(footprint, monkeypatch):
    monkeypatch.setattr("tablewash.concurrency.ROWS_PER_TASK", 50_000)
    ratings_dfs = (
        make_ratings_df(size, size // 50, 5000) for size in (100_000, 1_000_000)
    )
    small, large = (
        footprint(lambda input_df=df: build_rater_profiles(input_df))
        for df in ratings_dfs
    )
    assert large.task_bytes < 1.5 * max(small.task_bytes, 64 * 2**20)


def make_unlinked_sources(num_films: int) -> tuple[DataFrame, DataFrame]:
    """Build pages without an IMDb ID, plus metadata with matching titles and row numbers."""
    titles = [np.random.default_rng(seed).bytes(8).hex() for seed in range(num_films)]
    pages_df = make_records_df(
        *({"title": title, "year": 2000, "Director": "A. Vale"} for title in titles)
    )
    rows = [
        film(i, title=title, release_date="2000-01-01")
        for i, title in enumerate(titles, 1)
    ]
    return materialize(pages_df), materialize(make_df(rows, "film_metadata"))


def test_title_matching_sizes_tasks_by_exploded_row_count(footprint, monkeypatch):
    monkeypatch.setattr("tablewash.concurrency.ROWS_PER_TASK", 10_000)
    pages_df, metadata_df = make_unlinked_sources(1000)
    run = footprint(lambda: link_by_title(pages_df, metadata.catalog(metadata_df)))
    assert rows_of(run.rows) == [(i, i, 0, 0) for i in range(1, 1001)]
    assert run.task_rows < 15_000


def test_repair_films_links_all_pages_with_bounded_task_size(footprint, monkeypatch):
    monkeypatch.setattr("tablewash.concurrency.ROWS_PER_TASK", 10_000)
    pages_df, metadata_df = make_unlinked_sources(1000)
    run = footprint(lambda: repair_films(pages_df, metadata_df))
    assert rows_of(run.rows, "row_no", "change") == [
        (i, "added") for i in range(1, 1001)
    ]
    assert run.task_rows < 15_000


def test_repair_films_does_not_broadcast_all_films(spark, footprint):
    pages_df, metadata_df = make_unlinked_sources(20)
    head = film(30, overview="a")
    tail = {"row_no": 40, "adult": "b"}
    filler_df = spark.range(100, 20_000, numPartitions=2).selectExpr(
        "id AS row_no",
        "'False' AS adult",
        "string(id) AS id",
        "format_string('tt%07d', id) AS imdb_id",
        "sha2(string(id), 512) AS overview",
    )
    metadata_df = metadata_df.union(make_df([head, tail], "film_metadata"))
    metadata_df = materialize(
        metadata_df.unionByName(filler_df, allowMissingColumns=True)
    )
    pages_df = materialize(
        pages_df.union(make_records_df(page(30)).withColumn("record_no", lit(30)))
    )

    def job() -> DataFrame:
        # The full metadata table exceeds this threshold, but a narrow projection of it does not.
        with settings({"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            return materialize(repair_films(pages_df, metadata_df))

    run = footprint(job)
    added = [(i, "added", None) for i in range(1, 21)]
    assert rows_of(run.rows, "row_no", "change", "overview") == [
        *added,
        (30, "changed", "a\nb"),
    ]
    assert 0 < run.broadcast_rows < 100


def test_row_differences_by_day_skips_unchanged_days(footprint):
    actual_df = make_ratings_df(500_000, 50_000, 5000)
    expected_df = actual_df.filter("rated_at < 450000 * 600")
    day = floor(col("rated_at") / 86_400)
    by_day = footprint(lambda: row_differences(expected_df, actual_df, day))
    by_hash = footprint(lambda: row_differences(expected_df, actual_df))
    assert by_day.rows.count() == 50_000 and rows_of(by_day.rows) == rows_of(
        by_hash.rows
    )
    assert by_day.shuffled_bytes < 0.6 * by_hash.shuffled_bytes


def test_load_deduplication_shuffles_only_duplicate_pages(spark, footprint, tmp_path):
    urls = [np.random.default_rng(seed).bytes(250).hex() for seed in range(2000)]
    pages = [page(i, {"url": url}) for i, url in enumerate(urls)] + [
        page(7, {"url": "later"})
    ]
    metadata_df = make_df([film(7), film(8)], "film_metadata").select(*METADATA_COLUMNS)
    metadata_df.write.csv(str(tmp_path / "metadata"), header=True)
    wiki_path = write_files(tmp_path / "wiki", a=json.dumps(pages))
    inputs = load.Inputs(wiki_path, str(tmp_path / "metadata"), "")

    def read_films() -> DataFrame:
        return load.read_films(spark, inputs, load.LoadOptions())

    assert (
        footprint(lambda: read_films().select("kaggle_id")).shuffled_bytes < 100 * 2000
    )
    assert rows_of(read_films(), "kaggle_id", "wikipedia_url") == [
        (7, urls[7]),
        (8, urls[8]),
    ]


def test_eager_cleaning_matches_lazy_with_less_shuffle(footprint):
    pages = [
        page(i, {"url": np.random.default_rng(i).bytes(250).hex()}) for i in range(2000)
    ]
    without_id = [page(0, {"imdb_link": link}) for link in ("none", None)]
    pages_df = materialize(
        make_records_df(*pages, page(7), page(7), page(1999), *without_id)
    )
    lazy = footprint(lambda: wiki.clean_films(pages_df))
    eager = footprint(lambda: wiki.clean_films(pages_df, eager=True))
    assert eager.rows.count() == 2001 and rows_of(eager.rows) == rows_of(lazy.rows)
    assert eager.shuffled_bytes < 0.2 * lazy.shuffled_bytes


def test_tables_use_stronger_compression_unless_session_sets_codec(spark, tmp_path):
    ratings_df = make_ratings_df(100_000, 50_000, 500_000)
    default_table, snappy_table = (
        FolderTable(spark, str(tmp_path / name)) for name in ("compact", "chosen")
    )
    default_table.replace(ratings_df)
    with settings({"spark.sql.parquet.compression.codec": "snappy"}):
        snappy_table.replace(ratings_df)
    assert rows_of(default_table.read()) == rows_of(ratings_df)
    assert (
        Folder(spark, default_table.name).size()
        < 0.8 * Folder(spark, snappy_table.name).size()
    )


@pytest.fixture
def published(spark, tmp_path, monkeypatch):
    """Publish 2,000 unrated films to tables that store changes separately (merge-on-read)."""
    monkeypatch.setattr("tablewash.sinks.merged_table.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tablewash.sinks.merged_table.MAX_CHANGED_SHARE", 1000)
    table = PublishedFilms(spark, str(tmp_path))
    film_ids = range(2000)
    metadata_df = make_df(map(film, film_ids), "film_metadata")
    table.start(
        make_records_df(*map(page, film_ids)), metadata_df, make_df([], "ratings")
    )
    return table


def test_merge_ratings_scans_feed_twice_and_skips_films(spark, footprint, published):
    ratings_df = make_ratings_df(5000, 100, 20)
    feed_df = ratings_df.selectExpr(
        "*", "make_timestamp_ntz(2024, 1, 1, user_id % 9, 0, 0) AS received_at"
    )
    run = footprint(lambda: published.merge_ratings(feed_df) or spark.range(0))
    assert run.rows_read < 2 * 5000 + 2000
    counts = rows_of(
        published.read().filter("rating_4_0 > 0"), "kaggle_id", "rating_4_0"
    )
    assert counts == rows_of(
        ratings_df.filter("rating = 4").groupBy("movie_id").count()
    )


def test_scrape_and_metadata_merges_each_scan_catalog_once(spark, footprint, published):
    files_df = make_df([("a", json.dumps([page(5000)]))], "file string, text string")
    update = {**film(5000), "update_no": 1, "exported_at": datetime(2024, 1, 1)}
    updates_df = make_df([update], "metadata_updates")
    scrape_run = footprint(lambda: published.merge_scrape(files_df) or spark.range(0))
    metadata_run = footprint(
        lambda: published.merge_metadata(updates_df) or spark.range(0)
    )
    # Each merge also scans the 2,000 pages once.
    assert max(scrape_run.rows_read, metadata_run.rows_read) < 3 * 2000
    assert published.read().count() == 2001
