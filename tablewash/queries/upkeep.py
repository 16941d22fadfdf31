"""Queries that validate a dataset's incremental updates and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablewash.operators.batches import split_by_arrival
from tablewash.operators.changes import changed_rows
from tablewash.operators.columns import union_labelled
from tablewash.plans import metadata, ratings, upkeep, wiki
from tablewash.plans.refresh import PublishedFilms
from tablewash.queries.inputs import read_catalog
from tablewash.sinks.folder_table import store, write_tables
from tablewash.sources.dataset import read_archived_files, read_wiki_records, read_table
from tablewash.storage import create_scratch_folder

# Number of batches a backlog is split into. Each batch is committed before the next one starts.
NUM_BATCHES = 3


def validate_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every metadata value that would fail a strict cast.

    Writes valid rows with typed columns, and quarantines invalid rows unchanged with their errors.
    """
    row_id_columns = {"film_metadata": "row_no", "metadata_updates": "update_no"}
    tables = {}
    for name in row_id_columns:
        raw_df = read_table(spark, data_dir, name)
        tables[name], tables[f"quarantine/{name}"] = metadata.split_invalid(raw_df)
    stored_tables = write_tables(tables, output)
    errors_by_table = {
        name: stored_tables[f"quarantine/{name}"].selectExpr(
            f"{id_col} AS source_no", "inline(faults)"
        )
        for name, id_col in row_id_columns.items()
    }
    return union_labelled("source_table", errors_by_table)


def validate_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected feed rows to separate tables, and count rows by day and verdict."""
    feed = read_table(spark, data_dir, "rating_feed")
    tables = {
        "rating_feed": ratings.valid_feed_rows(feed),
        "quarantine/rating_feed": ratings.rejected_feed_rows(feed),
    }
    valid_df, rejected_df = write_tables(tables, output).values()
    labeled_df = valid_df.withColumn("verdict", lit(ratings.VALID)).unionByName(
        rejected_df
    )
    return labeled_df.groupBy(ratings.received_on(), "verdict").agg(
        count("*").alias("row_count")
    )


def epoch_to_timestamp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings with timestamps, partitioned by year. Null years get their own partition."""
    timestamped_df = ratings.with_timestamps(read_table(spark, data_dir, "ratings"))
    # Rebalance to write a few large files per year and to split skewed years.
    return store(
        timestamped_df.hint("rebalance", "rated_year"),
        output,
        "ratings_by_year",
        ["rated_year"],
    )


def metadata_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes from later exports to the stored catalog and return it."""
    catalog = upkeep.CurrentCatalog(
        spark, output or create_scratch_folder(spark, "catalog")
    )
    catalog.start(read_table(spark, data_dir, "film_metadata"))
    updates = read_table(spark, data_dir, "metadata_updates")
    for batch in split_by_arrival(updates, "update_no", NUM_BATCHES):
        catalog.merge(batch)
    return catalog.read()


def catalog_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the net inserts, deletes and updates from later exports, with the changed columns."""
    before_df = read_catalog(spark, data_dir).select(
        "movie_id", *metadata.CATALOG_VALUE_COLUMNS
    )
    return changed_rows(before_df, metadata_upsert(spark, data_dir, output), "movie_id")


def metadata_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dated version history of each film's IMDb ID, title, budget and revenue."""
    history = upkeep.metadata_versions(
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "metadata_updates"),
    )
    return store(history, output, "metadata_history")


def wiki_merge_new_scrape(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new films from the later scrape into the stored table and return all scraped films."""
    films = upkeep.ScrapedFilms(spark, output or create_scratch_folder(spark, "scrape"))
    films.start(read_wiki_records(spark, data_dir))
    films.merge(read_archived_files(spark, data_dir, "wiki_files"))
    file_no = col("file").cast("bigint").alias("file_no")
    return films.read().select("imdb_id", file_no, "title", *wiki.PARSED_FIELDS)


def ratings_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table and return the latest rating per user and film."""
    latest_ratings = upkeep.LatestRatings(
        spark, output or create_scratch_folder(spark, "ratings")
    )
    latest_ratings.start(read_table(spark, data_dir, "ratings"))
    feed = read_table(spark, data_dir, "rating_feed")
    for batch in split_by_arrival(feed, "received_at", NUM_BATCHES):
        latest_ratings.merge(batch)
    return latest_ratings.read()


def rating_counts_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the feed to the stored rating counts without rescanning old ratings, and return them."""
    counts = upkeep.RatingDistributions(
        spark, output or create_scratch_folder(spark, "counts")
    )
    counts.start(read_table(spark, data_dir, "ratings"))
    feed = read_table(spark, data_dir, "rating_feed")
    for batch in split_by_arrival(feed, "received_at", NUM_BATCHES):
        counts.merge(batch)
    return counts.read()


def refresh_film_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the later scrape, exports and ratings into the film table in batches and return it."""
    table = PublishedFilms(spark, output or create_scratch_folder(spark, "films"))
    raw_metadata, ratings_df = (
        read_table(spark, data_dir, name) for name in ("film_metadata", "ratings")
    )
    table.start(read_wiki_records(spark, data_dir), raw_metadata, ratings_df)
    for merge, backlog, arrival_col in (
        (
            table.merge_scrape,
            read_archived_files(spark, data_dir, "wiki_files"),
            "file",
        ),
        (
            table.merge_metadata,
            read_table(spark, data_dir, "metadata_updates"),
            "update_no",
        ),
        (
            table.merge_ratings,
            read_table(spark, data_dir, "rating_feed"),
            "received_at",
        ),
    ):
        for batch in split_by_arrival(backlog, arrival_col, NUM_BATCHES):
            merge(batch)
    return table.read()
