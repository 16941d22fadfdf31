"""Audit queries that validate the cleaning rules' assumptions and report the data they discard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewash.analytics import (
    assumptions,
    audience,
    formats,
    linking,
    people,
    quality,
    repairs,
)
from tablewash.functions.conversions import to_integer
from tablewash.operators import dedup
from tablewash.plans import metadata, wiki
from tablewash.queries.inputs import read_catalog, read_pairs
from tablewash.sources.dataset import read_wiki_records, read_table


def check_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three sources against the data quality expectations that the load relies on."""
    return assumptions.check_expectations(
        read_wiki_records(spark, data_dir),
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "ratings"),
    )


def recover_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts and running times that the load misses or misparses, with corrected values."""
    return formats.find_misparsed_measures(
        wiki.deduplicate_records(read_wiki_records(spark, data_dir))
    )


def recover_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover full release dates where the load drops the day or month, such as 'July 4, 1996'."""
    return formats.find_misparsed_dates(
        wiki.deduplicate_records(read_wiki_records(spark, data_dir))
    )


def metadata_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where a film's duplicate metadata rows conflict, so keeping the first loses data."""
    rows = metadata.not_adult(read_table(spark, data_dir, "film_metadata"))
    keyed_rows = rows.withColumn("movie_id", to_integer(col("id"))).drop("id")
    return dedup.find_conflicts(keyed_rows, "movie_id", "row_no")


def fill_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing values in each film's first page from its later duplicate pages."""
    return repairs.backfill_pages(
        wiki.filter_film_pages(read_wiki_records(spark, data_dir))
    )


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited names that differ only in case or Unicode form, with their most common spelling."""
    return people.find_name_variants(
        people.extract_film_credits(
            wiki.clean_films(read_wiki_records(spark, data_dir))
        )
    )


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films rated before their release, which suggests an incorrect date or movie ID."""
    rating_log = read_table(spark, data_dir, "ratings")
    return audience.ratings_before_release(read_catalog(spark, data_dir), rating_log)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rating feed latency in days, to help choose a watermark for late-arriving data."""
    return audience.feed_lateness(read_table(spark, data_dir, "rating_feed"))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runtime, budget and revenue outliers within each decade, by source."""
    return quality.measure_outliers(read_pairs(spark, data_dir))


def duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films listed under multiple movie IDs in the catalog, and the canonical ID to keep."""
    rating_log = read_table(spark, data_dir, "ratings")
    return linking.find_duplicate_films(read_catalog(spark, data_dir), rating_log)


def repaired_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film table, repairing split rows, missing links, misparsed text and missing values."""
    raw_metadata = read_table(spark, data_dir, "film_metadata")
    return repairs.repair_films(read_wiki_records(spark, data_dir), raw_metadata)
