"""Input DataFrames shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.plans import films, metadata
from tablewash.sources.dataset import read_archived_files, read_wiki_records, read_table
from tablewash.sources.json_files import to_numbered_records, scan_json_arrays


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wiki pages to their matching metadata rows, keeping all columns from both."""
    raw_metadata = read_table(spark, data_dir, "film_metadata")
    return films.matched_pairs(read_wiki_records(spark, data_dir), raw_metadata)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first metadata row for each film, with all columns."""
    return metadata.catalog(read_table(spark, data_dir, "film_metadata"))


def read_new_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the incremental scrape, skipping malformed files."""
    scan = scan_json_arrays(read_archived_files(spark, data_dir, "wiki_files"))
    return to_numbered_records(scan.rows)
