"""Queries that preview the inputs and list rows that need manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tablewash.analytics import formats, linking
from tablewash.functions.cells import cell_kind, cell_text, as_string_array
from tablewash.operators import filters, ordering
from tablewash.operators.joins import join_balanced
from tablewash.plans import films, metadata, wiki
from tablewash.queries.inputs import read_catalog, read_pairs
from tablewash.sources.dataset import read_wiki_records, read_table

PREVIEW_ROWS = 5
SLICE_START = 3600


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the metadata file."""
    return ordering.head_rows(
        read_table(spark, data_dir, "film_metadata"), "row_no", PREVIEW_ROWS
    )


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last records of the scrape."""
    records = read_table(spark, data_dir, "wiki_records")
    return ordering.tail_rows(records, "record_no", PREVIEW_ROWS)


def slice_rows(
    spark: SparkSession, data_dir: str, start: int = SLICE_START
) -> DataFrame:
    """Preview scraped records from offset `start` or from the midpoint, whichever comes first."""
    records = read_table(spark, data_dir, "wiki_records")
    start = min(start, records.count() // 2)
    rows = ordering.slice_rows(records, "record_no", start, start + PREVIEW_ROWS)
    return rows.selectExpr("position AS place", "record_no", "record_json")


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films whose scraped release date is missing or unparseable."""
    missing_dates = filters.filter_nulls(
        read_pairs(spark, data_dir), "release_date_wiki"
    )
    return missing_dates.select(
        "row_no", "record_no", "imdb_id", "title_kaggle", "release_date_kaggle"
    )


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows with a blank title, flagging those that match a wiki page."""
    rows = metadata.not_adult(read_table(spark, data_dir, "film_metadata"))
    blank_titles = filters.filter_blank(rows, "title").select("row_no", "imdb_id")
    pages = wiki.clean_films(read_wiki_records(spark, data_dir))
    return join_balanced(blank_titles, pages, ["imdb_id"], "left").selectExpr(
        "row_no",
        "imdb_id",
        "record_no IS NOT NULL AS is_matched",
        "title AS title_wiki",
    )


def filter_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrupt metadata rows, identified by an invalid `adult` flag."""
    raw_metadata = read_table(spark, data_dir, "film_metadata")
    return filters.filter_out_of_domain(raw_metadata, "adult", metadata.FLAG_VALUES)


def filter_non_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box office cells that hold lists or other non-string values."""
    records = read_wiki_records(spark, data_dir)
    pages = wiki.filter_film_pages(records).withColumn("cell", wiki.cell("Box office"))
    cell = col("cell")
    return filters.filter_non_string(wiki.first_per_film(pages), "cell").select(
        "record_no",
        cell_kind(cell).alias("kind"),
        array_size(as_string_array(cell)).alias("element_count"),
        cell_text(cell).alias("cell_text"),
    )


def filter_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money, date and duration strings that match no known format."""
    return formats.find_unmatched_texts(
        wiki.deduplicate_records(read_wiki_records(spark, data_dir))
    )


def filter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films whose title differs between the two sources."""
    title_columns = ("title_wiki", "title_kaggle")
    mismatches = filters.filter_mismatch(read_pairs(spark, data_dir), *title_columns)
    return mismatches.select("row_no", "imdb_id", *title_columns)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false matches: films that are recent in the scrape but decades older in the metadata."""
    conflicts = read_pairs(spark, data_dir).filter(films.dates_conflict())
    detail_columns = (
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
    )
    return conflicts.select("row_no", "record_no", "imdb_id", *detail_columns)


def repair_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble metadata rows that were split in two by an embedded line break."""
    return metadata.repair_split_rows(read_table(spark, data_dir, "film_metadata"))


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each page without an IMDb ID to the catalog film with the closest title and year."""
    return linking.link_by_title(
        read_wiki_records(spark, data_dir), read_catalog(spark, data_dir)
    )
