"""Data profiling queries on the raw inputs and matched pairs, used to justify the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewash.analytics import formats, quality
from tablewash.functions.cells import cell_list, as_string_array
from tablewash.operators import binning, counting, profile, quantiles
from tablewash.operators.columns import union_labelled
from tablewash.operators.joins import join_balanced
from tablewash.operators.records import key_profile
from tablewash.plans import metadata, wiki
from tablewash.queries.inputs import read_catalog, read_new_scrape, read_pairs
from tablewash.sources.dataset import (
    METADATA_COLUMNS,
    read_table_repartitioned,
    read_wiki_records,
    read_table,
)
from tablewash.storage import checkpoint


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    return quality.count_rows_by_stage(
        read_wiki_records(spark, data_dir),
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "ratings"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in every metadata and rating column."""
    profiles = {
        name: profile.null_profile(read_table(spark, data_dir, name).drop("row_no"))
        for name in ("film_metadata", "ratings")
    }
    return union_labelled("source_table", profiles).drop("data_type")


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metadata column's data type and null count after casting."""
    raw_metadata = read_table(spark, data_dir, "film_metadata").drop("row_no")
    return profile.null_profile(metadata.cast_columns(metadata.not_adult(raw_metadata)))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and value types of each key in the scraped records."""
    return key_profile(read_wiki_records(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each metadata column, with and without the corrupt rows."""
    raw_metadata = read_table_repartitioned(spark, data_dir, "film_metadata")
    row_filters = {"all": lit(True), "not_adult": metadata.is_not_adult()}
    return profile.infer_column_types(raw_metadata, METADATA_COLUMNS, row_filters)


def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money, date and duration strings that match each known format."""
    return formats.format_coverage(
        wiki.deduplicate_records(read_wiki_records(spark, data_dir))
    )


def text_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats observed in money, date and duration strings."""
    return formats.profile_text_formats(read_wiki_records(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the video flag and the matched films' original language."""
    video_rows = metadata.not_adult(
        read_table(spark, data_dir, "film_metadata")
    ).filter("video != ''")
    sources = {"video": video_rows, "original_language": read_pairs(spark, data_dir)}
    frequency_tables = {
        name: counting.value_counts(rows, name, count_nulls=True).selectExpr(
            "CAST(place AS int)", f"{name} AS cell_text", "row_count"
        )
        for name, rows in sources.items()
    }
    return union_labelled("column_name", frequency_tables)


def value_counts_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency table of the matched pages' language, treating each list as one value."""
    language = wiki.cell("Language")
    pages = wiki.filter_film_pages(read_wiki_records(spark, data_dir)).select(
        "record_no",
        "imdb_id",
        as_string_array(language).isNotNull().alias("is_list"),
        cell_list(language).alias("languages"),
    )
    metadata_rows = metadata.not_adult(read_table(spark, data_dir, "film_metadata"))
    pairs = wiki.first_per_film(pages).join(
        metadata_rows.groupBy("imdb_id").count(), "imdb_id"
    )
    return pairs.groupBy("is_list", "languages").agg(F.sum("count").alias("row_count"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw columns and record keys are constant across the matched films."""
    metadata_rows = read_table(spark, data_dir, "film_metadata").filter(
        metadata.is_not_adult()
    )
    deduplicated = wiki.deduplicate_records(read_wiki_records(spark, data_dir))
    pages = checkpoint(
        deduplicated.join(
            metadata_rows.select("imdb_id").distinct(), "imdb_id", "left_semi"
        )
    )
    metadata_rows = join_balanced(metadata_rows, pages, ["imdb_id"], "left_semi")
    profiles = {
        "film_metadata": profile.constant_columns(metadata_rows, METADATA_COLUMNS),
        "wiki_records": profile.constant_keys(pages),
    }
    return union_labelled("source_table", profiles)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all ratings."""
    summary = quantiles.describe_numeric(
        read_table(spark, data_dir, "ratings"), ["rating"]
    )
    return summary.drop("column_name").withColumnsRenamed(
        {
            "count": "rating_count",
            **{stat: f"{stat}_rating" for stat in ("mean", "stddev", "min", "max")},
        }
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all ratings with ten equal-width bins."""
    return binning.histogram(read_table(spark, data_dir, "ratings"), "rating")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms comparing the two sources' runtimes, budgets, revenues and dates."""
    points = quality.build_comparison_points(read_pairs(spark, data_dir))
    return binning.pair_density(points, "comparison", "x", "y")


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and agreement for each measure that both sources provide."""
    return quality.compute_source_agreement(read_pairs(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join keys that are unmatched or cause fan-out in the two joins."""
    return quality.join_coverage(
        read_wiki_records(spark, data_dir),
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "ratings"),
    )


def rating_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both sources' scores to check that rating and metadata IDs refer to the same films."""
    rating_log = read_table(spark, data_dir, "ratings")
    return quality.rating_vote_agreement(read_catalog(spark, data_dir), rating_log)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys that were added, dropped or changed type in the incremental scrape."""
    return formats.schema_drift(
        read_wiki_records(spark, data_dir), read_new_scrape(spark, data_dir)
    )
