"""Pre-load data quality checks on the source data.

Cleaning drops or nulls out unusable values, so an upstream format change would cause silent data
loss in the film table instead of failing the load. Tolerances allow for the usual rate of bad data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from tablewash.functions.cells import is_non_null
from tablewash.operators.columns import union_labelled
from tablewash.operators.expectations import Expectation, check
from tablewash.operators.filters import is_true
from tablewash.plans import films, metadata, ratings, wiki


def _validate_pages(records_df: DataFrame) -> DataFrame:
    is_film = col("is_film")
    pages_df = records_df.withColumn("imdb_id", wiki.title_id()).select(
        *wiki.typed_columns(),
        "record",
        wiki.rejection_reason().isNull().alias("is_film"),
    )
    parse_expectations = []
    for name, field in wiki.PARSED_FIELDS.items():
        # An unparseable running time becomes 0; any other unparseable text becomes null.
        is_parsed = col(name) > 0 if name == "running_time" else col(name).isNotNull()
        condition = when(is_film & is_non_null(wiki.cell(field)), is_parsed)
        parse_expectations.append(Expectation(f"{name}_is_readable", condition, 0.15))
    return check(
        pages_df,
        Expectation("record_is_an_object", col("record").isNotNull(), 0.001),
        Expectation("record_is_a_film", is_film, 0.2),
        Expectation(
            "film_has_a_title_id", when(is_film, col("imdb_id").isNotNull()), 0.05
        ),
        *parse_expectations,
    )


def _validate_metadata(raw_metadata_df: DataFrame) -> DataFrame:
    is_not_adult = metadata.is_not_adult()
    return check(
        raw_metadata_df,
        Expectation(
            "adult_is_a_flag", is_true(col("adult").isin(*metadata.FLAG_VALUES)), 0.02
        ),
        Expectation(
            "strict_columns_convert", when(is_not_adult, ~metadata.is_invalid()), 0.0
        ),
        Expectation(
            "film_has_a_title", when(is_not_adult, is_true(col("title") != "")), 0.02
        ),
    )


def _validate_joined_films(pairs_df: DataFrame) -> DataFrame:
    year_diff = F.abs(year("release_date_wiki") - year("release_date_kaggle"))
    return check(pairs_df, Expectation("release_years_agree", year_diff <= 1, 0.05))


def _validate_rated_films(
    ratings_df: DataFrame, raw_metadata_df: DataFrame
) -> DataFrame:
    catalog_df = metadata.catalog_rows(raw_metadata_df).selectExpr(
        "movie_id", "true AS is_listed"
    )
    rated_df = (
        ratings_df.select("movie_id")
        .dropna()
        .distinct()
        .join(catalog_df.distinct(), "movie_id", "left")
    )
    return check(
        rated_df, Expectation("rated_film_is_listed", is_true(col("is_listed")), 0.1)
    )


def check_expectations(
    records_df: DataFrame, raw_metadata_df: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Return one row per `subject` and expectation with its failure count and pass/fail status."""
    results = {
        "scrape": _validate_pages(records_df),
        "metadata": _validate_metadata(raw_metadata_df),
        "matches": _validate_joined_films(
            films.matched_pairs(records_df, raw_metadata_df)
        ),
        "ratings": check(
            ratings_df,
            Expectation("rating_is_valid", is_true(ratings.is_valid()), 0.01),
        ),
        "rated_films": _validate_rated_films(ratings_df, raw_metadata_df),
    }
    return union_labelled("subject", results)
