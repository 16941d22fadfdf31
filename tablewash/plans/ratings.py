"""Validation rules and per-film aggregations for ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_divide, when, year

from tablewash.functions.dates import epoch_timestamp
from tablewash.operators.counting import pivot_counts
from tablewash.operators.filters import is_untrue
from tablewash.sources.dataset import RATING_COLUMNS

RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))

# Count columns are named like rating_0_5 internally and rating_0.5 in the stored film table.
COUNT_COLUMNS = {value: f"rating_{value}".replace(".", "_") for value in RATING_SCALE}
STORED_COUNT_NAMES = {name: f"rating_{value}" for value, name in COUNT_COLUMNS.items()}

VALID = "valid"


def is_valid() -> Column:
    """Return true for rows with non-null user and movie IDs and a rating in `RATING_SCALE`."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return has_ids & col("rating").isin(*RATING_SCALE)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings without deduplicating them."""
    return ratings.filter(is_valid())


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Pivot to one row per film with a count column for each half-star rating."""
    return pivot_counts(ratings, "movie_id", "rating", "user_id", COUNT_COLUMNS)


def total_aggregates() -> list[Column]:
    """Return the `rating_count` and `rating_sum` aggregates, which are additive, unlike a mean."""
    return [count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")]


def film_totals(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate valid ratings per film with `total_aggregates`, for use in joins."""
    return valid_ratings(ratings).groupBy("movie_id").agg(*total_aggregates())


def mean_rating() -> Column:
    """Return `rating_sum` divided by `rating_count`, or null if there are no ratings."""
    return try_divide("rating_sum", "rating_count").alias("mean_rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid, timestamped rating per user and film. Ties keep the highest."""
    return (
        valid_ratings(ratings)
        .filter(col("rated_at").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(struct("rated_at", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at")
    )


def with_timestamps(ratings: DataFrame) -> DataFrame:
    """Replace the epoch seconds with `rated_ts` and `rated_year`, both null if out of range."""
    rated_ts = epoch_timestamp(col("rated_at"))
    return ratings.withColumns(
        {"rated_ts": rated_ts, "rated_year": year(rated_ts)}
    ).drop("rated_at")


def feed_validation_status() -> Column:
    """Return a live feed row's first validation error, or `VALID`. Late arrival is not an error."""
    rated_at = col("rated_at")
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in RATING_COLUMNS))
    has_valid_time = (rated_at >= 0) & (epoch_timestamp(rated_at) <= col("received_at"))
    return (
        when(is_incomplete, "missing_field")
        .when(~col("rating").isin(*RATING_SCALE), "off_scale")
        .when(is_untrue(has_valid_time), "bad_time")
        .otherwise(VALID)
    )


def valid_feed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the feed rows that pass validation."""
    return feed_df.filter(feed_validation_status() == VALID)


def rejected_feed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, with the reason in `verdict`."""
    return feed_df.withColumn("verdict", feed_validation_status()).filter(
        col("verdict") != VALID
    )


def received_on() -> Column:
    """Return the date on which a row was received."""
    return col("received_at").cast("date").alias("received_on")


def storage_summary(ratings: DataFrame) -> DataFrame:
    """Summarize a raw ratings table per `movie_id`, including null, for load validation."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("stored_rows"),
        count("user_id").alias("with_user"),
        count("rating").alias("with_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
