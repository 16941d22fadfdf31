"""Rating log reports: trends, burst detection, rater profiles and film similarity."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    lit,
    nullif,
    sqrt,
    trunc,
    unix_date,
    var_samp,
    when,
)

from tablewash.concurrency import estimate_tasks_for_rows
from tablewash.functions.dates import (
    MAX_EPOCH_SECONDS,
    epoch_date,
    to_epoch_day,
    epoch_timestamp,
)
from tablewash.operators.history import join_as_of
from tablewash.operators.ordering import with_position
from tablewash.operators.overlap import nearest_by_overlap
from tablewash.plans.ratings import (
    COUNT_COLUMNS,
    RATING_SCALE,
    mean_rating,
    total_aggregates,
    valid_feed_rows,
    valid_ratings,
)
from tablewash.storage import materialize

# A burst is a day whose rating count reaches both a minimum and a multiple of the trailing mean.
BURST_MIN_RATINGS = 10
BURST_FACTOR = 10
BURST_LOOKBACK_DAYS = 28

# A film's mean has drifted if the change exceeds both thresholds, in stars and standard errors.
DRIFT_MIN_MEAN_DIFF = 0.25
DRIFT_STANDARD_ERRORS = 3
DRIFT_MIN_RATINGS = 10

FAN_RATINGS = (4.0, 4.5, 5.0)
MIN_SHARED_FANS = 3


def _aggregate_by_film_period(ratings_df: DataFrame, period: Column) -> DataFrame:
    """Pre-aggregate by film and period so per-film windows scan periods instead of raw ratings."""
    return (
        valid_ratings(ratings_df)
        .filter(col("rated_at").between(0, MAX_EPOCH_SECONDS))
        .groupBy("movie_id", period)
        .agg(*total_aggregates())
    )


def compute_monthly_trend(ratings_df: DataFrame) -> DataFrame:
    """Compute each film's monthly and cumulative rating count and mean."""
    month_start = trunc(epoch_date(col("rated_at")), "month")
    monthly_df = _aggregate_by_film_period(ratings_df, month_start.alias("month_start"))
    running_window = Window.partitionBy("movie_id").orderBy("month_start")
    running_count = F.sum("rating_count").over(running_window)
    return monthly_df.select(
        "movie_id",
        "month_start",
        "rating_count",
        mean_rating(),
        running_count.alias("running_count"),
        (F.sum("rating_sum").over(running_window) / running_count).alias(
            "running_mean"
        ),
    )


def _detect_daily_bursts(daily_df: DataFrame) -> DataFrame:
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-BURST_LOOKBACK_DAYS, -1)
    )
    count = col("rating_count")
    prior_count = col("prior_count")
    return daily_df.select(
        "movie_id",
        date_from_unix_date("day_no").alias("rated_on"),
        count,
        coalesce(F.sum(count).over(lookback_window), lit(0)).alias("prior_count"),
        mean_rating(),
    ).filter(
        (count >= BURST_MIN_RATINGS)
        & (count * BURST_LOOKBACK_DAYS >= prior_count * BURST_FACTOR)
    )


def rating_bursts(ratings_df: DataFrame) -> DataFrame:
    """Return the days on which a film's rating volume spiked relative to the lookback window."""
    return _detect_daily_bursts(
        _aggregate_by_film_period(
            ratings_df, to_epoch_day(col("rated_at")).alias("day_no")
        )
    )


def burst_impact(ratings_df: DataFrame) -> DataFrame:
    """Compute each affected film's mean with and without burst ratings from single-film users."""
    rated_at = col("rated_at")
    movie_id = col("movie_id")
    keys = ["movie_id", "day_no"]
    day_no = when(rated_at.between(0, MAX_EPOCH_SECONDS), to_epoch_day(rated_at))
    valid_df = valid_ratings(ratings_df).withColumn("day_no", day_no)
    daily_df = materialize(valid_df.groupBy(*keys).agg(*total_aggregates()))
    bursts_df = _detect_daily_bursts(daily_df.dropna()).select(
        movie_id, unix_date("rated_on"), lit(True)
    )
    burst_rating = when(col("is_burst"), col("rating"))
    suspect_df = (
        valid_df.join(materialize(bursts_df.toDF(*keys, "is_burst")), keys, "left")
        .groupBy("user_id")
        .agg(
            F.min(movie_id), F.max(movie_id), F.count(burst_rating), F.sum(burst_rating)
        )
        .toDF("user_id", "movie_id", "highest_id", "votes", "stars")
        .filter("movie_id = highest_id AND votes > 0")
        .groupBy(movie_id)
        .agg(F.sum("votes").alias("suspect_count"), F.sum("stars").alias("suspect_sum"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("rating_count", "rating_sum"))
    trusted_mean = expr(
        "try_divide(rating_sum - suspect_sum, rating_count - suspect_count)"
    )
    return suspect_df.join(
        daily_df.groupBy(movie_id).agg(*sum_exprs), "movie_id"
    ).select(
        movie_id,
        "rating_count",
        mean_rating(),
        "suspect_count",
        trusted_mean.alias("trusted_mean"),
    )


def rating_drift(ratings_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compare each film's mean rating in the log and the feed, and flag significant drift."""

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        count = F.count("*")
        stats_df = df.groupBy("movie_id").agg(
            count.alias(f"{prefix}_count"),
            avg("rating").alias(f"{prefix}_mean"),
            (var_samp("rating") / count).alias(f"{prefix}_noise"),
        )
        return stats_df.filter(col(f"{prefix}_count") >= DRIFT_MIN_RATINGS)

    joined_df = compute_stats(valid_ratings(ratings_df), "log").join(
        compute_stats(valid_feed_rows(feed_df), "feed"), "movie_id"
    )
    standard_error = sqrt(col("log_noise") + col("feed_noise"))
    threshold = greatest(
        DRIFT_STANDARD_ERRORS * standard_error, lit(DRIFT_MIN_MEAN_DIFF)
    )
    has_shifted = F.abs(col("feed_mean") - col("log_mean")) > threshold
    flagged_df = joined_df.withColumns(
        {"standard_error": standard_error, "has_shifted": has_shifted}
    )
    return flagged_df.drop("log_noise", "feed_noise")


def aggregate_ratings_by_version(
    versions_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Aggregate valid feed ratings by the film metadata version in effect at rating time."""
    keys = ["movie_id", "version_no"]
    versions_df = materialize(
        versions_df.select(*keys, "imdb_id", "title", "valid_from", "valid_to")
    )
    rated_ts = epoch_timestamp(col("rated_at")).alias("rated_ts")
    totals_df = (
        valid_feed_rows(feed_df).groupBy("movie_id", rated_ts).agg(*total_aggregates())
    )
    versioned_df = join_as_of(
        totals_df, versions_df.select(*keys, "valid_from"), "movie_id", "rated_ts"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("rating_count", "rating_sum"))
    return (
        versions_df.join(versioned_df.groupBy(*keys).agg(*sum_exprs), keys, "left")
        .fillna({"rating_count": 0})
        .select(*versions_df.columns, "rating_count", mean_rating())
    )


def ratings_before_release(catalog_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return films with valid ratings dated before release, with early and total rating counts.

    Timestamp 0 is a sentinel for unknown, so those ratings count as `undated_count`, not as early.
    """
    rating_date = epoch_date(nullif("rated_at", lit(0))).alias("rated_on")
    rated_on = col("rated_on")
    count = col("rating_count")
    return (
        _aggregate_by_film_period(ratings_df, rating_date)
        .join(catalog_df.select("movie_id", "release_date"), "movie_id")
        .groupBy("movie_id", "release_date")
        .agg(
            F.min(rated_on).alias("first_rated_on"),
            F.sum(when(rated_on < col("release_date"), count)).alias("early_count"),
            F.sum(when(rated_on.isNull(), count).otherwise(0)).alias("undated_count"),
            F.sum(count).alias("rating_count"),
        )
        .filter(col("early_count") > 0)
    )


def feed_lateness(feed_df: DataFrame) -> DataFrame:
    """Count valid feed rows by arrival delay in calendar days, with the cumulative share."""
    days_late = datediff(col("received_at").cast("date"), epoch_date(col("rated_at")))
    counts_df = valid_feed_rows(feed_df).groupBy(days_late.alias("days_late")).count()
    ranked_df = with_position(counts_df, ["days_late"], weight="count")
    cumulative_share = (col("position") + col("count")) / ranked_df.agg(
        F.sum("count")
    ).scalar()
    return ranked_df.select("days_late", "count", cumulative_share).toDF(
        "days_late", "row_count", "share_in"
    )


def build_rater_profiles(ratings_df: DataFrame) -> DataFrame:
    """Compute per-user rating statistics, deriving the exact median from a ten-bin histogram."""
    rating = col("rating")
    valid_df = valid_ratings(ratings_df)
    # The distinct count keeps aggregation state per user and film, so size partitions by row count.
    repartitioned_df = valid_df.repartition(
        estimate_tasks_for_rows(ratings_df.sparkSession, ratings_df.count()),
        "user_id",
        "movie_id",
    )
    user_stats_df = repartitioned_df.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        count_distinct("movie_id").alias("film_count"),
        avg(rating).alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        *(
            count_if(rating == value).alias(name)
            for value, name in COUNT_COLUMNS.items()
        ),
    )

    bin_counts = [col(name) for name in COUNT_COLUMNS.values()]
    total = col("rating_count")
    cumulative_counts = dict(zip(RATING_SCALE, accumulate(bin_counts)))
    lower_median = coalesce(
        *(when(n * 2 >= total, value) for value, n in cumulative_counts.items())
    )
    upper_median = coalesce(
        *(when(n * 2 > total, value) for value, n in cumulative_counts.items())
    )
    return user_stats_df.select(
        "user_id",
        "rating_count",
        "film_count",
        "mean_rating",
        ((lower_median + upper_median) / 2).alias("median_rating"),
        (bin_counts[0] + bin_counts[-1]).alias("extreme_count"),
        "first_rated_at",
        "last_rated_at",
    )


def find_similar_films(ratings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each film's `top_n` nearest neighbors by overlap in users who rated them highly."""
    fan_ratings_df = ratings_df.filter(col("rating").isin(*FAN_RATINGS))
    neighbors_df = nearest_by_overlap(
        fan_ratings_df, "movie_id", "user_id", top_n, MIN_SHARED_FANS
    )
    return neighbors_df.toDF(
        "movie_id", "place", "other_movie_id", "shared_fans", "similarity"
    )
