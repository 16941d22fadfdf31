"""Reports on films by genre and decade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    posexplode_outer,
    when,
)

from tablewash.functions.dates import to_decade
from tablewash.operators.dedup import top_per_group
from tablewash.operators.quantiles import exact_quantiles
from tablewash.plans import films, metadata, ratings
from tablewash.storage import checkpoint

# Bayesian average prior: the number of pseudo-ratings at the global mean added to each film.
PRIOR_RATING_COUNT = 25


def genre_decade_ratings(catalog_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Aggregate films and ratings by genre and decade, with subtotals and a grand total.

    Totals across genres use only each film's first genre row to avoid double counting.
    """
    exploded_df = catalog_df.join(
        ratings.film_totals(ratings_df), "movie_id", "left"
    ).select(
        posexplode_outer(metadata.genre_names()).alias("genre_no", "genre"),
        to_decade(col("release_date")).alias("decade"),
        lit(1).alias("film_count"),
        coalesce("rating_count", lit(0)).alias("rating_count"),
        "rating_sum",
    )
    by_genre = grouping("genre") == 0
    by_decade = grouping("decade") == 0
    is_first_genre = coalesce("genre_no", lit(0)) == 0

    def sum_metric(name: str) -> Column:
        deduplicated_sum = F.sum(when(is_first_genre, col(name)))
        return when(by_genre, F.sum(name)).otherwise(deduplicated_sum).alias(name)

    grain = (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
        .otherwise("total")
    )
    return (
        exploded_df.cube("genre", "decade")
        .agg(
            grain.alias("grain"),
            *map(sum_metric, ("film_count", "rating_count", "rating_sum"))
        )
        .select(
            "grain",
            "genre",
            "decade",
            "film_count",
            "rating_count",
            ratings.mean_rating(),
        )
    )


def top_films_by_genre(
    catalog_df: DataFrame, ratings_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each genre's `top_n` films by Bayesian average, shrunk toward the global mean."""
    totals_df = checkpoint(ratings.film_totals(ratings_df))
    global_mean = totals_df.agg(F.sum("rating_sum") / F.sum("rating_count")).scalar()
    smoothed_sum = col("rating_sum") + PRIOR_RATING_COUNT * global_mean
    score = smoothed_sum / (col("rating_count") + PRIOR_RATING_COUNT)
    genre = explode(metadata.genre_names()).alias("genre")
    scored_df = catalog_df.join(
        totals_df.withColumn("score", score), "movie_id"
    ).select(genre, "movie_id", "title", "rating_count", "score")
    top_films_df = top_per_group(
        scored_df, ["genre"], [desc("score"), "movie_id"], top_n
    )
    return top_films_df.select(
        "genre", "place", "movie_id", "title", "rating_count", "score"
    )


def compute_budget_returns(pairs_df: DataFrame) -> DataFrame:
    """Compute total budget, total revenue and median revenue-to-budget ratio per decade.

    Only films with both values are included. `filled_count` counts those with either value
    backfilled from the scraped data.
    """
    budget = col("budget_kaggle")
    revenue = col("revenue")
    needs_backfill = (budget == 0) | (revenue == 0)
    flagged_df = films.first_pair_per_film(pairs_df).withColumn(
        "is_filled", needs_backfill
    )
    valid_df = checkpoint(
        films.fill_unknown_measures(flagged_df)
        .filter(col("release_date_kaggle").isNotNull() & (budget > 0) & (revenue > 0))
        .select(
            to_decade(col("release_date_kaggle")).alias("decade"),
            budget,
            revenue,
            "is_filled",
        )
    )
    totals_df = valid_df.groupBy("decade").agg(
        count("*").alias("film_count"),
        count_if("is_filled").alias("filled_count"),
        F.sum(budget).alias("total_budget"),
        F.sum(revenue).alias("total_revenue"),
    )
    ratios_df = valid_df.select("decade", (revenue / budget).alias("ratio"))
    medians_df = exact_quantiles(ratios_df, "ratio", ["decade"], {"median_return": 0.5})
    return totals_df.join(medians_df, "decade")
