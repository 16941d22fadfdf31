"""Clustering of films by rating distribution, e.g. mostly high, mostly low or polarised."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tablewash.plans.ratings import COUNT_COLUMNS
from tablewash.storage import checkpoint

# With fewer ratings, a film's distribution is mostly noise.
MIN_RATINGS = 20


def segment_films(rating_counts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the k-means `segment` and centroid `distance` of each film with enough ratings."""
    counts = array(*COUNT_COLUMNS.values())
    total = col("rating_count")
    films = checkpoint(
        rating_counts.withColumn("rating_count", sum(map(col, COUNT_COLUMNS.values())))
        .filter(total >= MIN_RATINGS)
        .select(
            "movie_id", total, transform(counts, lambda n: n / total).alias("profile")
        )
    ).withColumn("features", array_to_vector(col("profile")))
    if films.isEmpty():
        clustered_df = films.withColumn("segment", lit(0))
    else:
        model = KMeans(
            k=num_segments, predictionCol="segment", maxIter=30, tol=1e-3, seed=0
        ).fit(films)
        clustered_df = model.transform(films)

    means = [avg(col("profile")[i]) for i in range(len(COUNT_COLUMNS))]
    centroids = clustered_df.groupBy("segment").agg(array(*means).alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda proportion, mean: (proportion - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of films.
    return clustered_df.join(broadcast(centroids), "segment").select(
        "movie_id", "rating_count", "segment", distance.alias("distance")
    )
