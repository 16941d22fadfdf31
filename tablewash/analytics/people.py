"""Cast and crew reports: credits, director statistics and collaboration graph metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
)

from tablewash.functions.text import squeeze_spaces, strip_pattern
from tablewash.operators.columns import compute_once
from tablewash.operators.graph import hop_distances, member_pagerank
from tablewash.operators.joins import join_balanced, join_lookup
from tablewash.plans import films, ratings
from tablewash.storage import checkpoint, materialize

CREDIT_ROLES = (
    "director",
    "writers",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)

_CITATION_PATTERN = r"\[\d+\]"


def _explode_names(df: DataFrame, names: str) -> DataFrame:
    """Explode an array column to one row per non-empty `person`, with a zero-based `name_no`."""
    exploded_df = df.select("*", posexplode_outer(names).alias("name_no", "name")).drop(
        names
    )
    person = squeeze_spaces(strip_pattern(col("name"), _CITATION_PATTERN))
    return compute_once(exploded_df, "person", person).filter(col("person") != "")


def extract_film_credits(wiki_films_df: DataFrame) -> DataFrame:
    """Return one row per film, role and person, with their first list position as `billing`."""
    unpivoted_df = wiki_films_df.dropna(subset=["imdb_id"]).unpivot(
        "imdb_id", list(CREDIT_ROLES), "trade", "names"
    )
    return (
        _explode_names(unpivoted_df, "names")
        .groupBy("imdb_id", "trade", "person")
        .agg((F.min("name_no") + 1).alias("billing"))
    )


def find_name_variants(credits_df: DataFrame) -> DataFrame:
    """Find name variants that differ from `usual_spelling` only in case or Unicode form.

    The canonical spelling is the one with the most credits; ties prefer mixed case.
    """
    spellings_df = checkpoint(
        credits_df.groupBy("person").agg(count("*").alias("credit_count"))
    )
    collated_df = spellings_df.withColumn("name", collate("person", "UNICODE_CI"))
    person = col("person")
    is_single_case = ~(person.rlike(r"\p{Lu}") & person.rlike(r"\p{Ll}"))
    sort_key = struct(-col("credit_count"), is_single_case, person)
    canonical_df = collated_df.groupBy("name").agg(
        min_by(person, sort_key).alias("usual_spelling")
    )
    return (
        join_balanced(collated_df, canonical_df, ["name"])
        .filter(person != col("usual_spelling"))
        .select("person", "credit_count", "usual_spelling")
    )


def compute_director_stats(pairs_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Aggregate films, revenue and ratings per director. Co-directors each get full credit."""
    film_cols = ["imdb_id", "kaggle_id", "release_date", "revenue"]
    reconciled_df = films.reconcile(films.first_pair_per_film(pairs_df)).select(
        *film_cols, "director"
    )
    director_films_df = (
        _explode_names(reconciled_df, "director")
        .select(*film_cols, "person")
        .distinct()
    )
    return (
        join_lookup(
            director_films_df,
            ratings.film_totals(ratings_df),
            "kaggle_id",
            "movie_id",
            missing=0,
        )
        .groupBy("person")
        .agg(
            count("*").alias("film_count"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("rating_count").alias("rating_count"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        )
    )


def _build_credit_edges(credits_df: DataFrame) -> DataFrame:
    return materialize(credits_df.select("person", "imdb_id").distinct())


def compute_credit_pagerank(credits_df: DataFrame) -> DataFrame:
    """Compute each person's PageRank in the bipartite person-film graph."""
    scores_df = member_pagerank(_build_credit_edges(credits_df), "person", "imdb_id")
    return scores_df.withColumnRenamed("degree", "film_count")


def compute_collaboration_distance(credits_df: DataFrame) -> DataFrame:
    """Compute each person's hop distance, via shared films, to the person with the most films."""
    edges_df = _build_credit_edges(credits_df)
    people_df = edges_df.groupBy("person").count()
    origin_df = checkpoint(
        people_df.orderBy(desc("count"), "person").limit(1).select("person")
    )
    distances_df = hop_distances(edges_df, "person", "imdb_id", origin_df)
    return people_df.join(distances_df, "person", "left").select(
        "person", origin_df.scalar().alias("origin"), "distance"
    )
