"""Record linkage and entity resolution for matches that the IMDb ID join misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    min_by,
    nullif,
    sequence,
    struct,
    trim,
    when,
)

from tablewash.functions.cells import as_integer, as_string
from tablewash.functions.conversions import empty_to_null, to_integer
from tablewash.functions.text import matches, strip_pattern
from tablewash.operators.fuzzy import join_within_two_edits
from tablewash.operators.graph import cluster_members
from tablewash.operators.joins import join_balanced, join_lookup
from tablewash.plans import ratings, wiki
from tablewash.storage import checkpoint

_TITLE_SUFFIX_PATTERN = r" *\([^()]*\)$"


def normalize_title(title: Column) -> Column:
    """Trim and lowercase a title for matching, and strip any suffix such as '(1999 film)'."""
    return nullif(lower(strip_pattern(trim(title), _TITLE_SUFFIX_PATTERN)), lit(""))


def link_by_title(records_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Fuzzy-match each film page without an IMDb ID to the closest catalog film by title and year.

    Candidates must be within two edits and one year. They are ranked by edit distance, then year
    difference, then lowest movie ID.
    """
    is_film = coalesce(wiki.rejection_reason() == "no_link", lit(True))
    year = as_integer(wiki.cell("year"))
    pages_df = checkpoint(
        records_df.filter(is_film & wiki.title_id().isNull()).select(
            "record_no",
            normalize_title(as_string(wiki.cell("title"))).alias("page_title"),
            when(year.between(0, 10_000), year).alias("page_year"),
        )
    )
    join_keys = ["page_title", "page_year"]
    page_year = col("page_year")
    probes_df = pages_df.select(*join_keys).dropna().distinct()
    probes_df = probes_df.withColumn(
        "year", explode(sequence(page_year - 1, page_year + 1))
    )
    title_index_df = (
        catalog_df.select(
            normalize_title(col("title")).alias("film_title"),
            F.year("release_date").cast("bigint").alias("year"),
            "movie_id",
        )
        .dropna()
        .groupBy("film_title", "year")
        .agg(F.min("movie_id").alias("movie_id"))
    )
    year_gap = F.abs(col("year") - page_year).cast("int").alias("year_gap")
    best_matches_df = (
        join_within_two_edits(
            probes_df, title_index_df, "page_title", "film_title", ["year"]
        )
        .groupBy(*join_keys)
        .agg(F.min(struct("edits", year_gap, "movie_id")).alias("best"))
    )
    return join_balanced(pages_df, best_matches_df, join_keys, "left").select(
        "record_no", "best.movie_id", "best.edits", "best.year_gap"
    )


def _has_title_id() -> Column:
    return matches(col("imdb_id"), rf"\A{wiki.TITLE_ID_PATTERN}\z")


def build_identity_clusters(
    records_df: DataFrame, *raw_metadata_dfs: DataFrame
) -> DataFrame:
    """Cluster IMDb IDs that are connected by a shared page URL or movie ID."""
    url_key = concat(lit("page "), empty_to_null(as_string(wiki.cell("url"))))
    edges_df = records_df.select(wiki.title_id().alias("imdb_id"), url_key.alias("tie"))
    for metadata_df in raw_metadata_dfs:
        movie_key = concat(lit("film "), to_integer(col("id")).cast("string"))
        edges_df = edges_df.union(
            metadata_df.filter(_has_title_id()).select("imdb_id", movie_key)
        )
    return cluster_members(edges_df.dropna(subset=["imdb_id"]), "imdb_id", "tie")


def find_duplicate_films(catalog_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Find movie IDs that likely refer to the same film and therefore split its ratings.

    Movie IDs are clustered by shared IMDb ID, or by shared title and release date. `keep_movie_id`
    is the ID with the most ratings in each cluster, with ties broken by lowest ID.
    """
    title = normalize_title(col("title"))
    release_date = col("release_date").cast("string")
    match_keys = array(
        when(_has_title_id(), col("imdb_id")), concat(release_date, lit(" "), title)
    )
    clusters_df = cluster_members(
        catalog_df.select("movie_id", explode(match_keys).alias("tie")),
        "movie_id",
        "tie",
    )
    duplicates_df = clusters_df.filter(col("cluster_size") > 1).join(
        catalog_df, "movie_id"
    )
    output_cols = ["movie_id", "imdb_id", "title", "release_date", "rating_count"]
    rated_df = join_lookup(
        duplicates_df,
        ratings.film_totals(ratings_df),
        "movie_id",
        "movie_id",
        missing=0,
    )
    rated_df = checkpoint(rated_df.select("cluster_id", *output_cols))
    sort_key = struct(-col("rating_count"), "movie_id")
    cluster_stats_df = rated_df.groupBy("cluster_id").agg(
        min_by("movie_id", sort_key).alias("keep_movie_id"),
        F.sum("rating_count").alias("combined_count"),
    )
    return join_balanced(rated_df, cluster_stats_df, ["cluster_id"]).drop("cluster_id")
