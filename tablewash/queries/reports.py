"""Reports on films, people and raters."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.analytics import audience, catalog, linking, people
from tablewash.plans import metadata, upkeep, wiki
from tablewash.queries.inputs import read_catalog, read_pairs
from tablewash.sources.dataset import read_wiki_records, read_table


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the credit lists into rows of film, role and person."""
    return people.extract_film_credits(
        wiki.clean_films(read_wiki_records(spark, data_dir))
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's films, revenue and ratings across all three sources."""
    rating_log = read_table(spark, data_dir, "ratings")
    return people.compute_director_stats(read_pairs(spark, data_dir), rating_log)


def credit_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the graph of films and credits."""
    return people.compute_credit_pagerank(film_credits(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance, in shared films, to the most credited person."""
    return people.compute_collaboration_distance(film_credits(spark, data_dir))


def unpack_metadata_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the metadata's serialized genre, company, country and language lists into rows."""
    return metadata.explode_list_columns(read_catalog(spark, data_dir))


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films and ratings by genre and decade, with subtotals that count each film once."""
    rating_log = read_table(spark, data_dir, "ratings")
    return catalog.genre_decade_ratings(read_catalog(spark, data_dir), rating_log)


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films in each genre."""
    rating_log = read_table(spark, data_dir, "ratings")
    return catalog.top_films_by_genre(read_catalog(spark, data_dir), rating_log)


def budget_return_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reconciled budgets and revenues by decade."""
    return catalog.compute_budget_returns(read_pairs(spark, data_dir))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IMDb IDs linked by a shared page or movie ID."""
    return linking.build_identity_clusters(
        read_wiki_records(spark, data_dir),
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "metadata_updates"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each film's ratings by month, with running totals."""
    return audience.compute_monthly_trend(read_table(spark, data_dir, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in rating volume that distort a film's rating distribution."""
    return audience.rating_bursts(read_table(spark, data_dir, "ratings"))


def burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rating bursts from single-film accounts shift each film's mean rating."""
    return audience.burst_impact(read_table(spark, data_dir, "ratings"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each film's feed ratings differ significantly from its historical ratings."""
    rating_log, feed = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    return audience.rating_drift(rating_log, feed)


def ratings_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed ratings by the film's title and IMDb ID as of the time of each rating."""
    versions = upkeep.metadata_versions(
        read_table(spark, data_dir, "film_metadata"),
        read_table(spark, data_dir, "metadata_updates"),
    )
    return audience.aggregate_ratings_by_version(
        versions, read_table(spark, data_dir, "rating_feed")
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rater to distinguish one-off accounts, heavy raters and extreme voters."""
    return audience.build_rater_profiles(read_table(spark, data_dir, "ratings"))


def film_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar films for each film, by overlap in the users who liked them."""
    return audience.find_similar_films(read_table(spark, data_dir, "ratings"))
