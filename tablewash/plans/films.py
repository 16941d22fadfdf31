"""Build the film table: join both sources on IMDb ID, resolve conflicts and add rating counts.

The metadata is the more consistent source, so it takes precedence for shared fields. The scraped
value is only a fallback where the metadata uses 0 for an unknown runtime, budget or revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tablewash.operators.columns import (
    fill_zero_from,
    rename_columns,
    select_columns,
    stack,
)
from tablewash.operators.counting import infer_pivot_columns, pivot_counts
from tablewash.operators.dedup import keep_first
from tablewash.operators.filters import drop_where
from tablewash.operators.joins import join_lookup, join_suffixed
from tablewash.plans import metadata, wiki
from tablewash.plans.ratings import rating_counts

# Fields present in both sources, as (wiki column, metadata column) in the joined rows.
COMPETING_COLUMNS = (
    ("title_wiki", "title_kaggle"),
    ("running_time", "runtime"),
    ("budget_wiki", "budget_kaggle"),
    ("box_office", "revenue"),
    ("release_date_wiki", "release_date_kaggle"),
    ("languages", "original_language"),
    ("companies", "production_companies"),
)
# The shared numeric fields, as (metadata column, wiki column used to fill its zeros).
MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# A wiki date after the first cutoff with a metadata date before the second indicates a false match.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_METADATA_BEFORE = "1965-01-01"

# The film table's columns, in order, and the mapping from joined column names to output names.
FILM_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
FILM_COLUMN_RENAMES = {
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
}


def match_sources(wiki_films_df: DataFrame, typed_metadata_df: DataFrame) -> DataFrame:
    """Join on `imdb_id`, returning one pair per matched metadata row. Null keys never match."""
    renamed_df = rename_columns(typed_metadata_df, {"id": "kaggle_id"})
    return join_suffixed(renamed_df, wiki_films_df, "imdb_id", ("_kaggle", "_wiki"))


def matched_pairs(records_df: DataFrame, raw_metadata_df: DataFrame) -> DataFrame:
    """Run `match_sources` from the raw inputs for inspection, without failing on invalid values."""
    typed_metadata_df = metadata.cast_columns(metadata.not_adult(raw_metadata_df))
    return match_sources(wiki.clean_films(records_df), typed_metadata_df)


def first_pair_per_film(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate pairs by `imdb_id` so that reports do not double-count repeated metadata."""
    return keep_first(pairs_df, ["imdb_id"], ["row_no"])


def dates_conflict() -> Column:
    """Return true for pairs whose release dates are too far apart to belong to the same film."""
    is_recent = col("release_date_wiki") > lit(CONFLICT_WIKI_AFTER).cast("date")
    return is_recent & (
        col("release_date_kaggle") < lit(CONFLICT_METADATA_BEFORE).cast("date")
    )


def fill_unknown_measures(pairs_df: DataFrame) -> DataFrame:
    """Replace zeros in the metadata measures with wiki values, then drop those wiki columns."""
    return fill_zero_from(pairs_df, dict(MEASURES.values()))


def reconcile(pairs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Resolve conflicts in matched pairs and select `passthrough_cols`, then `FILM_COLUMNS`."""
    resolved_df = rename_columns(fill_unknown_measures(pairs_df), FILM_COLUMN_RENAMES)
    return select_columns(resolved_df, (*passthrough_cols, *FILM_COLUMNS))


def measure_values(pairs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one (measure, metadata_value, wiki_value) row per pair and measure."""
    cols_by_measure = {
        measure: {
            "metadata_value": col(metadata_col).cast("double"),
            "wiki_value": col(wiki_col),
        }
        for measure, (metadata_col, wiki_col) in MEASURES.items()
    }
    return pairs_df.select(*passthrough_cols, stack("measure", cols_by_measure))


def measure_provenance(pairs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the value that `reconcile` selects, and its source, for each pair and measure."""
    values_df = measure_values(pairs_df, *passthrough_cols).withColumn(
        "resolved", col("metadata_value")
    )
    value_source = (
        when(col("resolved").isNull(), "none")
        .when(col("metadata_value") == 0, "wiki")
        .otherwise("metadata")
    )
    return fill_zero_from(values_df, {"resolved": "wiki_value"}).select(
        *passthrough_cols, "measure", "resolved", value_source.alias("supplier")
    )


def merge_sources(
    wiki_films_df: DataFrame,
    typed_metadata_df: DataFrame,
    drop_date_conflicts: bool = False,
) -> DataFrame:
    """Join and reconcile the two cleaned sources into the film table."""
    pairs_df = match_sources(wiki_films_df, typed_metadata_df)
    return reconcile(
        drop_where(pairs_df, dates_conflict()) if drop_date_conflicts else pairs_df
    )


def build_films(
    records_df: DataFrame,
    typed_metadata_df: DataFrame,
    resolve_box_office_ranges: bool = False,
    drop_date_conflicts: bool = False,
) -> DataFrame:
    """Build the film table from scraped records and cleaned metadata."""
    wiki_films_df = wiki.clean_films(records_df, resolve_box_office_ranges)
    return merge_sources(wiki_films_df, typed_metadata_df, drop_date_conflicts)


def with_rating_counts(films_df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ten rating count columns. Ratings are aggregated per film before the join."""
    return join_lookup(
        films_df, rating_counts(ratings), "kaggle_id", "movie_id", missing=0
    )


def with_observed_counts(films_df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a count column per distinct finite rating, such as `rating_7.5`, in ascending order."""
    is_valid = col("movie_id").isNotNull() & (F.abs("rating") < float("inf"))
    # Adding zero normalizes -0.0 to 0.0.
    valid_df = ratings.filter(is_valid).withColumn("rating", col("rating") + 0.0)
    pivot_cols = infer_pivot_columns(valid_df, "rating")
    counts_df = pivot_counts(valid_df, "movie_id", "rating", "user_id", pivot_cols)
    return join_lookup(films_df, counts_df, "kaggle_id", "movie_id", missing=0)
