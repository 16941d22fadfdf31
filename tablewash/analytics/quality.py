"""Data quality reports that inform the merge rules: join coverage and source agreement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    inline,
    lit,
    log,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tablewash.functions.cells import cell_text
from tablewash.functions.conversions import is_finite
from tablewash.functions.dates import to_decade, parse_date
from tablewash.operators.columns import stack, add_placeholder_rows
from tablewash.operators.counting import count_stages
from tablewash.operators.filters import is_true, is_untrue
from tablewash.operators.joins import join_balanced
from tablewash.operators.quantiles import exact_quantiles, far_outliers
from tablewash.plans import films, metadata, ratings, wiki
from tablewash.storage import checkpoint

BILLION = 1_000_000_000
MIN_RATINGS_TO_COMPARE = 10


def count_rows_by_stage(
    records_df: DataFrame, raw_metadata_df: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Count the rows remaining after each cleaning stage."""
    pages_df = records_df.select(
        "record_no",
        wiki.rejection_reason().alias("rejection"),
        wiki.title_id().alias("imdb_id"),
        parse_date(cell_text(wiki.cell("Release date"))).alias("release_date"),
    )
    # All stages reuse one aggregate by IMDb ID and rejection reason, so the scrape is parsed once.
    page_counts_df = checkpoint(
        pages_df.groupBy("imdb_id", "rejection").agg(
            count("*").alias("pages"),
            min_by("release_date", "record_no").alias("release_date"),
        )
    )

    def count_pages_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("pages"))), lit(0))

    row_count = count("*")
    is_film = col("rejection").isNull()
    page_stages = {
        "wiki_raw": count_pages_if(lit(True)),
        "wiki_director_and_link": count_pages_if(
            is_film | (col("rejection") == "series")
        ),
        "wiki_no_series": count_pages_if(is_film),
        "wiki_deduplicated": count_if(is_film),
    }
    metadata_stages = {
        "metadata_raw": row_count,
        "metadata_not_adult": count_if(metadata.is_not_adult()),
    }
    pair_stages = {
        "matched": row_count,
        "matched_no_conflict": count_if(is_untrue(films.dates_conflict())),
    }
    typed_metadata_df = metadata.cast_columns(metadata.not_adult(raw_metadata_df))
    pairs_df = films.match_sources(page_counts_df.filter(is_film), typed_metadata_df)
    return (
        count_stages(page_counts_df, page_stages)
        .union(count_stages(raw_metadata_df, metadata_stages))
        .union(count_stages(pairs_df, pair_stages))
        .union(count_stages(ratings_df, {"ratings_raw": row_count}))
    )


def build_comparison_points(pairs_df: DataFrame) -> DataFrame:
    """Build rounded (comparison, x, y) scatter plot points of scraped versus metadata values.

    Null measures are plotted at 0. An extra revenue series covers box office under one billion.
    """

    def round_or_zero(name: str) -> Column:
        return F.round(coalesce(name, lit(0.0)))

    def days_since_epoch(name: str) -> Column:
        return unix_date(name).cast("double")

    points = {
        measure: {"x": round_or_zero(wiki_col), "y": round_or_zero(metadata_col)}
        for measure, (metadata_col, wiki_col) in films.MEASURES.items()
    }
    points["revenue_under_billion"] = {
        "x": when(col("box_office") < BILLION, round_or_zero("box_office")),
        "y": round_or_zero("revenue"),
    }
    points["release_date"] = {
        "x": days_since_epoch("release_date_wiki"),
        "y": days_since_epoch("release_date_kaggle"),
    }
    return pairs_df.select(stack("comparison", points))


def compute_source_agreement(pairs_df: DataFrame) -> DataFrame:
    """Report each shared measure's completeness by source and how much the two sources differ."""
    values_df = checkpoint(films.measure_values(pairs_df, "row_no"))
    metadata_value = col("metadata_value")
    wiki_value = col("wiki_value")
    has_metadata = is_true(metadata_value > 0)
    has_wiki = is_true(wiki_value > 0)
    conditions = {
        "both_known": has_wiki & has_metadata,
        "wiki_only": has_wiki & ~has_metadata,
        "metadata_only": ~has_wiki & has_metadata,
        "neither_known": ~has_wiki & ~has_metadata & col("row_no").isNotNull(),
    }
    measures_df = add_placeholder_rows(values_df, "measure", films.MEASURES)
    counts_df = measures_df.groupBy("measure").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        avg(when(conditions["both_known"], F.abs(wiki_value - metadata_value))).alias(
            "mean_gap"
        ),
    )
    ratios_df = values_df.filter(conditions["both_known"]).select(
        "measure", (wiki_value / metadata_value).alias("ratio")
    )
    medians_df = exact_quantiles(ratios_df, "ratio", ["measure"], {"median_ratio": 0.5})
    report_df = counts_df.join(medians_df, "measure", "left")
    return report_df.select("measure", *conditions, "median_ratio", "mean_gap")


def _compute_key_coverage(
    join_name: str, left_df: DataFrame, right_df: DataFrame, duplicate_count_col: str
) -> DataFrame:
    """Compute join key coverage between two (id, count) DataFrames.

    `duplicate_count_col` ('left_rows' or 'right_rows') selects the side checked for duplicate keys.
    """
    joined_df = left_df.toDF("id", "left_rows").join(
        right_df.toDF("id", "right_rows"), "id", "full"
    )
    has_id = coalesce(col("id").cast("string"), lit("")) != ""
    in_left = col("left_rows").isNotNull()
    in_right = col("right_rows").isNotNull()
    conditions = {
        "both": has_id & in_left & in_right,
        "left_only": has_id & ~in_right,
        "right_only": has_id & ~in_left,
        "no_id": ~has_id,
    }
    coverage_structs = [
        struct(
            lit(coverage).alias("coverage"),
            count_if(condition & has_id).alias("id_count"),
            count_if(condition & has_id & (col(duplicate_count_col) > 1)).alias(
                "repeated_ids"
            ),
            F.sum(when(condition, col("left_rows"))).alias("left_rows"),
            F.sum(when(condition, col("right_rows"))).alias("right_rows"),
        )
        for coverage, condition in conditions.items()
    ]
    totals_df = joined_df.agg(array(*coverage_structs).alias("rows"))
    return totals_df.select(lit(join_name).alias("link"), inline("rows")).fillna(0)


def join_coverage(
    records_df: DataFrame, raw_metadata_df: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Report unmatched, missing and duplicate keys that drop or fan out rows in both film joins."""
    pages_df = wiki.filter_film_pages(records_df).select("imdb_id").distinct()
    metadata_keys_df = (
        metadata.cast_columns(metadata.not_adult(raw_metadata_df))
        .groupBy("imdb_id", "id")
        .count()
    )
    pages_df = checkpoint(pages_df)
    metadata_keys_df = checkpoint(metadata_keys_df)
    matched_df = (
        join_balanced(metadata_keys_df, pages_df, ["imdb_id"])
        .groupBy("id")
        .sum("count")
    )
    page_counts_df = pages_df.withColumn("count", lit(1))
    metadata_counts_df = metadata_keys_df.groupBy("imdb_id").sum("count")
    imdb_coverage_df = _compute_key_coverage(
        "imdb_id", page_counts_df, metadata_counts_df, "right_rows"
    )
    movie_coverage_df = _compute_key_coverage(
        "movie_id", matched_df, ratings_df.groupBy("movie_id").count(), "left_rows"
    )
    return imdb_coverage_df.union(movie_coverage_df)


def rating_vote_agreement(catalog_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Compare mean ratings with the metadata's `vote_average` per decade.

    The join assumes both sources use the same movie IDs. If not, there would be no correlation.
    """
    score = col("score")
    vote = col("vote_average")
    rated_df = ratings.film_totals(ratings_df).filter(
        col("rating_count") >= MIN_RATINGS_TO_COMPARE
    )
    voted_df = catalog_df.filter(col("release_date").isNotNull() & (vote > 0))
    has_variance = (F.min(score) < F.max(score)) & (F.min(vote) < F.max(vote))
    pearson = try_divide(covar_pop(score, vote), stddev_pop(score) * stddev_pop(vote))
    return (
        voted_df.join(rated_df, "movie_id")
        .withColumn("score", 2 * ratings.mean_rating())
        .groupBy(to_decade(col("release_date")).alias("decade"))
        .agg(
            count("*").alias("film_count"),
            avg(F.abs(score - vote)).alias("mean_gap"),
            when(has_variance, pearson).alias("correlation"),
        )
    )


def measure_outliers(pairs_df: DataFrame) -> DataFrame:
    """Find reconciled runtimes, budgets and revenues that are outliers within their decade.

    Values are compared on a log scale because unit and decimal point errors are multiplicative.
    """
    with_decade_df = pairs_df.withColumn(
        "decade", to_decade(col("release_date_kaggle"))
    )
    values_df = films.measure_provenance(with_decade_df, "row_no", "imdb_id", "decade")
    resolved = col("resolved")
    valid_df = values_df.filter((resolved > 0) & is_finite(resolved))
    log_values_df = checkpoint(valid_df.withColumn("magnitude", log(resolved)))
    return far_outliers(log_values_df, "magnitude", ["measure", "decade"]).select(
        *values_df.columns, exp("q50").alias("typical_value")
    )
