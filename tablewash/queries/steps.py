"""Individual cleaning steps applied to whole tables, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, size, when

from tablewash.analytics.formats import FIELD_PATTERNS
from tablewash.functions import conversions, money, text
from tablewash.functions.cells import as_string, cell_text, as_string_array
from tablewash.operators import casting, columns, counting, filters
from tablewash.operators.dedup import keep_first
from tablewash.operators.joins import join_lookup
from tablewash.operators.records import explode_records
from tablewash.plans import films, metadata, ratings, wiki
from tablewash.queries.inputs import read_catalog, read_pairs
from tablewash.sources.dataset import read_wiki_records, read_table

# Captures the currency symbol, number and scale word of a monetary amount.
AMOUNT_PATTERN = r"(?i)([$£€¥₹])\s*(\d[\d,.]*)\s*(thousand|[mb]illi?on|crore)?"


def _metadata(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_table(spark, data_dir, "film_metadata").select("row_no", *names)


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that look like film pages, before deduplication."""
    pages = wiki.filter_film_pages(read_wiki_records(spark, data_dir))
    title = cell_text(wiki.cell("title")).alias("title")
    return pages.select("record_no", title, size("record").alias("key_count"))


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's IMDb link and the ID extracted from it."""
    link = as_string(wiki.cell(wiki.LINK_KEY)).alias("imdb_link")
    return read_wiki_records(spark, data_dir).select(
        "record_no", link, wiki.title_id().alias("imdb_id")
    )


def flatten_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each scraped list cell into the single string that the parsers receive."""
    cell = col("cell")
    return (
        explode_records(read_wiki_records(spark, data_dir), "record_no")
        .withColumn("element_count", array_size(as_string_array(cell)))
        .transform(filters.filter_nulls, "element_count", nulls=False)
        .select(
            "record_no", "field", "element_count", cell_text(cell).alias("cell_text")
        )
    )


def classify_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each money, date and duration string with the first known format it matches."""
    format_exprs = [
        when(col("field") == field, text.classify_format(col("cell_text"), patterns))
        for field, patterns in FIELD_PATTERNS.items()
    ]
    texts = wiki.field_texts(read_wiki_records(spark, data_dir), *FIELD_PATTERNS)
    return texts.withColumn("form", coalesce(*format_exprs))


def extract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the currency, number and scale of each money string, including non-dollar amounts."""
    texts = wiki.field_texts(read_wiki_records(spark, data_dir), *wiki.MONEY_FIELDS)
    groups = text.capture_groups(col("cell_text"), AMOUNT_PATTERN)
    return texts.withColumns(dict(zip(("currency", "number", "scale"), groups)))


def collapse_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each money string before and after collapsing ranges to their upper bound."""
    texts = wiki.field_texts(read_wiki_records(spark, data_dir), *wiki.MONEY_FIELDS)
    return columns.derive_column(texts, "collapsed", "cell_text", money.collapse_ranges)


def strip_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each money string before and after stripping citation markers."""
    texts = wiki.field_texts(read_wiki_records(spark, data_dir), *wiki.MONEY_FIELDS)
    return columns.derive_column(texts, "stripped", "cell_text", money.strip_citations)


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its box office revenue in dollars, or null if it is missing."""
    box_office_text = cell_text(wiki.cell("Box office")).alias("cell_text")
    texts = read_wiki_records(spark, data_dir).select("record_no", box_office_text)
    return columns.derive_column(texts, "box_office", "cell_text", money.parse_money)


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata rows flagged as non-adult, uncast and without the flag column."""
    return metadata.not_adult(read_table(spark, data_dir, "film_metadata"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metadata by IMDb ID, keeping the first row. Null IDs form a single group."""
    return keep_first(
        _metadata(spark, data_dir, "imdb_id", "id", "title"), ["imdb_id"], ["row_no"]
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the strictly typed columns of the non-adult metadata. Invalid values fail the query."""
    df = metadata.not_adult(
        _metadata(spark, data_dir, "adult", *metadata.STRICT_CONVERSIONS)
    )
    return casting.cast_strict(df, metadata.STRICT_CONVERSIONS)


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the leniently typed columns of all metadata rows. Invalid values become null."""
    return casting.cast_lenient(
        _metadata(spark, data_dir, *metadata.LENIENT_CONVERSIONS),
        metadata.LENIENT_CONVERSIONS,
    )


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metadata row's video flag as a raw string and as a boolean."""
    df = _metadata(spark, data_dir, "video")
    return df.withColumn("is_video", conversions.to_flag(col("video")))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metadata row's release date as a raw string and as a date."""
    df = _metadata(spark, data_dir, "release_date")
    return columns.derive_column(
        df, "released_on", "release_date", conversions.to_iso_date
    )


def _select_measures(pairs: DataFrame) -> DataFrame:
    names = [
        name for source_columns in films.MEASURES.values() for name in source_columns
    ]
    return columns.select_columns(pairs, ["row_no", "imdb_id", *names])


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified runtime, budget and revenue from both sources for each matched pair."""
    return _select_measures(read_pairs(spark, data_dir))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sources' measures with nulls replaced by 0, as shown in charts."""
    measures = _select_measures(read_pairs(spark, data_dir))
    return columns.fill_nulls(measures, measures.columns[2:])


def fill_zero_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata measures with zeros replaced by the scraped values."""
    return films.fill_unknown_measures(_select_measures(read_pairs(spark, data_dir)))


def drop_conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop matched pairs whose release dates conflict. Pairs with a missing date are kept."""
    valid_df = filters.drop_where(read_pairs(spark, data_dir), films.dates_conflict())
    return valid_df.select(
        "row_no", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped films without the columns that the metadata also provides."""
    pages = wiki.clean_films(read_wiki_records(spark, data_dir))
    overlapping_columns = [
        wiki_col.removesuffix("_wiki") for wiki_col, _ in films.COMPETING_COLUMNS
    ]
    return columns.drop_columns(pages, overlapping_columns)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched-pair columns that the film table renames, under their final names."""
    pairs = read_pairs(spark, data_dir).select("row_no", *films.FILM_COLUMN_RENAMES)
    return columns.rename_columns(pairs, films.FILM_COLUMN_RENAMES)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per film and rating value, including values outside the rating scale."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return counting.group_count(ratings_df, ["movie_id", "rating"], "user_id")


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all catalog films, scraped or not, to their rating counts (null if unrated)."""
    titles = read_catalog(spark, data_dir).select("movie_id", "title")
    counts = ratings.rating_counts(read_table(spark, data_dir, "ratings"))
    return join_lookup(titles, counts, "movie_id", "movie_id")
