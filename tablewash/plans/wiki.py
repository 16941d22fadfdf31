"""Transform scraped wiki pages into one typed row per film.

The input schema is (record_no, record), where `record_no` is any type that sorts in scrape order.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, parse_json, transform_values, when

from tablewash.functions.cells import cell_list, as_string, cell_text
from tablewash.functions.dates import parse_date
from tablewash.functions.durations import parse_minutes
from tablewash.functions.json_text import RECORD_TYPE
from tablewash.functions.money import collapse_ranges, parse_money, strip_citations
from tablewash.functions.records import (
    resolve_field,
    nest_keys,
    has_keys,
    merge_synonyms,
    select_keys,
    get_field_aliases,
    with_cells,
    drop_keys,
)
from tablewash.functions.text import extract_first_match
from tablewash.operators.columns import compute_once, stack
from tablewash.operators.dedup import keep_first, split_duplicate_candidates
from tablewash.operators.joins import join_balanced
from tablewash.operators.records import (
    dense_keys,
    filter_by_keys,
    key_sparsity,
    pivot_records,
)
from tablewash.storage import checkpoint, get_compression_codec, materialize

# Keys that identify film pages, and the pattern of the IMDb ID in a page's link.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"
TITLE_ID_PATTERN = r"tt\d{7}"

# Keys that hold the film's title in another language or script.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALT_TITLES = "alt_titles"

# Alternative keys for each field, highest priority first. The two trailing spaces are intentional.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Output columns of the cleaned table and their source fields.
TEXT_FIELDS = ("url", "imdb_link", "title")
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "director": "Director",
    "writers": "Writer(s)",
    "producers": "Producer(s)",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
    "country": "Country",
    "distributor": "Distributor",
    "languages": "Language",
    "companies": "Production company(s)",
}
MONEY_FIELDS = ("Box office", "Budget")
CLEAN_COLUMNS = ("record_no", "imdb_id", *TEXT_FIELDS, *PARSED_FIELDS, *LIST_FIELDS)


def cell(field: str) -> Column:
    """Return the record's cell for `field`, resolving key synonyms."""
    return resolve_field(col("record"), field, SYNONYMS)


def title_id() -> Column:
    """Extract the IMDb ID from the record's link, or return null if there is none."""
    return extract_first_match(as_string(cell(LINK_KEY)), TITLE_ID_PATTERN)


def rejection_reason() -> Column:
    """Return the reason a record is rejected, or null if it is a film page."""
    record = col("record")
    return (
        when(record.isNull(), "not_object")
        .when(~has_keys(record, any_of=DIRECTOR_KEYS), "no_director")
        .when(~has_keys(record, all_of=[LINK_KEY]), "no_link")
        .when(~has_keys(record, none_of=[SERIES_KEY]), "series")
    )


def filter_film_pages(records: DataFrame) -> DataFrame:
    """Keep records with a director and an IMDb link but no episode count, and add `imdb_id`."""
    pages = filter_by_keys(records, DIRECTOR_KEYS, [LINK_KEY], [SERIES_KEY])
    return pages.withColumn("imdb_id", title_id())


def first_per_film(pages: DataFrame) -> DataFrame:
    """Deduplicate by `imdb_id`, keeping the earliest row. All null IDs count as one film."""
    return keep_first(pages, ["imdb_id"], ["record_no"])


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the first record for each film, without parsing its fields."""
    return first_per_film(filter_film_pages(records))


def classify_records(records: DataFrame) -> DataFrame:
    """Label each record as kept, duplicate or with its rejection reason.

    For film pages, `kept_record_no` identifies the record retained by deduplication.
    """
    validated = checkpoint(
        records.select(
            "record_no",
            title_id().alias("imdb_id"),
            rejection_reason().alias("rejection"),
        )
    )
    first_records = (
        validated.filter(col("rejection").isNull())
        .groupBy("imdb_id", "rejection")
        .agg(F.min("record_no").alias("kept_record_no"))
    )
    dedup_status = when(col("record_no") == col("kept_record_no"), "kept").otherwise(
        "duplicate"
    )
    return join_balanced(
        validated, first_records, ["imdb_id", "rejection"], "left", match_nulls=True
    ).select(
        "record_no",
        "imdb_id",
        coalesce("rejection", dedup_status).alias("verdict"),
        "kept_record_no",
    )


def field_texts(records: DataFrame, *fields: str) -> DataFrame:
    """Unpivot `fields` into (record_no, field, cell_text) rows, dropping null values."""
    unpivoted = stack(
        "field", {field: {"cell_text": cell_text(cell(field))} for field in fields}
    )
    return records.select("record_no", unpivoted).filter(col("cell_text").isNotNull())


def normalize_budget_text(text: Column) -> Column:
    """Collapse ranges and strip citation marks, since budgets are often estimates."""
    return strip_citations(collapse_ranges(text))


def normalize_money_text(field: Column, text: Column) -> Column:
    """Apply the default preprocessing for a money field: normalize budgets, leave box office as is."""
    return when(field == "Budget", normalize_budget_text(text)).otherwise(text)


@cache
def typed_columns(resolve_box_office_ranges: bool = False) -> tuple[Column, ...]:
    """Build the column expressions for `CLEAN_COLUMNS`. They never fail on malformed cells.

    The result is cached because building the expressions takes hundreds of JVM calls.
    """
    box_office, budget, release_date, running_time = (
        cell_text(cell(f)) for f in PARSED_FIELDS.values()
    )
    if resolve_box_office_ranges:
        box_office = collapse_ranges(box_office)
    return (
        col("record_no"),
        col("imdb_id"),
        *(cell_text(cell(field)).alias(field) for field in TEXT_FIELDS),
        parse_money(box_office).alias("box_office"),
        parse_money(normalize_budget_text(budget)).alias("budget"),
        parse_date(release_date).alias("release_date"),
        parse_minutes(running_time).alias("running_time"),
        *(cell_list(cell(field)).alias(name) for name, field in LIST_FIELDS.items()),
    )


def clean_films(
    records: DataFrame, resolve_box_office_ranges: bool = False, eager: bool = False
) -> DataFrame:
    """Parse and deduplicate records into one row of `CLEAN_COLUMNS` per film.

    Parsing precedes deduplication, so only the columns a caller uses are shuffled. With `eager`,
    the parsed pages are materialized immediately and films with a single page skip that shuffle.
    """
    pages = filter_film_pages(records).select(*typed_columns(resolve_box_office_ranges))
    if not eager:
        return first_per_film(pages)
    materialized = materialize(pages, codec=get_compression_codec(pages.sparkSession))
    duplicate_candidates, unique_pages = split_duplicate_candidates(
        materialized, "imdb_id"
    )
    return unique_pages.unionByName(first_per_film(duplicate_candidates))


def normalize_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, nest alternate titles, merge synonyms and add an `imdb_id` key."""
    deduplicated = deduplicate_records(records)
    record = col("record")
    deduplicated = compute_once(
        deduplicated, "record", nest_keys(record, ALT_TITLE_KEYS, ALT_TITLES)
    )
    record_with_id = with_cells(
        merge_synonyms(record, SYNONYMS), {"imdb_id": _as_cell("imdb_id")}
    )
    return compute_once(deduplicated, "record", record_with_id)


def _as_cell(column_name: str) -> Column:
    return coalesce(col(column_name).cast("variant"), parse_json(lit("null")))


def clean_films_with_extras(records: DataFrame) -> DataFrame:
    """Extend `clean_films` with an `alt_titles` map and a text column per remaining non-sparse key."""
    record = col("record")
    fields = (
        *TEXT_FIELDS,
        *PARSED_FIELDS.values(),
        *LIST_FIELDS.values(),
        *ALT_TITLE_KEYS,
    )
    mapped_keys = [
        key for field in fields for key in get_field_aliases(field, SYNONYMS)
    ]
    alt_titles, extra_fields = (
        transform_values(cells, lambda _, value: cell_text(value))
        for cells in (
            select_keys(record, ALT_TITLE_KEYS),
            drop_keys(record, mapped_keys),
        )
    )
    columns = (
        *typed_columns(),
        alt_titles.alias(ALT_TITLES),
        extra_fields.alias("record"),
    )
    films = materialize(first_per_film(filter_film_pages(records).select(*columns)))
    return pivot_records(
        films, dense_keys(key_sparsity(films.select(record.cast(RECORD_TYPE))))
    )
