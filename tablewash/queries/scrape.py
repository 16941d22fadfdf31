"""Queries for each cleaning stage of the scraped pages, showing inputs alongside results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_filter, size, transform_values

from tablewash.functions.cells import cell_kind, cell_text
from tablewash.functions.dates import date_token, token_date
from tablewash.functions.durations import extract_duration_parts, parse_minutes
from tablewash.functions.money import money_token, token_dollars
from tablewash.functions.records import select_keys, drop_keys
from tablewash.operators.columns import compute_once, derive_column
from tablewash.operators.records import (
    dense_keys,
    key_groups,
    key_sparsity,
    unpivot_records,
    resolve_synonyms,
    pivot_records,
)
from tablewash.plans import wiki
from tablewash.sinks.folder_table import store
from tablewash.sources.dataset import read_wiki_records
from tablewash.storage import checkpoint, materialize, create_scratch_folder

# Beyond roughly this many columns, planning and write time per column keeps increasing.
KEYS_PER_TABLE = 1000


def _store_and_unpivot(
    records: DataFrame, keys: list[str], folder: str, name: str
) -> DataFrame:
    kinds = transform_values("record", lambda _, cell: cell_kind(cell))
    tagged_df = records.withColumn(
        "other_kinds", map_filter(kinds, lambda _, k: k != "string")
    )
    return unpivot_records(
        store(pivot_records(tagged_df, keys, cell_text), folder, name)
    ).selectExpr(
        "record_no",
        "field",
        "coalesce(other_kinds[field], 'string') AS kind",
        "CAST(cell AS string) AS cell_text",
    )


def records_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records as a table with one string column per key and return its non-null cells.

    The table's `other_kinds` map holds the original type of each non-string cell. Less frequent
    keys that do not fit in `wide_records` overflow into `wide_records_2` and so on, which have one
    row per record that uses those keys.
    """
    records = read_wiki_records(spark, data_dir)
    folder = output or create_scratch_folder(spark, "table")
    groups = key_groups(records, KEYS_PER_TABLE)
    keys = next(groups)
    cells = _store_and_unpivot(records, keys, folder, "wide_records")
    for table_no, next_keys in enumerate(groups, 2):
        remaining_df = records.withColumn("record", drop_keys(col("record"), keys))
        records = materialize(remaining_df.filter(size("record") > 0))
        keys = next_keys
        group_df = records.withColumn(
            "record", select_keys(col("record"), keys)
        ).dropna()
        cells = cells.union(
            _store_and_unpivot(group_df, keys, folder, f"wide_records_{table_no}")
        )
    return cells


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's IMDb ID and its classification: kept, duplicate or not a film."""
    return wiki.classify_records(read_wiki_records(spark, data_dir))


def fold_keys_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alternate title, with the record's count of non-title keys."""
    record = col("record")
    titles = select_keys(record, wiki.ALT_TITLE_KEYS)
    exploded_df = compute_once(
        read_wiki_records(spark, data_dir), "titles", titles
    ).select(
        "record_no",
        (size(record) - size("titles")).alias("other_keys"),
        explode("titles").alias("label", "cell"),
    )
    alt_title = cell_text(col("cell")).alias("alt_title")
    return exploded_df.select("record_no", "label", alt_title, "other_keys")


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected key, its value and the overwritten key count per record and field."""
    resolved_df = resolve_synonyms(
        read_wiki_records(spark, data_dir), wiki.SYNONYMS, "record_no"
    )
    text = cell_text(col("cell")).alias("cell_text")
    return resolved_df.select("record_no", "field", "source_key", text, "overwritten")


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return null counts per scraped column and write the table without the sparse columns."""
    normalized_df = checkpoint(
        wiki.normalize_records(read_wiki_records(spark, data_dir)).select(
            "record_no", "record"
        )
    )
    sparsity = key_sparsity(normalized_df)
    store(pivot_records(normalized_df, dense_keys(sparsity)), output, "dense_columns")
    return sparsity


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned budget and box office string with its amount token and dollar value."""
    texts = wiki.field_texts(read_wiki_records(spark, data_dir), *wiki.MONEY_FIELDS)
    return (
        texts.withColumn(
            "cleaned", wiki.normalize_money_text(col("field"), col("cell_text"))
        )
        .transform(derive_column, "token", "cleaned", money_token)
        .transform(derive_column, "amount", "token", token_dollars)
        .drop("cell_text")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted token and parsed date for each release date string."""
    return (
        wiki.field_texts(read_wiki_records(spark, data_dir), "Release date")
        .transform(derive_column, "token", "cell_text", date_token)
        .transform(derive_column, "release_date", "token", token_date)
        .drop("field", "cell_text")
    )


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted parts and total minutes for each running time string."""
    text = col("cell_text")
    return (
        wiki.field_texts(read_wiki_records(spark, data_dir), "Running time")
        .select("record_no", *extract_duration_parts(text), parse_minutes(text))
        .toDF("record_no", "hours_text", "extra_text", "minutes_text", "running_time")
    )
