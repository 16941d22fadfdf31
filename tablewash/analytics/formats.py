"""Reports on scraped text formats: pattern coverage, parse errors and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from tablewash.functions.cells import JSON_TYPES, cell_text
from tablewash.functions.dates import DATE_PATTERNS, parse_date
from tablewash.functions.durations import DURATION_PATTERNS, parse_minutes
from tablewash.functions.money import MONEY_PATTERNS, parse_money
from tablewash.functions.second_reading import (
    duration_misreading,
    money_misreading,
    parse_full_date,
    read_dollars,
    read_minutes,
)
from tablewash.functions.text import matches, text_shape
from tablewash.operators.columns import compute_once
from tablewash.operators.filters import is_unmatched
from tablewash.operators.records import key_profile
from tablewash.plans import wiki

FIELD_PATTERNS = {
    "Box office": MONEY_PATTERNS,
    "Budget": MONEY_PATTERNS,
    "Release date": DATE_PATTERNS,
    "Running time": DURATION_PATTERNS,
}


def format_coverage(pages_df: DataFrame) -> DataFrame:
    """Count non-null values and pattern matches for each parsed field and known format."""
    coverage_structs = []
    for field, patterns in FIELD_PATTERNS.items():
        text = cell_text(wiki.cell(field))
        coverage_structs += [
            struct(
                lit(field).alias("field"),
                lit(format_name).alias("form"),
                count(text).alias("cell_count"),
                count_if(matches(text, pattern)).alias("match_count"),
            )
            for format_name, pattern in patterns.items()
        ]
    return pages_df.agg(array(*coverage_structs).alias("rows")).select(inline("rows"))


def find_unmatched_texts(pages_df: DataFrame) -> DataFrame:
    """Return the text values that match none of their field's known patterns."""
    field = col("field")
    text = wiki.normalize_money_text(field, col("cell_text"))
    unmatched_conditions = [
        when(field == name, is_unmatched(text, patterns.values()))
        for name, patterns in FIELD_PATTERNS.items()
    ]
    return wiki.field_texts(pages_df, *FIELD_PATTERNS).filter(
        coalesce(*unmatched_conditions)
    )


def profile_text_formats(records_df: DataFrame) -> DataFrame:
    """Return the formats observed in each parsed field, with a count and an example of each."""
    return (
        wiki.field_texts(records_df, *FIELD_PATTERNS)
        .groupBy("field", text_shape(col("cell_text")).alias("shape"))
        .agg(count("*").alias("cell_count"), F.min("cell_text").alias("example"))
    )


def _find_parse_mismatches(
    texts_df: DataFrame, loaded: Column, recovered: Column
) -> DataFrame:
    parsed_df = compute_once(
        compute_once(texts_df, "loaded", loaded), "recovered", recovered
    )
    return parsed_df.filter(
        "recovered IS NOT NULL AND recovered IS DISTINCT FROM loaded"
    )


def find_misparsed_measures(pages_df: DataFrame) -> DataFrame:
    """Return money and duration texts whose `loaded` and `recovered` values differ.

    Only mismatches with a known parse error type are included, as named in `misreading`.
    """
    field = col("field")
    text = col("cell_text")
    loaded = col("loaded")
    is_money = field.isin(*wiki.MONEY_FIELDS)
    mismatches_df = _find_parse_mismatches(
        wiki.field_texts(pages_df, *wiki.MONEY_FIELDS, "Running time"),
        when(is_money, parse_money(wiki.normalize_money_text(field, text))).otherwise(
            parse_minutes(text)
        ),
        when(is_money, read_dollars(text)).otherwise(read_minutes(text)),
    )
    money_error = when(is_money, money_misreading(text, loaded))
    parse_error = money_error.otherwise(duration_misreading(text, loaded))
    return mismatches_df.withColumn("misreading", parse_error).dropna(
        subset=["misreading"]
    )


def find_misparsed_dates(pages_df: DataFrame) -> DataFrame:
    """Return release date texts whose `recovered` date differs from the `loaded` date."""
    texts_df = wiki.field_texts(pages_df, "Release date").drop("field")
    text = col("cell_text")
    return _find_parse_mismatches(texts_df, parse_date(text), parse_full_date(text))


def schema_drift(old_records_df: DataFrame, new_records_df: DataFrame) -> DataFrame:
    """Report each key's presence rate in both scrapes and flag added, removed or retyped keys."""

    def profile_schema(records_df: DataFrame, prefix: str) -> DataFrame:
        present_count = col("present_count")
        observed_types = [
            when(col(f"{json_type}_count") > 0, json_type)
            for json_type in JSON_TYPES
            if json_type != "null"
        ]
        return key_profile(records_df).select(
            "field",
            (present_count / (present_count + col("absent_count"))).alias(
                f"{prefix}_share"
            ),
            array_compact(array(*observed_types)).alias(f"{prefix}_kinds"),
        )

    drift = (
        when(col("old_share").isNull(), "added")
        .when(col("new_share").isNull(), "removed")
        .when(size(array_except("new_kinds", "old_kinds")) > 0, "retyped")
        .otherwise("same")
    )
    joined_df = profile_schema(old_records_df, "old").join(
        profile_schema(new_records_df, "new"), "field", "full"
    )
    return joined_df.select(
        "field", "old_share", "new_share", drift.alias("drift")
    ).fillna(0.0)
