"""Cast the all-string metadata export to typed rows and build a catalog with one row per film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    substring,
    transform,
)

from tablewash.functions.conversions import (
    empty_to_null,
    to_decimal,
    to_flag,
    to_integer,
    to_iso_date,
)
from tablewash.operators.casting import (
    cast_lenient,
    cast_strict,
    has_unparseable,
    unparseable_cells,
)
from tablewash.operators.dedup import keep_first
from tablewash.operators.filters import filter_flag
from tablewash.operators.ordering import with_position
from tablewash.sources.dataset import METADATA_COLUMNS

FLAG_VALUES = ("True", "False")

# An unparseable value in a strict column indicates a corrupt export; elsewhere it becomes null.
STRICT_CONVERSIONS = {
    "id": to_integer,
    "budget": to_integer,
    "popularity": to_decimal,
    "release_date": to_iso_date,
}
LENIENT_CONVERSIONS = {
    "revenue": to_decimal,
    "runtime": to_decimal,
    "vote_average": to_decimal,
    "vote_count": to_integer,
}
_TEXT_COLUMNS = [
    name
    for name in METADATA_COLUMNS
    if name not in {"adult", "video", *STRICT_CONVERSIONS, *LENIENT_CONVERSIONS}
]
_SAFE_CONVERSIONS = {
    **LENIENT_CONVERSIONS,
    "video": to_flag,
    **dict.fromkeys(_TEXT_COLUMNS, empty_to_null),
}

CATALOG_VALUE_COLUMNS = (
    "imdb_id",
    "title",
    "original_language",
    "release_date",
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
)

# These columns hold lists such as [{'id': 201, 'name': 'Drama'}], which are not valid JSON.
LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
_QUOTED_NAME_PATTERN = r"""'name': ('[^']*'|"[^"]*")"""


def is_not_adult() -> Column:
    """Return true for non-adult rows. Also excludes corrupt rows, whose flag holds other text."""
    return col("adult") == "False"


def not_adult(raw_df: DataFrame) -> DataFrame:
    """Keep non-adult rows and drop the `adult` column."""
    return filter_flag(raw_df, "adult", "False")


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast each column to its target type. Empty and unparseable strings become null."""
    return cast_lenient(raw_df, {**STRICT_CONVERSIONS, **_SAFE_CONVERSIONS})


def clean(raw_df: DataFrame) -> DataFrame:
    """Return typed non-adult rows. Raises `ConversionError` if a strict column is unparseable."""
    return cast_lenient(
        cast_strict(not_adult(raw_df), STRICT_CONVERSIONS), _SAFE_CONVERSIONS
    )


def is_invalid() -> Column:
    """Return true for rows that would make `clean` fail, and false or null otherwise."""
    return is_not_adult() & has_unparseable(STRICT_CONVERSIONS)


def validation_errors() -> Column:
    """Return a (column_name, raw_text) entry for each value in a row that fails strict casting."""
    return unparseable_cells(STRICT_CONVERSIONS)


def split_invalid(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split non-adult rows into typed valid rows and raw invalid rows with a `faults` column."""
    valid_df = not_adult(raw_df).filter(~has_unparseable(STRICT_CONVERSIONS))
    return cast_columns(valid_df), raw_df.filter(is_invalid()).withColumn(
        "faults", validation_errors()
    )


def catalog_rows(raw_df: DataFrame) -> DataFrame:
    """Return typed non-adult rows with a non-null `id`, renamed to `movie_id`."""
    return (
        cast_columns(not_adult(raw_df))
        .withColumnRenamed("id", "movie_id")
        .dropna(subset=["movie_id"])
    )


def catalog(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by `movie_id`, keeping the first row, so joins to the catalog never fan out."""
    return keep_first(catalog_rows(raw_df), ["movie_id"], ["row_no"])


def extract_names(list_col: Column) -> Column:
    """Extract names from one of `LIST_COLUMNS` in order, keeping duplicates and empty strings."""
    quoted_names = regexp_extract_all(list_col, lit(_QUOTED_NAME_PATTERN), 1)
    return transform(quoted_names, lambda name: substring(name, 2, length(name) - 2))


def genre_names() -> Column:
    """Return a film's distinct genres, with the primary genre first."""
    return array_distinct(array_remove(extract_names(col("genres")), ""))


def explode_list_columns(films_df: DataFrame) -> DataFrame:
    """Return one row per film, list column and distinct name, with its first 1-based position."""
    unpivoted_df = films_df.unpivot(
        "movie_id", list(LIST_COLUMNS), "column_name", "text"
    )
    exploded_names = posexplode_outer(extract_names(col("text"))).alias(
        "name_no", "entry_name"
    )
    return (
        unpivoted_df.select("movie_id", "column_name", exploded_names)
        .filter(col("entry_name") != "")
        .groupBy("movie_id", "column_name", "entry_name")
        .agg((F.min("name_no") + 1).alias("place"))
    )


def repair_split_rows(raw_df: DataFrame) -> DataFrame:
    """Reassemble rows that were split in two by an unquoted line break in `overview`.

    The head row ends with the first part of the overview. The tail is the next row, which starts
    with the rest of the overview, so all its values are shifted left.
    """
    overview_idx = METADATA_COLUMNS.index("overview")
    leading_cols = METADATA_COLUMNS[:overview_idx]
    trailing_cols = METADATA_COLUMNS[overview_idx + 1 :]
    shifted_cols = METADATA_COLUMNS[1 : len(trailing_cols) + 1]
    unused_cols = METADATA_COLUMNS[len(trailing_cols) + 1 :]

    # row_no may have gaps, so use consecutive positions to find the next row. Hint a sort-merge
    # join: positions compress so well that Spark would otherwise broadcast all of them.
    positions_df = with_position(raw_df.select("row_no"), ["row_no"]).hint("merge")
    heads_df = (
        raw_df.filter(coalesce(*trailing_cols).isNull())
        .join(positions_df, "row_no")
        .drop(*trailing_cols)
    )
    tails_df = (
        raw_df.filter(
            ~col("adult").isin(*FLAG_VALUES) & coalesce(*unused_cols).isNull()
        )
        .join(positions_df, "row_no")
        .select(
            (col("position") - 1).alias("position"),
            col("adult").alias("rest"),
            *(
                col(source_col).alias(target_col)
                for source_col, target_col in zip(shifted_cols, trailing_cols)
            ),
        )
    )
    overview = concat(coalesce("overview", lit("")), lit("\n"), "rest")
    joined_df = heads_df.join(tails_df, "position")
    return joined_df.select(
        "row_no", *leading_cols, overview.alias("overview"), *trailing_cols
    )
