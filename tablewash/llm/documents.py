"""Shared helpers for document DataFrames, which have `doc_id`, `text` and any other columns.

Ids may be duplicated or null. Results are computed on a narrow projection and joined back on a
composite key of the id and a hash of the text, so rows with the same id and text are treated alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewash.operators.columns import column
from tablewash.operators.joins import join_balanced


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(col_name), lit("")))


def document_key() -> Column:
    """Return the composite join key `key` (id and text hash), which is never null."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (key, text) for every row, with the text sanitized."""
    return docs.select(document_key(), sanitize_text().alias("text"))


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders rows by `key`, null ids last, then by the `tiebreakers`."""
    return struct(col("key.doc_id").isNull().alias("is_nameless"), "key", *tiebreakers)


def join_on_document_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a table with one row per `key` to the documents, overwriting same-named columns."""
    result_cols = [name for name in results_df.columns if name != "key"]
    row_struct = struct(*map(column, docs.drop(*result_cols).columns))
    packed_df = docs.select(document_key(), row_struct.alias("_row"))
    return join_balanced(packed_df, results_df, ["key"], how, match_nulls=True).select(
        "_row.*", *result_cols
    )


def expand_struct(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting same-named columns."""
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(schema).names}
    )


def lot(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
