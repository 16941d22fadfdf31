"""Parse results for input files: accepted entries, and rejected entries with a reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    when,
)

from tablewash.operators.columns import compute_once
from tablewash.storage import materialize

REJECT_COLUMNS = ("file", "entry_no", "reason", "rejected_text", "piece_no")


@dataclass(frozen=True)
class Scan:
    """The result of parsing files, including rejects so that no input is silently dropped.

    `entries` contains `REJECT_COLUMNS` and the parsed columns. Accepted entries have a null
    `reason`. A file that is rejected entirely has a null `entry_no`, and its text is preserved in
    one or more rows ordered by `piece_no`, starting at 0.
    """

    entries: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The accepted entries."""
        return self.entries.filter(col("reason").isNull()).drop(*REJECT_COLUMNS[2:])

    @property
    def rejects(self) -> DataFrame:
        """The rejected files and entries, with their rejection reason and raw text."""
        return self.entries.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)

    def materialized(self) -> "Scan":
        """Materialize the entries so that rows and rejects come from a single read of the files."""
        return Scan(materialize(self.entries))


def check_file_text() -> Column:
    """Start a `when` chain for `file_fault` with the file-level errors common to all formats."""
    text = col("text")
    return when(text == "", "empty_file").when(text.isNull(), "oversized_entry")


def validate_files(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add an assertion that fails the job, reporting the `file`, if a row violates `condition`."""
    return df.filter(
        assert_true(condition, concat(lit(f"{message}: "), "file")).isNull()
    )


def explode_entries(files_df: DataFrame, entries: Column) -> DataFrame:
    """Explode `entries` into (entry_no, entry) rows, or one null entry if `file_fault` is set.

    Only rejected files retain their text, to avoid copying it into every entry.
    """
    is_rejected = col("file_fault").isNotNull()
    exploded = posexplode_outer(when(~is_rejected, entries)).alias("entry_no", "entry")
    return (
        files_df.withColumn("file_text", when(is_rejected, col("text")))
        .withColumn("piece_no", when(is_rejected, 0).cast("bigint"))
        .select("*", exploded)
        .filter(is_rejected | col("entry_no").isNotNull())
        .withColumn("entry_no", col("entry_no").cast("bigint"))
    )


def build_scan(
    entries_df: DataFrame,
    entry_error: Column,
    raw_text: Column,
    *parsed_cols: Column | str,
) -> Scan:
    """Build a `Scan` from `explode_entries` output. `entry_error` is null for valid entries."""
    validated_df = compute_once(
        entries_df, "reason", coalesce("file_fault", entry_error)
    )
    rejected_text = when(col("reason").isNotNull(), coalesce("file_text", raw_text))
    return Scan(
        validated_df.withColumn("rejected_text", rejected_text).select(
            *REJECT_COLUMNS, *parsed_cols
        )
    )
