"""Load a delivery of raw files, any of which may be malformed.

Unlike `plans.load`, which fails fast, these jobs write invalid files and rows to quarantine
tables under `<folder>/quarantine`, load the rest, and report counts for both.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    map_values,
    nullif,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tablewash.concurrency import run_concurrently
from tablewash.errors import LoadValidationError, TablewashError
from tablewash.functions.cells import cell_kind, as_string
from tablewash.operators.columns import compute_once, fill_nulls
from tablewash.operators.joins import join_balanced
from tablewash.plans import metadata
from tablewash.plans.load import Inputs, LoadOptions, film_table_rows, reconcile_films
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.target import PendingLoad, Target
from tablewash.sources.dataset import METADATA_COLUMNS, RATING_COLUMNS
from tablewash.sources.files import InputFiles, read_all_files
from tablewash.sources.json_files import (
    JSON_ARRAY_SYNTAX,
    to_numbered_records,
    scan_json_files,
)
from tablewash.sources.metadata_csv import scan_metadata_files
from tablewash.sources.ratings_csv import scan_rating_files
from tablewash.sources.scan import REJECT_COLUMNS, Scan
from tablewash.storage import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileFormat:
    """The parser for a source's files and the `separator` used to split large files."""

    parse: Callable[[InputFiles], Scan]
    separator: str = "\n"

    def scan(self, spark: SparkSession, path: str) -> Scan:
        """Read and parse the files under a path."""
        return self.parse(read_all_files(spark, path, self.separator))


WIKI = "wiki_files"
METADATA = "metadata_files"
RATINGS = "rating_files"
FORMATS = {
    WIKI: FileFormat(scan_json_files, JSON_ARRAY_SYNTAX.separator),
    METADATA: FileFormat(scan_metadata_files),
    RATINGS: FileFormat(scan_rating_files),
}


@dataclass(frozen=True)
class SourceReport:
    """Counts of loaded rows, rejected rows and rejected files for one source."""

    source: str
    rows_loaded: int
    rows_rejected: int
    files_rejected: int


def quarantine(spark: SparkSession, folder: str, source: str) -> FolderTable:
    """Return the quarantine table for a source's rejected files and rows."""
    return FolderTable(spark, f"{folder}/quarantine/{source}")


def _quarantine_rejects(scan: Scan, folder: str, source: str) -> None:
    quarantine(scan.entries.sparkSession, folder, source).append_new(
        scan.rejects, REJECT_COLUMNS
    )


def ingest_files(spark: SparkSession, source: str, path: str, folder: str) -> DataFrame:
    """Read one source's files, quarantine the rejects, and return the accepted rows."""
    scan = FORMATS[source].scan(spark, path).materialized()
    _quarantine_rejects(scan, folder, source)
    return scan.rows


def record_overview(df: DataFrame) -> DataFrame:
    """Replace `record` with summary columns: key counts by value type, title and IMDb link."""
    record = col("record")
    value_types = transform(map_values(record), cell_kind)
    summary_cols = {
        "key_count": size(record),
        "null_keys": size(F.filter("kinds", lambda value_type: value_type == "null")),
        "list_keys": size(F.filter("kinds", lambda value_type: value_type == "list")),
        "title": as_string(record["title"]),
        "imdb_link": as_string(record["imdb_link"]),
    }
    return (
        df.withColumn("kinds", value_types)
        .withColumns(summary_cols)
        .drop("record", "kinds")
    )


def load_delivery(
    spark: SparkSession,
    inputs: Inputs,
    target: Target,
    options: LoadOptions = LoadOptions(),
    quarantine_folder: str | None = None,
) -> list[SourceReport]:
    """Create the film table and append the ratings, using only a delivery's valid rows.

    Quarantine tables are written under `quarantine_folder`, which defaults to the target location.
    """
    if target.is_database and not quarantine_folder:
        raise TablewashError(
            "A delivery into a database needs a folder for its quarantine"
        )
    folder = quarantine_folder or target.location
    film_table = target.table(spark, options.film_table)
    rating_table = target.table(spark, options.rating_table)
    film_table.require_absent()

    (wiki_df, metadata_df, parsed_ratings_df), reports = zip(
        *_run_per_source(_validate_source, spark, inputs, folder)
    )
    ratings = parsed_ratings_df.select(*RATING_COLUMNS)
    typed_metadata_df = metadata.cast_columns(metadata.not_adult(metadata_df))
    films_df = reconcile_films(to_numbered_records(wiki_df), typed_metadata_df, options)
    for pending_load in run_concurrently(
        spark,
        lambda: PendingLoad(
            film_table, film_table_rows(films_df, ratings, options), "create"
        ),
        lambda: PendingLoad(rating_table, ratings, "append"),
    ):
        pending_load.commit()
    for report in reports:
        log.info("%s", report)
    return list(reports)


def audit_delivery(spark: SparkSession, inputs: Inputs, folder: str) -> DataFrame:
    """Write a table of accepted rows per source, and an `audit` table with one row per file.

    Returns the audit rows. Raises `LoadValidationError` if stored and accepted row counts differ.
    """
    audit_table = FolderTable(spark, f"{folder}/audit")
    audit_table.require_absent()
    audit_dfs = _run_per_source(_store_and_audit, spark, inputs, folder)
    audit_table.create(reduce(DataFrame.unionByName, audit_dfs))
    return audit_table.read()


def _run_per_source(
    job: Callable, spark: SparkSession, inputs: Inputs, folder: str
) -> list:
    paths = {WIKI: inputs.wiki, METADATA: inputs.metadata, RATINGS: inputs.ratings}
    return run_concurrently(
        spark, *(partial(job, spark, *source, folder) for source in paths.items())
    )


def _audit_aggregates() -> list[Column]:
    is_rejected = col("reason").isNotNull()
    piece_no = col("piece_no")
    return [
        count_if(~is_rejected).alias("rows_loaded"),
        count_if(is_rejected & piece_no.isNull()).alias("rows_rejected"),
        count_if(piece_no == 0).alias("files_rejected"),
    ]


def _materialize_scan(scan: Scan, source: str) -> tuple[Scan, SourceReport]:
    """Materialize a scan and collect its audit metrics in the same pass."""
    observation = Observation()
    materialized_scan = Scan(
        scan.entries.observe(observation, *_audit_aggregates())
    ).materialized()
    return materialized_scan, SourceReport(source, **observation.get)


def _reject_unconvertible(scan: Scan) -> Scan:
    """Mark metadata rows that would fail strict casting as rejected, keeping existing rejects."""
    invalid_columns = array_join(metadata.validation_errors()["column_name"], ", ")
    reject_reason = when(
        metadata.is_invalid(), concat(lit("unreadable "), invalid_columns)
    )
    validated_df = compute_once(
        scan.entries, "reason", coalesce("reason", reject_reason)
    )
    row_json = when(col("reason").isNotNull(), to_json(struct(*METADATA_COLUMNS)))
    return Scan(
        validated_df.withColumn("rejected_text", coalesce("rejected_text", row_json))
    )


def _validate_source(
    spark: SparkSession, source: str, path: str, folder: str
) -> tuple[DataFrame, SourceReport]:
    """Quarantine a source's invalid files and rows, and return the valid rows with a report."""
    scan = FORMATS[source].scan(spark, path)
    scan, report = _materialize_scan(
        _reject_unconvertible(scan) if source == METADATA else scan, source
    )
    _quarantine_rejects(scan, folder, source)
    return scan.rows, report


def _find_duplicate_files(digests_df: DataFrame) -> DataFrame:
    """Return `same_as` per file: the first file with identical content, or null if it is first."""
    first_files_df = digests_df.groupBy("digest").agg(F.min("file").alias("first"))
    return join_balanced(digests_df, first_files_df, ["digest"]).select(
        "file", nullif("first", "file").alias("same_as")
    )


def _store_and_audit(
    spark: SparkSession, source: str, path: str, folder: str
) -> DataFrame:
    start_time = time.monotonic()
    file_format = FORMATS[source]
    files = read_all_files(spark, path, file_format.separator)
    scan, report = _materialize_scan(file_format.parse(files), source)
    table = FolderTable(spark, f"{folder}/{source}")
    run_concurrently(
        spark,
        partial(table.create, scan.rows),
        partial(_quarantine_rejects, scan, folder, source),
    )

    stored_count = table.count()
    accepted_count = report.rows_loaded
    if stored_count != accepted_count:
        raise LoadValidationError(
            f"{source}: {stored_count} rows stored, but {accepted_count} accepted"
        )

    duplicates_df = _find_duplicate_files(checkpoint(files.digests()))
    audit_df = duplicates_df.join(
        scan.entries.groupBy("file").agg(*_audit_aggregates()), "file", "left"
    )
    return fill_nulls(
        audit_df, ["rows_loaded", "rows_rejected", "files_rejected"]
    ).select(
        lit(source).alias("source_table"),
        "file",
        (col("files_rejected") == 0).alias("accepted"),
        "rows_loaded",
        "rows_rejected",
        "same_as",
        lit(time.monotonic() - start_time).alias("elapsed_seconds"),
    )
