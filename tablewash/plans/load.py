"""Full load: read the three sources and write the film table and the raw ratings table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, xxhash64

from tablewash.concurrency import run_concurrently
from tablewash.errors import TableExistsError
from tablewash.operators.columns import rename_columns
from tablewash.plans import metadata, wiki
from tablewash.plans.films import (
    build_films,
    merge_sources,
    with_observed_counts,
    with_rating_counts,
)
from tablewash.plans.ratings import STORED_COUNT_NAMES
from tablewash.sinks.table import WriteMode
from tablewash.sinks.target import LoadReport, PendingLoad, Target, append_rows
from tablewash.sources.json_files import read_json_arrays, read_json_lines
from tablewash.sources.metadata_csv import read_metadata_csv
from tablewash.sources.ratings_csv import read_ratings_csv
from tablewash.storage import get_compression_codec, materialize, scratch_scope

log = logging.getLogger(__name__)

# A rating file is assigned to a single batch if at least this many files of its size fit in one.
FILES_PER_PORTION = 4


@dataclass(frozen=True)
class Inputs:
    """The paths of the three sources. Each is a file, a folder or a glob."""

    wiki: str
    metadata: str
    ratings: str


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load's input parsing, transformations and output table names.

    resolve_box_office_ranges: parse a range like '$10–12 million' as 12 million, as for budgets.
    drop_date_conflicts: drop pairs whose release dates indicate a false match.
    rating_counts: add the ten rating count columns to the film table.
    observed_ratings: use one count column per distinct rating value instead, regardless of scale.
    json_lines: read the scraped data as JSON Lines instead of one JSON array per file.
    null_markers: strings in the metadata, such as 'NA', to treat as null.
    """

    resolve_box_office_ranges: bool = False
    drop_date_conflicts: bool = False
    rating_counts: bool = True
    observed_ratings: bool = False
    json_lines: bool = False
    null_markers: tuple[str, ...] = ()
    film_table: str = "films"
    rating_table: str = "ratings"


def reconcile_films(
    records_df: DataFrame, typed_metadata_df: DataFrame, options: LoadOptions
) -> DataFrame:
    """Build films from both sources, applying the corrections enabled in `options`."""
    return build_films(
        records_df,
        typed_metadata_df,
        options.resolve_box_office_ranges,
        options.drop_date_conflicts,
    )


def film_table_rows(
    films_df: DataFrame, ratings: DataFrame, options: LoadOptions
) -> DataFrame:
    """Return the rows to write to the film table, with rating counts if enabled."""
    if not options.rating_counts:
        return films_df
    if options.observed_ratings:
        return with_observed_counts(films_df, ratings)
    return rename_columns(with_rating_counts(films_df, ratings), STORED_COUNT_NAMES)


def read_records(
    spark: SparkSession, inputs: Inputs, options: LoadOptions
) -> DataFrame:
    """Read the scraped wiki pages as (record_no, record)."""
    return (read_json_lines if options.json_lines else read_json_arrays)(
        spark, inputs.wiki
    )


def read_films(spark: SparkSession, inputs: Inputs, options: LoadOptions) -> DataFrame:
    """Read and merge both film sources, parsing them eagerly to fail fast on invalid input."""

    def clean_wiki() -> DataFrame:
        records_df = read_records(spark, inputs, options)
        return wiki.clean_films(
            records_df, options.resolve_box_office_ranges, eager=True
        )

    def clean_metadata() -> DataFrame:
        raw_df = read_metadata_csv(spark, inputs.metadata, options.null_markers)
        return metadata.clean(materialize(raw_df, codec=get_compression_codec(spark)))

    wiki_films_df, typed_metadata_df = run_concurrently(
        spark, clean_wiki, clean_metadata
    )
    return merge_sources(wiki_films_df, typed_metadata_df, options.drop_date_conflicts)


class _FileListing(NamedTuple):
    """A fingerprint of file paths, sizes and modification times, to detect changes between runs."""

    label: str
    total_bytes: int


def _list_files(spark: SparkSession, path: str) -> _FileListing:
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    digest, total_bytes = files_df.agg(
        F.hex(bit_xor(file_hash)), F.sum("length")
    ).first()
    return _FileListing(f"files_{digest}", total_bytes or 0)


def _load_tables(
    spark: SparkSession,
    inputs: Inputs,
    target: Target,
    options: LoadOptions,
    film_mode: WriteMode,
    rating_mode: WriteMode,
) -> list[LoadReport]:
    """Stage both tables, then commit the films followed by the ratings.

    The rating files, by far the largest input, are staged only after the other sources pass
    validation. They are parsed only once, because the counts are computed from the staged rows.
    """
    films_df = read_films(spark, inputs, options)
    ratings = read_ratings_csv(spark, inputs.ratings)
    film_table = target.table(spark, options.film_table)
    rating_table = target.table(spark, options.rating_table)
    # The label lets `resume_load` detect missing ratings. A failed reload is simply rerun.
    label = _list_files(spark, inputs.ratings).label if rating_mode == "append" else ""

    rating_load = PendingLoad(rating_table, ratings, rating_mode, label)
    film_table_df = film_table_rows(films_df, rating_load.rows(), options)
    film_load = PendingLoad(film_table, film_table_df, film_mode, label)
    return [film_load.commit(), rating_load.commit()]


def append_ratings(
    spark: SparkSession, path: str, target: Target, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Append raw ratings to the ratings table, creating it if it does not exist."""
    return append_rows(
        target.table(spark, options.rating_table), read_ratings_csv(spark, path)
    )


def load_catalog(
    spark: SparkSession,
    inputs: Inputs,
    target: Target,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Create the film table, then append all ratings.

    Fails before any write if the metadata is unparseable or the film table already exists. The
    existence check prevents a rerun from appending duplicate ratings.
    """
    target.table(spark, options.film_table).require_absent()
    return _load_tables(spark, inputs, target, options, "create", "append")


def reload_catalog(
    spark: SparkSession,
    inputs: Inputs,
    target: Target,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Overwrite both tables, preserving their definitions. Invalid input leaves both unchanged."""
    return _load_tables(spark, inputs, target, options, "replace", "replace")


def _partition_ratings(
    ratings: DataFrame, total_bytes: int, num_batches: int
) -> Callable[[range], DataFrame]:
    """Split ratings into deterministic batches and return a function that reads a range of them.

    Small files are assigned by path hash, so each batch opens only its own. Large files are
    hash-partitioned by row and materialized by batch so that they are parsed only once.
    """
    max_file_bytes = total_bytes // (num_batches * FILES_PER_PORTION)
    is_assigned_by_file = (col("_metadata.file_size") <= max_file_bytes) | lit(
        num_batches == 1
    )
    file_batch_id = pmod(xxhash64("_metadata.file_path"), num_batches)
    row_batch_id = pmod(xxhash64(*ratings.columns), num_batches)
    large_files_df = materialize(
        ratings.filter(~is_assigned_by_file).withColumn("portion", row_batch_id),
        "portion",
    )

    def read_batches(batch_ids: range) -> DataFrame:
        small_files_df = ratings.filter(
            is_assigned_by_file & file_batch_id.isin(*batch_ids)
        )
        return small_files_df.union(
            large_files_df.filter(col("portion").isin(*batch_ids)).drop("portion")
        )

    return read_batches


def resume_load(
    spark: SparkSession,
    inputs: Inputs,
    target: Target,
    options: LoadOptions = LoadOptions(),
    num_batches: int = 16,
    max_batches: int | None = None,
) -> int:
    """Load in batches, resuming where a previous run stopped.

    Ratings are split into `num_batches` batches regardless of file count. Each batch's label is
    committed together with its rows, so the tables themselves track progress. Fails if the rating
    files have changed since the first run. `max_batches` limits the batches loaded in this run, for
    example to fit a maintenance window. Returns the number of batches remaining.

    Also completes a `load_catalog` run that failed between its two commits, using a single batch.
    """
    film_table = target.table(spark, options.film_table)
    rating_table = target.table(spark, options.rating_table)
    files_label, total_bytes = _list_files(spark, inputs.ratings)
    plan_label = f"{files_label}_in_{num_batches}"
    batch_labels = (
        [files_label]
        if files_label in film_table.labels()
        else [f"{plan_label}_{batch_id}" for batch_id in range(num_batches)]
    )
    if film_table.exists() and not {files_label, plan_label} & film_table.labels():
        raise TableExistsError(
            f"{film_table.name} was loaded from other files or in other portions"
        )
    committed_labels = rating_table.labels()
    pending_batches = [
        (batch_id, label)
        for batch_id, label in enumerate(batch_labels)
        if label not in committed_labels
    ]
    if film_table.exists() and not pending_batches[:max_batches]:
        return len(pending_batches)

    with scratch_scope(spark):
        films_df = None if film_table.exists() else read_films(spark, inputs, options)
        read_batches = _partition_ratings(
            read_ratings_csv(spark, inputs.ratings), total_bytes, len(batch_labels)
        )
        if films_df is not None:
            film_table.create(
                film_table_rows(films_df, read_batches(range(num_batches)), options),
                plan_label,
            )
        for batch_id, label in pending_batches[:max_batches]:
            start_time = time.monotonic()
            with scratch_scope(spark):
                rating_table.append(read_batches(range(batch_id, batch_id + 1)), label)
            log.info(
                "%s: %s loaded in %.1f s",
                rating_table.name,
                label,
                time.monotonic() - start_time,
            )
    return len(pending_batches) - len(pending_batches[:max_batches])
