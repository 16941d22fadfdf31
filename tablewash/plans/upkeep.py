"""Persisted tables that are maintained by incremental merges.

Each merge is atomic and safe to retry after a failure. The result does not depend on how deliveries
are batched or ordered, except for the scrape, where the first page seen for a film is kept.
`start` is a no-op if the table already exists.
"""

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, max_by, struct, when

from tablewash.concurrency import run_concurrently
from tablewash.functions.conversions import to_integer
from tablewash.operators.dedup import keep_first
from tablewash.operators.filters import is_untrue
from tablewash.operators.history import build_versions
from tablewash.operators.joins import join_balanced
from tablewash.plans import metadata, ratings, wiki
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.merged_table import MergedTable
from tablewash.sources.dataset import RATING_COLUMNS
from tablewash.sources.json_files import to_numbered_records, scan_json_arrays
from tablewash.sources.scan import REJECT_COLUMNS

TRACKED_COLUMNS = ("imdb_id", "title", "budget", "revenue")


@cache
def _update_rejection_reason() -> Column:
    return (
        when(col("exported_at").isNull(), "no_export_time")
        .when(to_integer(col("id")).isNull(), "no_film_number")
        .when(metadata.is_invalid(), "unreadable_value")
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with an export time, a movie ID and parseable values, cast to catalog types."""
    valid_rows = updates.filter(_update_rejection_reason().isNull())
    return metadata.cast_columns(valid_rows).withColumnRenamed("id", "movie_id")


def metadata_versions(raw_metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each film's version history of `TRACKED_COLUMNS`, starting at its undated catalog row."""
    exports = valid_updates(updates.filter(metadata.is_not_adult()))
    exports = keep_first(exports, ["movie_id", "exported_at"], [desc("update_no")])
    snapshots = exports.select("movie_id", "exported_at", *TRACKED_COLUMNS).unionByName(
        metadata.catalog(raw_metadata).select("movie_id", *TRACKED_COLUMNS),
        allowMissingColumns=True,
    )
    return build_versions(snapshots, "movie_id", "exported_at", TRACKED_COLUMNS)


class CurrentCatalog:
    """Catalog table holding the `values` columns from each film's latest export.

    Deleted films are kept as tombstones so that a late-arriving older export cannot restore them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        values: Sequence[str] = metadata.CATALOG_VALUE_COLUMNS,
    ):
        self._values = values
        self._films = MergedTable(
            spark, f"{folder}/catalog", ["movie_id"], self._newest_export
        )
        self.quarantine = FolderTable(spark, f"{folder}/quarantine/metadata_updates")

    def start(self, raw_metadata: DataFrame) -> None:
        """Create the table from a full export."""
        self._films.start(
            metadata.catalog(raw_metadata).selectExpr(
                "movie_id",
                *self._values,
                "CAST(NULL AS bigint) AS update_no",
                "CAST(NULL AS timestamp_ntz) AS exported_at",
                "false AS is_removed",
                "true AS was_in_start",
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert metadata updates. A row that is not marked as non-adult soft-deletes its film."""
        invalid_rows = updates.withColumn("reason", _update_rejection_reason()).dropna(
            subset=["reason"]
        )
        changes = valid_updates(updates).select(
            "movie_id",
            *self._values,
            "update_no",
            "exported_at",
            is_untrue(metadata.is_not_adult()).alias("is_removed"),
            lit(False).alias("was_in_start"),
        )
        run_concurrently(
            updates.sparkSession,
            lambda: self.quarantine.append_new(invalid_rows, ["update_no"]),
            lambda: self._films.merge(changes),
        )

    def _newest_export(self, rows: DataFrame) -> DataFrame:
        row_struct = struct(*self._values, "update_no", "exported_at", "is_removed")
        return (
            rows.groupBy("movie_id")
            .agg(
                max_by(row_struct, struct("exported_at", "update_no")).alias("newest"),
                bool_or("was_in_start").alias("was_in_start"),
            )
            .select("movie_id", "newest.*", "was_in_start")
        )

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Return current films with their `update_no` and `outcome`, optionally filtered to `ids`."""
        outcome = (
            when(col("update_no").isNull(), "untouched")
            .when(col("was_in_start"), "updated")
            .otherwise("inserted")
        )
        return (
            self._films.read(ids)
            .filter(~col("is_removed"))
            .select("movie_id", *self._values, "update_no", outcome.alias("outcome"))
        )


class ScrapedFilms:
    """Insert-only table of cleaned pages. Later scrapes add only films not already present."""

    def __init__(self, spark: SparkSession, folder: str):
        self._films = FolderTable(spark, f"{folder}/scraped_films")
        self.quarantine = FolderTable(spark, f"{folder}/quarantine/wiki_files")

    @staticmethod
    def _rows(records: DataFrame, source_file: Column) -> DataFrame:
        films = wiki.clean_films(records).filter(col("imdb_id").isNotNull())
        return films.withColumn("file", source_file.cast("string")).drop("record_no")

    def start(self, records: DataFrame) -> None:
        """Create the table from the full scrape."""
        if not self._films.exists():
            self._films.create(self._rows(records, lit(None)))

    def merge(self, files: DataFrame) -> None:
        """Insert new films from JSON array files, given as (file, text) rows."""
        scan = scan_json_arrays(files)
        scraped_films = self._rows(
            to_numbered_records(scan.rows), col("record_no.file")
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.quarantine.append_new(scan.rejects, REJECT_COLUMNS),
            lambda: self._films.append_new(scraped_films, ["imdb_id"]),
        )

    def read(self) -> DataFrame:
        """Return the films with their source `file`, which is null for the initial full scrape."""
        return self._films.read()


class LatestRatings:
    """Table of the latest rating for each user and film."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ratings = MergedTable(
            spark,
            f"{folder}/latest_ratings",
            ["user_id", "movie_id"],
            ratings.latest_ratings,
        )

    def start(self, rating_log: DataFrame) -> None:
        """Create the table from the rating log."""
        self._ratings.start(ratings.latest_ratings(rating_log))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the valid feed rows. A late-arriving rating never overwrites a newer one."""
        self._ratings.merge(ratings.valid_feed_rows(feed).select(*RATING_COLUMNS))

    def read(self) -> DataFrame:
        """Return one row per user and film."""
        return self._ratings.read()


class RatingDistributions:
    """Table of each film's ten rating counts, with every hourly delivery applied exactly once.

    Incrementing counts is not idempotent, so applied deliveries are tracked in a list. A merge
    writes the updated list under a unique label, then commits the counts with that label. The
    active list is the one referenced by the latest commit, so both are updated atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._counts = MergedTable(
            spark, f"{folder}/rating_counts", ["movie_id"], self._add_up
        )
        self._lists = f"{folder}/applied_deliveries"

    def start(self, rating_log: DataFrame) -> None:
        """Create the table from the rating log."""
        self._counts.start(ratings.rating_counts(rating_log))

    def applied_deliveries(self) -> DataFrame:
        """Return the `received_at` of every delivery included in the counts."""
        labels = [
            segment.label for segment in self._counts.folder.segments() if segment.label
        ]
        paths = [f"{self._lists}/{label}" for label in labels[-1:]]
        return self._spark.read.schema("received_at timestamp_ntz").parquet(*paths)

    def merge(self, feed: DataFrame, deliveries: DataFrame | None = None) -> None:
        """Add complete feed deliveries to the counts, skipping any that were already applied.

        If the feed's `received_at` values are already known, pass them as `deliveries` to avoid
        an extra scan.
        """
        deliveries = feed if deliveries is None else deliveries
        applied = self.applied_deliveries()
        label = uuid.uuid4().hex
        new_ratings = join_balanced(feed, applied, ["received_at"], "left_anti")
        all_deliveries = applied.unionByName(
            deliveries.select("received_at")
        ).distinct()
        all_deliveries.write.parquet(f"{self._lists}/{label}")
        self._counts.merge(ratings.rating_counts(new_ratings), label)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ratings.COUNT_COLUMNS.values())
        return counts.groupBy("movie_id").agg(*sums)

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Return one row per rated film, optionally filtered to `ids`."""
        return self._counts.read(ids)
