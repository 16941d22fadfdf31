"""Incremental refresh of the published film table.

The table is derived from three source tables, each maintained by its own merge. A batch is merged
into its source table, then only the affected films are upserted: full rows for page or metadata
batches, and only the counts for rating batches. Both steps are idempotent, so a batch whose
refresh failed can simply be retried.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, grouping, lit

from tablewash.concurrency import run_concurrently
from tablewash.operators.dedup import keep_first
from tablewash.operators.joins import join_balanced, join_lookup
from tablewash.operators.screening import split_by_batch_keys
from tablewash.plans import films, upkeep
from tablewash.plans.ratings import COUNT_COLUMNS
from tablewash.sinks.merged_table import MergedTable
from tablewash.sources.dataset import METADATA_COLUMNS
from tablewash.storage import materialize, scratch_scope

_METADATA_VALUE_COLUMNS = [
    name for name in METADATA_COLUMNS if name not in ("adult", "id")
]


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest full row for each film, with its latest rating counts.

    Counts never decrease, so the latest count is the maximum. Count-only rows have a null
    `refresh_no`. A film has at most one row per segment.
    """
    order_by = [desc_nulls_last("refresh_no")]
    # Use the same ordering for the counts and the deduplication so that they share one sort.
    ordered_window = Window.partitionBy("kaggle_id").orderBy(*order_by)
    film_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_counts = {
        name: F.max(name).over(film_window) for name in COUNT_COLUMNS.values()
    }
    return keep_first(rows.withColumns(max_counts), ["kaggle_id"], order_by)


class PublishedFilms:
    """Table with one row per catalog film that has a scraped page, including its rating counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.pages = upkeep.ScrapedFilms(spark, folder)
        self.catalog = upkeep.CurrentCatalog(spark, folder, _METADATA_VALUE_COLUMNS)
        self.counts = upkeep.RatingDistributions(spark, folder)
        self._films = MergedTable(
            spark, f"{folder}/published_films", ["kaggle_id"], _get_latest_records
        )

    def start(
        self, records: DataFrame, raw_metadata: DataFrame, rating_log: DataFrame
    ) -> None:
        """Initialize the tables from a full load, skipping any that already exist."""
        run_concurrently(
            self._spark,
            partial(self.pages.start, records),
            partial(self.catalog.start, raw_metadata),
            partial(self.counts.start, rating_log),
        )
        rows = self._build(self.pages.read(), self.catalog.read(), self.counts.read())
        self._films.start(rows.withColumn("refresh_no", lit(0)))

    def merge_scrape(self, files: DataFrame) -> None:
        """Merge scraped JSON array files, given as (file, text) rows. This is insert-only."""
        self.pages.merge(files)
        file_names = files.select(col("file").cast("string"))
        with scratch_scope(self._spark):
            batch_pages = materialize(
                join_balanced(self.pages.read(), file_names, ["file"], "left_semi")
            )
            catalog, _ = split_by_batch_keys(
                self.catalog.read(), batch_pages, ["imdb_id"]
            )
            self._store(self._build(batch_pages, catalog, self.counts.read()))

    def merge_metadata(self, updates: DataFrame) -> None:
        """Merge metadata updates, which can insert, update, relink or delete films."""
        self.catalog.merge(updates)
        self._refresh(upkeep.valid_updates(updates))

    def merge_ratings(self, feed: DataFrame) -> None:
        """Merge complete deliveries of the rating feed without reading pages or metadata."""
        grouped = feed.groupingSets(
            [["received_at"], ["movie_id"]], "received_at", "movie_id"
        )
        with scratch_scope(self._spark):
            batch_keys = materialize(
                grouped.agg((grouping("movie_id") == 0).alias("is_film"))
            )
            self.counts.merge(feed, deliveries=batch_keys.filter(~col("is_film")))
            counts = self.counts.read(batch_keys.filter("is_film").select("movie_id"))
            rows = counts.withColumnRenamed("movie_id", "kaggle_id")
            empty_films = self._films.folder.read().limit(0)
            self._films.merge(empty_films.unionByName(rows, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """Return the currently published films."""
        return self._films.read().filter(col("imdb_id").isNotNull()).drop("refresh_no")

    def _build(
        self, pages: DataFrame, catalog: DataFrame, counts: DataFrame
    ) -> DataFrame:
        pairs = films.match_sources(pages, catalog.withColumnRenamed("movie_id", "id"))
        return join_lookup(
            films.reconcile(pairs), counts, "kaggle_id", "movie_id", missing=0
        )

    def _refresh(self, updates: DataFrame) -> None:
        """Rebuild and upsert the updated films. Films that drop out get a tombstone row of nulls."""
        with scratch_scope(self._spark):
            ids = materialize(updates.select("movie_id").dropna().distinct())
            catalog = materialize(self.catalog.read(ids))
            rebuilt_films = self._build(
                self.pages.read(), catalog, self.counts.read(ids)
            )
            self._store(ids.toDF("kaggle_id").join(rebuilt_films, "kaggle_id", "left"))

    def _store(self, rows: DataFrame) -> None:
        last_segment_no = self._films.folder.segments()[-1].number
        self._films.merge(rows.withColumn("refresh_no", lit(last_segment_no)))
