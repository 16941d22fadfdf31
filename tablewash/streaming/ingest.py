"""Streaming jobs that ingest rating files, the rating feed and scraped pages into base tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, min_by, struct

from tablewash.concurrency import run_concurrently, estimate_tasks_for_bytes
from tablewash.functions.dates import to_epoch_day
from tablewash.operators.joins import join_balanced
from tablewash.operators.records import parse_records
from tablewash.plans import ratings, wiki
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.merged_table import MergedTable
from tablewash.sources.dataset import RATING_COLUMNS, create_empty_df
from tablewash.sources.lines import (
    compute_file_digests,
    number_lines_by_id,
    read_lines,
    add_line_ids,
)
from tablewash.sources.ratings_csv import KNOWN_HEADERS, scan_rating_lines
from tablewash.storage import Folder, materialize
from tablewash.streaming.job import (
    BatchWriter,
    StreamJob,
    create_stream_reader,
    read_table_stream,
)


class RatingFileLoader(StreamJob):
    """Appends rating CSV files to a table, deduplicating files by content regardless of name."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ratings = FolderTable(spark, f"{folder}/ratings")
        self._loaded = FolderTable(spark, f"{folder}/loaded_files")
        self.quarantine = FolderTable(spark, f"{folder}/quarantine/rating_files")
        self.appended_tables = [self._ratings, self._loaded, self.quarantine]

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        lines_df = read_lines(create_stream_reader(self.spark), input_path)
        return {
            "rating_files": (
                lines_df,
                partial(self._store, Folder(self.spark, input_path)),
            )
        }

    def _store(
        self, input_folder: Folder, lines_df: DataFrame, batch_label: str
    ) -> None:
        # Coalesce and materialize: the lines are read four times, and a batch often consists of
        # thousands of small files.
        staged_df = materialize(
            add_line_ids(
                lines_df.coalesce(
                    estimate_tasks_for_bytes(self.spark, input_folder.size())
                )
            )
        )
        lines_df = number_lines_by_id(staged_df, KNOWN_HEADERS)
        new_files_df = (
            compute_file_digests(lines_df)
            .groupBy("digest")
            .agg(F.min("file").alias("file"))
        )
        if self._loaded.exists():
            new_files_df = new_files_df.join(self._loaded.read(), "digest", "left_anti")
        new_files_df = materialize(new_files_df)
        scan = scan_rating_lines(
            join_balanced(lines_df, new_files_df, ["file"], "left_semi")
        )
        run_concurrently(
            self.spark,
            lambda: self._ratings.append(
                scan.rows.select(*RATING_COLUMNS), batch_label
            ),
            lambda: self.quarantine.append(scan.rejects, batch_label),
        )
        # Record the loaded files last, so that a retried batch still treats the same files as new.
        self._loaded.append(new_files_df, batch_label)

    def read(self) -> DataFrame:
        is_loaded = self._ratings.exists()
        return (
            self._ratings.read()
            if is_loaded
            else create_empty_df(self.spark, "ratings")
        )


class FeedDeduplicator(StreamJob):
    """Appends valid feed rows to a table, dropping duplicates no matter how late they arrive.

    A watermark would evict old rows from state, and without one the state would grow as large as
    the table. Each batch is instead deduplicated against the table's matching weekly partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ratings = FolderTable(spark, f"{folder}/distinct_ratings", ["week_no"])
        self.quarantine = FolderTable(spark, f"{folder}/quarantine/rating_feed")
        self.appended_tables = [self._ratings, self.quarantine]

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        return {
            "distinct_ratings": (
                read_table_stream(self.spark, input_path, "rating_feed"),
                self._store,
            )
        }

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                ratings.rejected_feed_rows(batch_df), batch_label
            ),
            lambda: self._append_valid(batch_df, batch_label),
        )

    def _append_valid(self, batch_df: DataFrame, batch_label: str) -> None:
        week_no = floor(to_epoch_day(col("rated_at")) / 7).alias("week_no")
        valid_df = ratings.valid_feed_rows(batch_df).select(*RATING_COLUMNS, week_no)
        partition_filter = col("week_no").isin(
            valid_df.agg(collect_set("week_no")).first()[0]
        )
        self._ratings.append_new(
            valid_df.distinct(), RATING_COLUMNS, batch_label, partition_filter
        )

    def read(self) -> DataFrame:
        return self._ratings.read().select(*RATING_COLUMNS)


class PageCleaner(StreamJob):
    """Maintains the earliest cleaned page and an occurrence count for each movie."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._films = MergedTable(
            spark, f"{folder}/clean_pages", ["imdb_id"], self._earliest_page
        )

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        records_df = parse_records(
            read_table_stream(self.spark, input_path, "wiki_records"), "record_json"
        )
        pages_df = wiki.filter_film_pages(records_df).filter(col("imdb_id").isNotNull())
        typed_df = pages_df.select(
            *wiki.typed_columns(), lit(1).cast("bigint").alias("sightings")
        )
        return {"clean_pages": (typed_df, self._films.merge)}

    @staticmethod
    def _earliest_page(pages_df: DataFrame) -> DataFrame:
        page_struct = struct(
            *(name for name in wiki.CLEAN_COLUMNS if name != "imdb_id")
        )
        return (
            pages_df.groupBy("imdb_id")
            .agg(
                min_by(page_struct, "record_no").alias("page"),
                F.sum("sightings").alias("sightings"),
            )
            .select("imdb_id", "page.*", "sightings")
        )

    def read(self) -> DataFrame:
        return self._films.read()
