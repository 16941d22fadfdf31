"""Streaming aggregations over the live rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from tablewash.concurrency import run_concurrently
from tablewash.functions.dates import (
    SECONDS_PER_DAY,
    epoch_date,
    to_epoch_day,
    epoch_timestamp,
)
from tablewash.operators.history import sessionize
from tablewash.plans import ratings
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.merged_table import MergedTable
from tablewash.storage import materialize
from tablewash.streaming.job import (
    PublishedTable,
    BatchWriter,
    StreamJob,
    read_table_stream,
)

ALLOWED_LATENESS_HOURS = 48
SESSION_GAP_SECONDS = 1800


class LiveRatingCounts(StreamJob):
    """Maintains each movie's ten rating counts. Each batch publishes only the updated movies."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = PublishedTable(
            spark, f"{folder}/live_rating_counts", ["movie_id"]
        )

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        counts_df = ratings.rating_counts(
            read_table_stream(self.spark, input_path, "rating_feed")
        )
        return {"live_rating_counts": (counts_df, self._counts.publish)}

    def read(self) -> DataFrame:
        return self._counts.read().drop("changed_in")


class DailyActivity(StreamJob):
    """Counts valid ratings per movie and UTC day. Late-arriving rows are written to `late_rows`.

    Lateness depends only on a row's own `rated_at` and `received_at`, and each batch's totals are
    merged into a table. No watermark is used, so no rows are dropped regardless of batch
    boundaries or arrival order.
    """

    _KEYS = ("movie_id", "rated_on")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = MergedTable(
            spark, f"{folder}/daily_activity", self._KEYS, self._add_up
        )
        self.late_rows = FolderTable(spark, f"{folder}/late_ratings")
        self.appended_tables = [self.late_rows]

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        feed_df = ratings.valid_feed_rows(
            read_table_stream(self.spark, input_path, "rating_feed")
        )
        return {"daily_activity": (feed_df, self._store)}

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        day_end = (to_epoch_day(col("rated_at")).cast("bigint") + 1) * SECONDS_PER_DAY
        is_late = col("received_at") > epoch_timestamp(
            day_end + ALLOWED_LATENESS_HOURS * 3600
        )
        increments_df = batch_df.select(
            "movie_id",
            epoch_date(col("rated_at")).alias("rated_on"),
            when(is_late, 0).otherwise(1).cast("bigint").alias("on_time_count"),
            when(is_late, 1).otherwise(0).cast("bigint").alias("late_count"),
            when(is_late, 0).otherwise(col("rating")).alias("rating_sum"),
        )
        run_concurrently(
            self.spark,
            lambda: self._days.merge(increments_df, batch_label),
            lambda: self.late_rows.append(batch_df.filter(is_late), batch_label),
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("on_time_count", "late_count", "rating_sum")
        )
        return df.groupBy(*self._KEYS).agg(*sums)

    def read(self) -> DataFrame:
        mean_rating = try_divide("rating_sum", "on_time_count")
        return (
            self._days.read().withColumn("mean_rating", mean_rating).drop("rating_sum")
        )


class LanguageVolume(StreamJob):
    """Counts valid ratings by received date and language, including movies not in the catalog."""

    _KEYS = ("received_on", "is_listed", "original_language")

    def __init__(self, spark: SparkSession, folder: str, catalog_df: DataFrame):
        super().__init__(spark, folder)
        self._volume = MergedTable(
            spark, f"{folder}/language_volume", self._KEYS, self._add_up
        )
        self._languages = materialize(
            catalog_df.select(
                "movie_id", "original_language", lit(True).alias("is_listed")
            )
        )

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        feed_df = ratings.valid_feed_rows(
            read_table_stream(self.spark, input_path, "rating_feed")
        )
        return {"language_volume": (feed_df, self._store)}

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Pre-aggregate by movie and day so that popular movies do not skew the join.
        movie_totals_df = batch_df.groupBy(ratings.received_on(), "movie_id").agg(
            *ratings.total_aggregates()
        )
        enriched_df = movie_totals_df.join(self._languages, "movie_id", "left").fillna(
            {"is_listed": False}
        )
        self._volume.merge(enriched_df.drop("movie_id"), batch_label)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("rating_count", "rating_sum"))
        return df.groupBy(*self._KEYS).agg(*sums)

    def read(self) -> DataFrame:
        return self._volume.read().select(
            *self._KEYS, "rating_count", ratings.mean_rating()
        )


class RatingSessions(StreamJob):
    """Sessionizes each user's valid ratings. A late rating may extend or merge existing sessions.

    `session_window` closes sessions at the watermark and drops late data, so sessions are stored
    in a table instead, and each rating is merged in as a single-event session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sessions = MergedTable(
            spark, f"{folder}/rating_sessions", ["user_id"], self._join_spans
        )

    def flows(self, input_path: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        sessions_df = ratings.valid_feed_rows(
            read_table_stream(self.spark, input_path, "rating_feed")
        ).selectExpr(
            "user_id",
            "rated_at AS first_rated_at",
            "rated_at AS last_rated_at",
            "1L AS rating_count",
            "rating AS rating_sum",
        )
        return {"rating_sessions": (sessions_df, self._sessions.merge)}

    @staticmethod
    def _join_spans(sessions_df: DataFrame) -> DataFrame:
        return sessionize(
            sessions_df,
            key="user_id",
            start="first_rated_at",
            end="last_rated_at",
            gap=SESSION_GAP_SECONDS,
            sums=["rating_count", "rating_sum"],
        )

    def read(self) -> DataFrame:
        return (
            self._sessions.read().select("*", ratings.mean_rating()).drop("rating_sum")
        )
