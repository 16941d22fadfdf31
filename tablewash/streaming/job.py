"""Shared code for streaming jobs: sources, checkpointing and exactly-once writes.

Spark replays a micro-batch if it stopped before committing it. Every write carries the batch's
label, and a table skips labels it has already written, so no rows are lost or duplicated.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tablewash.operators.dedup import keep_first
from tablewash.sinks.folder_table import FolderTable
from tablewash.sinks.merged_table import MergedTable
from tablewash.sources.dataset import SCHEMAS
from tablewash.storage import scratch_scope

# Writes one micro-batch, given its DataFrame and label. Labels sort in batch order.
BatchWriter = Callable[[DataFrame, str], None]

# Split a large backlog into batches of about this size so that progress is checkpointed regularly.
MAX_BATCH_BYTES = 256 * 2**30
# By default Spark ignores files over a week older than the newest, which is common in backfills.
MAX_FILE_AGE = "36500d"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits batch size and accepts new files of any age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=MAX_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the named table's schema."""
    return (
        create_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir, recursiveFileLookup=True)
    )


class PublishedTable:
    """Output table of a streaming aggregation, holding the latest row for each key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        keep_latest = partial(keep_first, keys=keys, order=[desc("changed_in")])
        self._rows = MergedTable(spark, path, keys, keep_latest)

    def publish(self, changed_df: DataFrame, batch_label: str) -> None:
        """Upsert the rows changed by a micro-batch."""
        if batch_label in self._rows.folder.labels():
            # Evaluate the replayed batch anyway, or the aggregation will not commit its state.
            changed_df.write.format("noop").mode("append").save()
        else:
            self._rows.merge(
                changed_df.withColumn("changed_in", lit(batch_label)), batch_label
            )

    def read(self) -> DataFrame:
        """Return the current rows. Consumers can filter on `changed_in` to read incrementally."""
        return self._rows.read()


class StreamJob(ABC):
    """Base class for streaming jobs that keep tables and checkpoints in one shared directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.appended_tables: list[FolderTable] = []

    @abstractmethod
    def flows(self, input_dir: str) -> dict[str, tuple[DataFrame, BatchWriter]]:
        """Return each streaming DataFrame and its batch writer, keyed by stream name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def compact(self) -> None:
        """Compact the per-batch segments of append-only tables. The job must be stopped.

        Tables that the job merges into compact themselves.
        """
        for table in self.appended_tables:
            table.compact()

    def start(
        self, input_dir: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as '1 minute', or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            stream_df.writeStream.outputMode("update")
            .foreachBatch(partial(_write_batch, batch_writer))
            .option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, (stream_df, batch_writer) in self.flows(input_dir).items()
        ]

    def run(self, input_dir: str, interval: str | None = None) -> None:
        """Start the queries and block until all have terminated or one has failed."""
        queries = active_queries = self.start(input_dir, interval)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()


def _write_batch(store: BatchWriter, batch: DataFrame, number: int) -> None:
    with scratch_scope(batch.sparkSession):
        store(batch, f"batch_{number:09d}")
