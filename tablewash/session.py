"""SparkSession builder with settings tuned for these jobs.

Results do not depend on these settings: every job returns the same rows in any time zone and with
ANSI mode on or off, and no job modifies the configuration of the session it is given.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tablewash.concurrency import (
    MIN_PARTITIONS_CONFIG_KEY,
    has_fixed_blocks,
    estimate_tasks_for_bytes,
)

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One film can have a third of all ratings, so handling the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is kept per film. Use RocksDB so it does not have to fit in executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming queries re-list every file in a micro-batch, by default with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Iterative jobs checkpoint at every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column operation costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("tablewash").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if not has_fixed_blocks(spark):
        # Fixed input splits allow numbering the lines of large files without materializing them.
        spark.conf.set(MIN_PARTITIONS_CONFIG_KEY, estimate_tasks_for_bytes(spark))
    return spark
