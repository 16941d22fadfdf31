"""Helpers for estimating task counts and running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BYTES_PER_TASK = 32 * 2**20
ROWS_PER_TASK = 500_000
# Unless this is set, Spark sizes file splits based on the number of cores available at scan time.
MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"


def estimate_tasks_for_bytes(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return a task count for the input size, at least the core and shuffle partition counts."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        input_bytes // BYTES_PER_TASK,
    )


def estimate_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and lets each partition fit in memory.

    Spark sizes tasks by compressed bytes, a poor estimate for rows that expand during processing.
    """
    return max(spark.sparkContext.defaultParallelism, -(-row_count // ROWS_PER_TASK))


def has_fixed_blocks(spark: SparkSession) -> bool:
    """Check whether file splits stay the same across scans, even if the executor count changes."""
    return spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None) is not None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
