"""Shared storage utilities: table sidecar files, scratch folders and checkpointing.

Intermediate results are stored under `spark.checkpoint.dir`, which all executors can access, so
they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tablewash.errors import TablewashError

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme Spark would resolve it to."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern relative to this folder."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self) -> int:
        """Return the total bytes under this path, which may also be a single file or a glob."""
        statuses = self._files.globStatus(self._hadoop_path(self.path)) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file; fail if it exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder; fail if the destination exists."""
        destination = self._child(new_name)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._child(name), destination
        ):
            raise TablewashError(f"Could not move {name} to {new_name} in {self.path}")


class _TempFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/tablewash-{purpose}-{uuid.uuid4().hex}"
        )
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._made)
        self._files.delete(self._made, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TablewashError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _TempFolder(spark, tempfile.gettempdir(), "checkpoints").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder that is deleted on application exit, and return its path."""
    return _TempFolder(spark, _get_checkpoint_root(spark), purpose).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and truncate its lineage. Cheaper than `materialize` for narrow data."""
    _get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large datasets: the session's setting, or else Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def count_parquet_rows(spark: SparkSession, *folders: str) -> int:
    """Count the rows in the Parquet files under `folders` using only footer metadata."""
    # Aggregate pushdown requires DataSource V2. Clone the session to preserve the caller's config.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return (
        cloned_session.read.schema("unused int")
        .parquet(*folders, recursiveFileLookup=True)
        .count()
    )


def materialize(
    frame: DataFrame, *partition_by: str, codec: str | None = None
) -> DataFrame:
    """Write `frame` to Parquet and read it back, for column pruning and accurate size estimates."""
    spark = frame.sparkSession
    path = f"{_scope_folder.get() or create_scratch_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within this context on exit. Intended for long-running jobs."""
    folder = _TempFolder(spark, _get_checkpoint_root(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across several writes. Lost blocks are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
