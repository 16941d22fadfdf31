"""A Parquet table with atomic writes that are safe to retry.

Each write creates a segment, such as `table_segment=00000007-add-batch_3`. The segment is written
under `_staged`, moved into the table folder, and committed by adding a `_SUCCESS` marker there. The
table consists of the last committed `all` segment plus the committed `add` segments after it. A
commit moves all other segments to `_retired`. Parquet readers ignore `_staged` and `_retired`, so
they see the current rows.

Only `read` is also consistent during a commit, because it checks the markers. Segments left visible
by a job that fails mid-commit are retired by the next write. Concurrent writers are not supported.
Nothing is deleted; `obsolete_paths` lists the paths that a retention policy may remove.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.concurrency import run_concurrently
from tablewash.errors import SchemaMismatchError, TableMissingError
from tablewash.operators.columns import select_columns
from tablewash.operators.joins import join_balanced
from tablewash.operators.screening import split_by_batch_keys
from tablewash.sinks.table import WriteMode, StagedWrite, Table
from tablewash.storage import (
    Folder,
    get_compression_codec,
    count_parquet_rows,
    materialize,
    create_scratch_folder,
)

# Below this size, shuffling the table is faster than pre-filtering it by the incoming keys.
SCREEN_FROM_BYTES = 64 * 2**20

_SEGMENT = "table_segment"
_SEGMENT_FILE = re.compile(rf"/{_SEGMENT}=(\d+)-(all|add)-(\w*)/[^/]+$")
_SCHEMA_FILE = "_schema.json"
_MARKER_FILE = "_SUCCESS"
_IN_VIEW = ""
_STAGED = "_staged/"
_RETIRED = "_retired/"


@dataclass(frozen=True, order=True)
class TableSegment:
    """The folder produced by a single write."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The folder name, which Spark interprets as a table partition."""
        return f"{_SEGMENT}={self.number:08d}-{self.kind}-{self.label}"


class FolderTable(Table):
    """A Parquet table stored at `path`, optionally partitioned by the `partition_by` columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.name = self._folder.path
        self._partition_by = list(partition_by)

    def segments(self) -> list[TableSegment]:
        """Return the table's current segments, oldest first."""
        committed = self._segments_holding(_MARKER_FILE)
        start = max(
            (i for i, segment in enumerate(committed) if segment.kind == "all"),
            default=0,
        )
        return committed[start:]

    def obsolete_paths(self) -> list[str]:
        """List superseded and abandoned segments, which can be deleted once their readers finish."""
        latest_number = max((segment.number for segment in self.segments()), default=0)
        return [
            f"{self.name}/{prefix}{segment.name}"
            for prefix in (_STAGED, _RETIRED)
            for segment in self._segments_holding(_SCHEMA_FILE, prefix)
            if segment.number < latest_number
        ]

    def size_of(self, segment: TableSegment) -> int:
        """Return the size of a segment in bytes."""
        return Folder(self.spark, f"{self.name}/{segment.name}").size()

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        committed = (
            self._segments_holding(_MARKER_FILE, prefix)
            for prefix in (_IN_VIEW, _RETIRED)
        )
        return {segment.label for segments in committed for segment in segments} - {""}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.segments())

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until the table is next replaced."""
        return self.read_segments(self.segments())

    def read_segments(
        self, segments: Sequence[TableSegment], prefix: str = _IN_VIEW
    ) -> DataFrame:
        """Read the rows of the given segments."""
        if not segments:
            raise TableMissingError(f"There is no table at {self.name}")
        schema = self._schema(segments[0], prefix)
        base_path = f"{self.name}/{prefix}"
        reader = self.spark.read.schema(schema)
        if not _has_segment_column(schema.names):
            # Spark needs a common basePath to read partitions from multiple folders.
            reader = reader.option("basePath", base_path)
        rows = reader.parquet(*(base_path + segment.name for segment in segments))
        return select_columns(rows, schema.names)

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self._count(self.segments())

    def watch_growth(self) -> Callable[[], int]:
        """Return a function that counts appended rows.

        Segments are immutable, so only those committed after this call are counted.
        """
        initial_segments = set(self.segments())
        return lambda: self._count(
            [s for s in self.segments() if s not in initial_segments]
        )

    def _count(self, segments: Sequence[TableSegment]) -> int:
        folders = [f"{self.name}/{segment.name}" for segment in segments]
        return count_parquet_rows(self.spark, *folders) if folders else 0

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str = "",
        predicate: Column | None = None,
    ) -> None:
        """Append only the rows whose keys are not in the table yet, making the write idempotent.

        `predicate` limits which stored rows are read. It must hold for every stored row whose key
        appears in `rows`.
        """
        if self.exists():
            existing_keys = (
                self.read() if predicate is None else self.read().filter(predicate)
            ).select(*keys)
            if self._folder.size() >= SCREEN_FROM_BYTES:
                rows = materialize(rows)
                existing_keys, _ = split_by_batch_keys(existing_keys, rows, keys)
            rows = join_balanced(
                rows, existing_keys, keys, "left_anti", match_nulls=True
            )
        self.append(rows, label)

    def compact(self) -> None:
        """Compact all segments into one, keeping the last label in case a stream replays it."""
        segments = self.segments()
        if len(segments) > 1:
            rows = self.read_segments(segments).hint("rebalance", *self._partition_by)
            self.replace(rows, segments[-1].label)

    def _stage(self, rows: DataFrame, mode: WriteMode, label: str) -> StagedWrite:
        rows = self._conform(rows)
        segment_lists = (
            self._segments_holding(_SCHEMA_FILE, prefix) for prefix in (_IN_VIEW, "_*/")
        )
        number = 1 + max(
            (segments[-1].number for segments in segment_lists if segments), default=0
        )
        segment = TableSegment(number, "add" if mode == "append" else "all", label)
        self._folder.create_text(
            f"{_STAGED}{segment.name}/{_SCHEMA_FILE}", rows.schema.json()
        )
        (
            rows.write.mode("append")
            .partitionBy(*self._partition_by)
            .option("compression", get_compression_codec(self.spark))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(f"{self.name}/{_STAGED}{segment.name}")
        )
        return StagedWrite(
            lambda: self.read_segments([segment], _STAGED),
            lambda: self._commit(segment),
        )

    def _commit(self, segment: TableSegment) -> None:
        self._folder.move(_STAGED + segment.name, segment.name)
        self._folder.create_text(f"{segment.name}/{_MARKER_FILE}", "")
        for obsolete in set(self._segments_holding(_SCHEMA_FILE)) - set(
            self.segments()
        ):
            self._folder.move(obsolete.name, _RETIRED + obsolete.name)

    def _segments_holding(
        self, file_name: str, prefix: str = _IN_VIEW
    ) -> list[TableSegment]:
        matches = map(
            _SEGMENT_FILE.search, self._folder.glob(f"{prefix}{_SEGMENT}=*/{file_name}")
        )
        return sorted(
            TableSegment(int(match[1]), match[2], match[3]) for match in matches
        )

    def _schema(self, segment: TableSegment, prefix: str = _IN_VIEW) -> StructType:
        schema_json = self._folder.read_text(f"{prefix}{segment.name}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self._partition_by and _has_segment_column(rows.columns):
            raise SchemaMismatchError(
                f"A partitioned table cannot have a column {_SEGMENT!r}"
            )
        segments = self.segments()
        if not segments:
            return rows
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in self._schema(segments[0])
        }
        mismatches = sorted(set(stored_types.items()) ^ set(rows.dtypes))
        if mismatches:
            raise SchemaMismatchError(
                f"The rows and {self.name} differ in {mismatches}"
            )
        return select_columns(rows, list(stored_types))


def _has_segment_column(names: Sequence[str]) -> bool:
    return _SEGMENT in map(str.lower, names)


def store(
    rows: DataFrame, folder: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table `name` with `rows` and read it back. Defaults to a scratch folder."""
    spark = rows.sparkSession
    table = FolderTable(
        spark, f"{folder or create_scratch_folder(spark, 'table')}/{name}", partition_by
    )
    table.replace(rows)
    return table.read()


def write_tables(
    tables: Mapping[str, DataFrame], folder: str | None
) -> dict[str, DataFrame]:
    """Write several tables concurrently with `store` and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(store, rows, folder, name) for name, rows in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))
