"""Upserts into a `FolderTable` whose cost scales with batch size rather than table size.

A copy-on-write merge combines the batch with the stored rows and writes a new table version. For a
large table and a small batch that rewrite would dominate the cost, so merge-on-read is used
instead: the combined batch is appended as a change segment. Reads combine the changes with the base
rows they may affect; the other rows are not shuffled. Once the changes exceed a threshold, the next
merge compacts them into the base, which bounds write amplification.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.screening import split_by_batch_keys
from tablewash.sinks.folder_table import FolderTable

# Rewrite the table when it is below this size, or its changes reach this ratio or segment count.
SMALL_TABLE_BYTES = 4 * 2**20
MAX_CHANGED_SHARE = 0.25
MAX_CHANGE_SEGMENTS = 100


class MergedTable:
    """A table holding the result of applying `combine` to all rows ever merged into it.

    `combine` reduces rows with equal `keys` to the rows to store, such as the latest record or a
    sum. It must support partial aggregation: combining a subset first must not change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.folder = FolderTable(spark, path)
        self._keys = keys
        self._combine = combine

    def start(self, rows: DataFrame) -> None:
        """Create the table from already combined rows, unless it exists from an earlier run."""
        if not self.folder.exists():
            self.folder.create(rows)

    def merge(self, batch: DataFrame, label: str = "") -> None:
        """Merge a batch atomically. This is a no-op if `label` has already been committed."""
        if label and label in self.folder.labels():
            return
        sizes = [self.folder.size_of(segment) for segment in self.folder.segments()]
        if sizes and sizes[0] < SMALL_TABLE_BYTES:
            self.folder.replace(
                self._combine(self.folder.read().unionByName(batch)), label
            )
            return
        self.folder.append(self._combine(batch), label)
        if sizes and _needs_compaction(*sizes):
            self.compact()

    def compact(self) -> None:
        """Compact all changes into the base, so reads are plain scans until the next merge."""
        segments = self.folder.segments()
        if len(segments) > 1:
            self.folder.replace(self.read(), segments[-1].label)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching non-null `keys_df` keys (one scan)."""
        segments = self.folder.segments()
        if keys_df is not None:
            rows = self.folder.read_segments(segments).join(
                keys_df, list(self._keys), "left_semi"
            )
            return rows if len(segments) == 1 else self._combine(rows)
        base_df = self.folder.read_segments(segments[:1])
        if len(segments) == 1:
            return base_df
        changes_df = self.folder.read_segments(segments[1:])
        candidate_df, unaffected_df = split_by_batch_keys(
            base_df, changes_df, self._keys
        )
        return unaffected_df.unionByName(
            self._combine(candidate_df.unionByName(changes_df))
        )


def _needs_compaction(base_bytes: int, *change_bytes: int) -> bool:
    exceeds_size_ratio = sum(change_bytes) >= base_bytes * MAX_CHANGED_SHARE
    return exceeds_size_ratio or len(change_bytes) >= MAX_CHANGE_SEGMENTS
