"""Common interface for Parquet folder tables and database tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from tablewash.errors import TableExistsError

# 'create' fails if the table exists. 'append' and 'replace' create it if needed, and 'replace'
# overwrites all rows while preserving the table definition.
WriteMode = Literal["create", "append", "replace"]


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are computed and durably staged, but not visible in the table until `commit()`."""

    read: Callable[[], DataFrame]
    commit: Callable[[], None]


class Table(ABC):
    """A named table with atomic writes.

    A write may have a `label`, which is committed with its rows and serves as an idempotency key.
    """

    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored rows."""

    @abstractmethod
    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""

    @abstractmethod
    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""

    @abstractmethod
    def _stage(self, rows: DataFrame, mode: WriteMode, label: str) -> StagedWrite:
        """Stage the write. Called by `stage` after the mode and label have been validated."""

    def watch_growth(self) -> Callable[[], int]:
        """Return a function that counts the rows appended since this call."""
        initial_count = self.count()
        return lambda: self.count() - initial_count

    def require_absent(self) -> None:
        """Raise `TableExistsError` if the table exists."""
        if self.exists():
            raise TableExistsError(f"{self.name} already exists")

    def stage(self, rows: DataFrame, mode: WriteMode, label: str = "") -> StagedWrite:
        """Compute the rows and validate them against the table, without committing the write."""
        if not re.fullmatch(r"\w*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        if mode == "create":
            self.require_absent()
        return self._stage(rows, mode, label)

    def create(self, rows: DataFrame, label: str = "") -> None:
        """Create the table; raise `TableExistsError` if it already exists."""
        self.stage(rows, "create", label).commit()

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite all rows, preserving the table schema."""
        self.stage(rows, "replace", label).commit()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows, creating the table if needed. A no-op if `label` is already committed."""
        if not (label and label in self.labels()):
            self.stage(rows, "append", label).commit()
