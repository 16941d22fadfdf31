"""Tests for table sinks: create, append, replace and merge."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tablewash.sinks import folder_table, merged_table
from tablewash.sinks.folder_table import FolderTable
from tests.support import make_df, rows_of


def make_numbers_df(*values):
    return make_df(zip(values), "`n_0.5` bigint")


def test_segment_is_visible_only_after_commit(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.append(make_numbers_df(1), "first")
    table.append(make_numbers_df(2), "second")
    # Simulate a crash after writing the data files but before writing the _SUCCESS marker.
    next(tmp_path.glob("*second/_SUCCESS")).unlink()
    assert rows_of(table.read()) == [(1,)] and table.labels() == {"first"}
    for label in ("first", "second", "second"):
        table.append(make_numbers_df(3), label)
    assert rows_of(table.read()) == [(1,), (3,)]


def test_only_abandoned_and_superseded_segments_are_obsolete(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.stage(make_numbers_df(1), "append", "abandoned")
    assert table.obsolete_paths() == []
    table.append(make_numbers_df(2), "superseded")
    table.replace(make_numbers_df(3), "base")
    table.append(make_numbers_df(4), "added")
    table.stage(make_numbers_df(5), "append", "under_way")
    assert [path.split("-")[-1] for path in table.obsolete_paths()] == [
        "abandoned",
        "superseded",
    ]


@pytest.mark.parametrize("partition_by", [(), ["year"]])
def test_plain_parquet_readers_see_only_current_rows(spark, tmp_path, partition_by):
    table = FolderTable(spark, str(tmp_path), partition_by)
    batches = [make_df([(n, 1999)], "n int, year int") for n in range(4)]
    table.create(batches[0], "first")
    table.replace(batches[1])
    table.append(batches[2])
    table.stage(batches[3], "replace")
    with pytest.raises(Exception, match="bad input"):
        table.append(
            spark.range(1).selectExpr("int(raise_error('bad input')) AS n", "1 AS year")
        )
    assert rows_of(spark.read.parquet(str(tmp_path)), "n", "year") == [
        (1, 1999),
        (2, 1999),
    ]
    assert sorted(pq.read_table(tmp_path)["n"].to_pylist()) == [1, 2]
    assert table.labels() == {"first"}


def test_partitioned_table_preserves_schema_when_empty(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ["year"])
    schema = "year int, n int"
    table.create(make_df([], schema))
    assert table.read().columns == ["year", "n"]
    table.append(make_df([(1999, 1), (None, 2)], schema))
    assert rows_of(table.read()) == [(None, 2), (1999, 1)]
    assert len(list(tmp_path.glob("*/year=*"))) == 2


@pytest.mark.parametrize("is_large", [False, True])
def test_large_table_defers_compaction_until_segment_limit(
    spark, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(merged_table, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(merged_table, "MAX_CHANGED_SHARE", 100)
        monkeypatch.setattr(merged_table, "MAX_CHANGE_SEGMENTS", 2)
    table = merged_table.MergedTable(
        spark,
        str(tmp_path),
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )

    def merge_batch(label: str, *keys) -> None:
        table.merge(make_df([(key, 1) for key in keys], "key string, n bigint"), label)

    merge_batch("b0", "a", "b", None)
    merge_batch("b1", "a", "a")
    merge_batch("b1", "a", "a")
    assert table.folder.count() == 3 + is_large
    merge_batch("b2", None, "c", "a")
    assert rows_of(table.read()) == [(None, 2), ("a", 4), ("b", 1), ("c", 1)]
    merge_batch("b3", "c")
    merge_batch("b2", "c")
    assert len(table.folder.segments()) == 1
    assert rows_of(table.read()) == [(None, 2), ("a", 4), ("b", 1), ("c", 2)]
    merge_batch("b4", "b")
    table.compact()
    assert rows_of(table.folder.read()) == [(None, 2), ("a", 4), ("b", 2), ("c", 2)]


@pytest.mark.parametrize("screen_from", [folder_table.SCREEN_FROM_BYTES, 0])
def test_append_new_skips_existing_keys(spark, tmp_path, monkeypatch, screen_from):
    monkeypatch.setattr(folder_table, "SCREEN_FROM_BYTES", screen_from)
    table = FolderTable(spark, str(tmp_path))
    for batch_no, keys in enumerate(
        [[(1, None), (2, "b")], [(1, None), (2, "c"), (None, None)]] * 2
    ):
        table.append_new(
            make_df([(*key, batch_no) for key in keys], "a int, b string, no int"),
            ["a", "b"],
        )
    assert rows_of(table.read()) == [
        (None, None, 1),
        (1, None, 0),
        (2, "b", 0),
        (2, "c", 1),
    ]
