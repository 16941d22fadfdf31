"""Tests for physical plan and storage properties that matter on a cluster."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tablewash import storage
from tablewash.concurrency import run_concurrently
from tablewash.errors import TablewashError
from tablewash.operators import iteration
from tablewash.operators.joins import join_balanced
from tablewash.queries import inspection, profiles, reports
from tablewash.queries.sql import load_statements
from tablewash.sinks import merged_table
from tests.support import assert_same_rows, dataset, connect_duckdb, rows_of, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_unused_columns_are_pruned(spark, plan_of):
    plan = plan_of(inspection.filter_mismatch(spark, dataset("sf0.001")))
    assert "overview" not in plan and "Box office" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_to_own_aggregate_splits_skewed_key(spark, plan_of, how):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 4 > 0 THEN 0 WHEN id > 0 THEN id END AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(skew_join_conf):
        joined_df = join_balanced(
            skewed_df, skewed_df.groupBy("key").agg(F.min("id")), ["key"], how
        )
        joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_repeated_join_salts_skewed_key_without_reshuffling_cached_rows(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(iteration, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(iteration, "ROWS_PER_SALT", 100)
    skewed_df = storage.materialize(
        spark.range(9000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with iteration.repeated_join(skewed_df, "key") as join:
            joined_df = join(spark.range(9000).selectExpr("id AS key", "1 AS value"))
            partition_sizes = Counter(
                row[0] for row in joined_df.select(spark_partition_id()).collect()
            )
            plan_above_cache_scan = plan_of(joined_df).split("InMemoryTableScan")[0]
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 2000
    assert (
        "Exchange" not in plan_above_cache_scan
        and "Sort [" not in plan_above_cache_scan
    )


def test_merged_table_read_combines_only_changed_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "SMALL_TABLE_BYTES", 0)

    def sum_by_id(df):
        return df.groupBy("id").agg(
            F.sum("n").alias("n"), lit(True).alias("was_combined")
        )

    table = merged_table.MergedTable(spark, str(tmp_path), ["id"], sum_by_id)
    table.start(
        spark.range(10_000).selectExpr("id", "1L AS n", "false AS was_combined")
    )
    table.merge(
        spark.range(9998, 10_001).selectExpr("id", "1L AS n", "false AS was_combined")
    )
    combined_df = table.read().filter("was_combined")
    assert rows_of(combined_df, "id", "n") == [(9998, 2), (9999, 2), (10_000, 1)]
    assert table.read().count() == 10_001


@pytest.mark.parametrize(
    "query", [reports.film_identity_clusters, profiles.source_agreement]
)
def test_result_survives_executor_loss(spark, query):
    result_df = query(spark, dataset("sf0.001"))
    result_df.collect()
    # Simulate executor loss by dropping its shuffle output and cached blocks.
    executor_env = spark._jsc.sc().env()
    executor_env.mapOutputTracker().removeOutputsOnExecutor(executor_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb(dataset("sf0.001")),
        load_statements()[query.__name__],
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = storage.create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(
        checkpoint_dir
    ) and folder != storage.create_scratch_folder(spark, "test")


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(storage.materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with storage.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(map(Path.exists, scoped_files))
    assert (
        unscoped_file.exists()
        and create_scratch_file().exists()
        and not any(map(Path.exists, scoped_files))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TablewashError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )
