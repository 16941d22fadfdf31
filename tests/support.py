"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewash.operators.records import parse_records
from tablewash.sources.dataset import SCHEMAS


def dataset(name: str) -> str:
    """Return the directory of the named test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_database_url() -> str:
    """Return the JDBC URL for a new in-memory Derby database."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@contextmanager
def settings(values: dict[str, str | None]):
    """Temporarily override the Spark session config. A value of None unsets the key."""
    conf = SparkSession.active().conf

    def apply_config(config: dict[str, str | None]) -> None:
        for name, value in config.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)

    original_values = {name: conf.get(name, None) for name in values}
    try:
        apply_config(values)
        yield
    finally:
        apply_config(original_values)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is DDL or a dataset table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(rows, schema: str) -> DataFrame:
    """Build a DataFrame. See `make_arrow_table` for the `rows` and `schema` formats."""
    ddl = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), ddl)


def write_parquet(path: Path, rows, schema: str) -> None:
    """Write a Parquet file. See `make_arrow_table` for the `rows` and `schema` formats."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_dataset(directory: Path, **tables) -> str:
    """Write a dataset with the given rows and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), name)
    return str(directory)


def write_files(directory: Path, **contents: str) -> str:
    """Write the given files without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def make_records_df(*pages) -> DataFrame:
    """Parse dicts or raw JSON strings into a DataFrame of scraped records, numbered from 1."""
    json_strings = [
        page if isinstance(page, str) else json.dumps(page) for page in pages
    ]
    return parse_records(
        make_df(enumerate(json_strings, 1), "wiki_records"), "record_json"
    )


def page(number: int, fields: dict | None = None) -> dict:
    """Return a minimal valid film page record, merged with any extra `fields`."""
    link = f"https://titles.example.org/tt{number:07d}/"
    return {"imdb_link": link, "Director": "A. Vale", **(fields or {})}


def film(number: int, **fields) -> dict:
    """Return the metadata row that matches `page(number)`, merged with any extra `fields`."""
    id_fields = {"id": str(number), "imdb_id": f"tt{number:07d}"}
    return {"row_no": number, "adult": "False", **id_fields, **fields}


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def rows_of(result: DataFrame, *names: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting the named columns."""
    rows = (result.select(*names) if names else result).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_as_dict(result: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from `key_col` to `value_col`, asserting that the keys are unique."""
    pairs = result.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


@contextmanager
def started_queries(request, queries: dict, spark: SparkSession, data_dir: str):
    """Submit the queries needed by the module's selected tests and yield their futures by name.

    Each future resolves to an Arrow table. Query planning dominates the runtime on small tables,
    so the queries run concurrently.
    """

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    names = (
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(result: pa.Table, connection, statement: str) -> None:
    """Assert that `result` matches the SQL statement's columns and rows, ignoring row order."""
    relation = connection.sql(statement)
    assert result.column_names == relation.columns
    actual = _sorted_rows(result)
    expected = sorted(relation.fetchall(), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(result.column_names, actual_row, expected_row)
        mismatches = {name: (a, b) for name, a, b in pairs if not _values_equal(a, b)}
        assert (
            not mismatches
        ), f"found, expected: {mismatches} in the row {actual_row[:3]}"
    assert len(actual) == len(expected)
