"""Read and write datasets: folders of raw inputs stored as `<table>.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.records import parse_records
from tablewash.storage import Folder

# The columns of the metadata export, in file order.
METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")

_METADATA_SCHEMA = ", ".join(f"{name} string" for name in METADATA_COLUMNS)
_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
_FILES_SCHEMA = "file_no bigint, file_name string, file_text string"

SCHEMAS = {
    "wiki_records": "record_no bigint, record_json string",
    "film_metadata": f"row_no bigint, {_METADATA_SCHEMA}",
    "ratings": _RATINGS_SCHEMA,
    "metadata_updates": f"update_no bigint, exported_at timestamp_ntz, {_METADATA_SCHEMA}",
    "rating_feed": f"{_RATINGS_SCHEMA}, received_at timestamp_ntz",
    "wiki_files": _FILES_SCHEMA,
    "metadata_files": _FILES_SCHEMA,
    "rating_files": _FILES_SCHEMA,
}

# Each Parquet row group is read by a single task, no matter how expensive it is to parse.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of a dataset table in bytes."""
    return Folder(spark, _table_path(data_dir, name)).size()


def create_empty_df(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet()


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to a new dataset; fail if the table already exists."""
    df.write.parquet(_table_path(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning it if it has too few row groups to use the available cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = get_table_size_bytes(spark, data_dir, name)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 + size_bytes // _ROW_GROUP_BYTES
        else df
    )


def read_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped pages as (record_no, record)."""
    return parse_records(
        read_table_repartitioned(spark, data_dir, "wiki_records"), "record_json"
    )


def read_archived_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of unparsed files as (file, text), the schema that the file parsers expect."""
    files = read_table_repartitioned(spark, data_dir, name)
    return files.selectExpr("file_no AS file", "file_text AS text")
