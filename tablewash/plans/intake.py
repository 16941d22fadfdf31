"""Import the three source files as a dataset that the built-in queries can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from tablewash.operators.ordering import with_position
from tablewash.plans.load import Inputs, LoadOptions, read_records
from tablewash.sources.dataset import SCHEMAS, create_empty_df, write_table
from tablewash.sources.metadata_csv import read_metadata_csv
from tablewash.sources.ratings_csv import read_ratings_csv
from tablewash.storage import materialize


def _renumber_from_one(df: DataFrame, order: str) -> DataFrame:
    ranked_df = with_position(materialize(df), [order])
    return ranked_df.withColumn(order, col("position") + 1).drop("position")


def import_dataset(
    spark: SparkSession,
    inputs: Inputs,
    data_dir: str,
    options: LoadOptions = LoadOptions(),
) -> None:
    """Write the raw source data as a new dataset, with empty tables for later deliveries."""
    records_df = read_records(spark, inputs, options)
    wiki_df = records_df.select("record_no", to_json("record").alias("record_json"))
    metadata_df = read_metadata_csv(spark, inputs.metadata, options.null_markers)
    tables = {
        table_name: create_empty_df(spark, table_name) for table_name in SCHEMAS
    } | {
        "wiki_records": _renumber_from_one(wiki_df, "record_no"),
        "film_metadata": _renumber_from_one(metadata_df, "row_no"),
        "ratings": read_ratings_csv(spark, inputs.ratings),
    }
    for table_name, df in tables.items():
        write_table(df, data_dir, table_name)
