"""Read and split a corpus, stored as a directory of Parquet tables named `<table>.parquet`.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, toxic (for a subset of the documents)
benchmark   item_id, text
pages       page_id, url, html
embeddings  vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

NUM_FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _assign_fold() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the held-out test fold (a fifth of all ids)."""
    return _assign_fold().eqNullSafe(0)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split: rows whose `doc_id` is neither null nor held out."""
    return df.filter(_assign_fold() != 0)
