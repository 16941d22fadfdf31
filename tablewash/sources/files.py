"""Read input files as rows: one row per small file, and one per line for large files in splits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, sha2

from tablewash.concurrency import estimate_tasks_for_bytes
from tablewash.sources.lines import compute_file_digests, number_lines, read_lines
from tablewash.storage import Folder

# Files up to this size are read whole, which avoids a shuffle.
WHOLE_FILE_BYTES = 16 * 2**20

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class InputFiles:
    """Input files by size: `small` as (file, text) rows and `large`, if any, from `read_lines`."""

    small: DataFrame
    large: DataFrame | None = None

    def apply(
        self, transform_small: Transform, transform_large: Transform
    ) -> DataFrame:
        """Transform the small and large files separately and union the results."""
        df = transform_small(self.small)
        return df if self.large is None else df.unionByName(transform_large(self.large))

    def digests(self) -> DataFrame:
        """Return (file, digest) rows. Files with identical content have the same digest."""
        return self.apply(
            lambda texts: texts.select("file", sha2("text", 256).alias("digest")),
            lambda lines: compute_file_digests(number_lines(lines)),
        )


def read_nonempty_files(
    spark: SparkSession, path: str, separator: str = "\n"
) -> InputFiles:
    """Read the non-empty files under `path`. `separator` is the line delimiter for large files."""
    texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Coalesce, or Spark would launch a task and write an output file per few dozen tiny files.
    small = (
        texts.filter(col("_metadata.file_size") <= WHOLE_FILE_BYTES)
        .selectExpr("_metadata.file_path AS file", "value AS text")
        .coalesce(estimate_tasks_for_bytes(spark, Folder(spark, path).size()))
    )
    large = read_lines(spark.read, path, separator).filter(
        col("size") > WHOLE_FILE_BYTES
    )
    return InputFiles(small, None if large.isEmpty() else large)


def read_all_files(spark: SparkSession, path: str, separator: str = "\n") -> InputFiles:
    """Like `read_nonempty_files`, but include empty files, for jobs that must track every file."""
    files = read_nonempty_files(spark, path, separator)
    return InputFiles(
        files.small.unionByName(_find_empty_files(spark, path)), files.large
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return a scan's input paths as a `file` column, without collecting them into Python."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("file")


def _find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, text) for empty files, which Spark lists but never scans. Opens no files."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    listed_df = _list_input_files(files_df)
    # Normalize the join key: the listing returns 'file:///a' where a scan returns 'file:/a'.
    normalized_path = regexp_replace("file", "^([^:/]+):///", "$1:/").alias("file")
    scanned_df = files_df.selectExpr("_metadata.file_path AS file").coalesce(
        estimate_tasks_for_bytes(spark)
    )
    return listed_df.select(normalized_path, lit("").alias("text")).join(
        scanned_df, "file", "left_anti"
    )
