"""Read ratings from unquoted CSV files with headers. Files of any size are split across tasks."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, size, split, trim, when

from tablewash.functions.conversions import marker_to_null, to_decimal, to_integer
from tablewash.operators.casting import cast_lenient
from tablewash.sources.dataset import RATING_COLUMNS
from tablewash.sources.files import InputFiles
from tablewash.sources.lines import number_lines, split_lines, strip_carriage_return
from tablewash.sources.scan import Scan, build_scan

# Header, schema and type converters for a ratings file, in RATING_COLUMNS order.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
_FILE_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
_COLUMN_CONVERTERS = dict(
    zip(RATING_COLUMNS, (to_integer, to_integer, to_decimal, to_integer))
)

_HEADER_PERMUTATIONS = list(permutations(RATING_HEADER))
KNOWN_HEADERS = tuple(",".join(order) for order in _HEADER_PERMUTATIONS)


def read_ratings_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files with the declared schema. A header mismatch or malformed line fails the job."""
    df = spark.read.csv(
        path,
        schema=_FILE_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return df.toDF(*RATING_COLUMNS)


def _get_field_by_header(heading: str) -> Column:
    index_by_layout = expr(
        f"array{tuple(order.index(heading) for order in _HEADER_PERMUTATIONS)}"
    )
    return trim(get("fields", get(index_by_layout, col("layout") - 1)))


def scan_rating_lines(lines_df: DataFrame) -> Scan:
    """Parse lines numbered with `KNOWN_HEADERS` into `RATING_COLUMNS`.

    `entry_no` is the line number. The header must contain exactly the four expected fields, in any
    order, or the entire file is rejected. Lines with the wrong field count or a non-numeric value
    are rejected individually.
    """
    line = col("line")
    line_no = col("line_no")
    header_no = col("header_no")
    has_valid_header = col("layout") > 0
    # For a rejected file, preserve the first line and all non-blank lines as its rejected text.
    is_preserved_line = (line_no == 0) | (line != "")
    is_entry = when(has_valid_header, (line_no > header_no) & (line != "")).otherwise(
        is_preserved_line
    )
    entries_df = (
        lines_df.withColumn("line", strip_carriage_return(line))
        .filter(is_entry)
        .withColumns(
            {
                "entry_no": when(has_valid_header, line_no),
                "piece_no": when(~has_valid_header, line_no),
                "file_fault": when(col("size") == 0, "empty_file").when(
                    ~has_valid_header, "wrong_header"
                ),
                "file_text": line,
                "fields": split(line, ","),
            }
        )
    )
    raw_fields = dict(zip(RATING_COLUMNS, map(_get_field_by_header, RATING_HEADER)))
    # Non-numeric values cast to null, so detect them by comparing null counts before and after.
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in RATING_COLUMNS))
    typed_df = (
        entries_df.withColumns(raw_fields)
        .transform(cast_lenient, dict.fromkeys(raw_fields, marker_to_null))
        .withColumn("blank_count", null_count)
        .transform(cast_lenient, _COLUMN_CONVERTERS)
    )
    has_wrong_field_count = size("fields") != len(RATING_HEADER)
    has_cast_failure = null_count > col("blank_count")
    entry_error = when(has_wrong_field_count, "wrong_field_count").when(
        has_cast_failure, "not_a_number"
    )
    return build_scan(typed_df, entry_error, line, *RATING_COLUMNS)


def scan_rating_files(files: InputFiles) -> Scan:
    """Apply `scan_rating_lines` to files of any size."""
    lines_df = files.apply(
        lambda texts_df: split_lines(texts_df, KNOWN_HEADERS),
        lambda raw_lines_df: number_lines(raw_lines_df, KNOWN_HEADERS),
    )
    return scan_rating_lines(lines_df)
