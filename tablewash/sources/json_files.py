"""Read scraped pages from JSON files of any size: arrays of heterogeneous objects or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from tablewash.functions.json_text import (
    parse_array_elements,
    has_closed_strings,
    nesting_change,
    parse_object_array,
    skeleton,
)
from tablewash.operators.columns import compute_once
from tablewash.operators.filters import drop_where
from tablewash.operators.records import parse_records, settle_keys
from tablewash.sources import parts
from tablewash.sources.files import InputFiles, read_nonempty_files
from tablewash.sources.lines import read_lines
from tablewash.sources.scan import (
    Scan,
    validate_files,
    check_file_text,
    build_scan,
    explode_entries,
)

JSON_ARRAY_SYNTAX = parts.SplitSyntax(
    "}", has_closed_strings, nesting_change, skeleton, depth=1
)


def scan_json_arrays(texts: DataFrame) -> Scan:
    """Parse (file, text) rows that each hold one JSON array into one `record` per object.

    A file is rejected entirely if it is not a single complete array. Non-object elements are
    rejected individually.
    """
    text, records = col("text"), col("records")
    parsed_df = compute_once(texts, "records", parse_object_array(text)).withColumns(
        {
            "file_fault": check_file_text().when(records.isNull(), "not_an_array"),
            "elements": when(exists(records, isnull), parse_array_elements(text)),
        }
    )
    record_element_pairs = arrays_zip(
        records, coalesce("elements", array()).alias("elements")
    )
    entries_df = explode_entries(parsed_df, record_element_pairs).withColumn(
        "record", col("entry.records")
    )
    entries_df = settle_keys(entries_df)
    entry_error = when(col("record").isNull(), "not_an_object")
    return build_scan(entries_df, entry_error, col("entry.elements"), "record")


def _parse_text_entries(texts: DataFrame) -> DataFrame:
    return scan_json_arrays(texts).entries


def _parse_part_entries(runs_df: DataFrame) -> DataFrame:
    # Every part but the first starts right after an element, so prepend an empty placeholder object.
    is_continuation = col("part_no") > 0
    prefix = when(is_continuation, "[{}")
    suffix = when(~col("is_last"), "]")
    array_text = concat(prefix.otherwise(""), "text", suffix.otherwise(""))
    arrays_df = parts.assemble_parts(runs_df).withColumn("text", array_text)
    entries_df = parts.parse_parts(arrays_df, scan_json_arrays)
    return drop_where(entries_df, is_continuation & (col("entry_no") == 0))


def scan_json_files(files: InputFiles) -> Scan:
    """Apply `scan_json_arrays` to files of any size, opened with `JSON_ARRAY_SYNTAX.separator`."""

    def parse_large_files(lines_df: DataFrame) -> DataFrame:
        runs_df = parts.split_into_runs(lines_df, JSON_ARRAY_SYNTAX)
        return parts.merge_parsed_parts(_parse_part_entries(runs_df), runs_df)

    return Scan(files.apply(_parse_text_entries, parse_large_files))


def to_numbered_records(df: DataFrame) -> DataFrame:
    """Convert scan rows to (record_no, record), where `record_no` sorts by file, then position."""
    return df.select(struct("file", "entry_no").alias("record_no"), "record")


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read records from JSON array files, numbered by file name. A malformed file fails the job."""

    def parse_large_files(lines_df: DataFrame) -> DataFrame:
        return parts.to_file_order(
            _parse_part_entries(parts.split_into_runs(lines_df, JSON_ARRAY_SYNTAX))
        )

    entries_df = read_nonempty_files(spark, path, JSON_ARRAY_SYNTAX.separator).apply(
        _parse_text_entries, parse_large_files
    )
    is_element = col("entry_no").isNotNull()
    return to_numbered_records(
        validate_files(entries_df, is_element, "Not a complete JSON array")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read records from JSON Lines, the cheapest format to read. A malformed line fails the job."""
    position = struct("block", monotonically_increasing_id().alias("id"))
    lines_df = read_lines(spark.read, path).filter(col("line").rlike(r"\S"))
    records_df = parse_records(lines_df.withColumn("entry_no", position), "line")
    is_object = col("record").isNotNull()
    return to_numbered_records(
        validate_files(records_df, is_object, "A line is no JSON object")
    )
