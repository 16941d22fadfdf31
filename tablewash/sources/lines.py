"""Read line-based files as numbered lines with the columns in `LINE_COLUMNS`.

A file's header is its first non-blank line, or an arbitrary line if all are blank. On every row,
`header_no` is the header's line number and `layout` is the header's 1-based index in the caller's
list of known headers, or 0 if the header is unknown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_count,
    regexp_extract,
    split,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tablewash.concurrency import has_fixed_blocks
from tablewash.operators.joins import join_balanced
from tablewash.storage import materialize

LINE_COLUMNS = ("file", "size", "header_no", "layout", "line_no", "line")


def strip_bom(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, separator: str = "\n"
) -> DataFrame:
    """Read (file, size, block, line) rows in batch or streaming mode, split only on `separator`."""
    return reader.text(path, lineSep=separator, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _match_header(line: Column, headers: Sequence[str]) -> Column:
    return array_position(
        lit(list(headers)).cast("array<string>"), strip_carriage_return(line)
    )


def split_lines(texts_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Split (file, text) rows into numbered lines."""
    text = strip_bom(col("text"))
    leading_blank_lines = regexp_extract(text, r"\A(?:\r?\n)*+", 0)
    files_df = texts_df.select(
        "file",
        octet_length("text").alias("size"),
        regexp_count(leading_blank_lines, lit("\n")).alias("header_no"),
        split(text, "\n").alias("lines"),
    )
    bigint_casts = {
        name: col(name).cast("bigint") for name in ("size", "header_no", "line_no")
    }
    return (
        files_df.withColumn("layout", _match_header(get("lines", "header_no"), headers))
        .select("*", posexplode_outer("lines").alias("line_no", "line"))
        .withColumns(bigint_casts)
        .select(*LINE_COLUMNS)
    )


def add_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add an `id` column to the output of `read_lines`, consecutive within each block."""
    return lines_df.withColumn("id", monotonically_increasing_id())


def number_lines(lines_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Assign line numbers to the output of `read_lines`. This scans the input twice.

    The lines are materialized first if block boundaries could differ between the two scans.
    """
    lines_df = add_line_ids(lines_df)
    stable_df = (
        lines_df if has_fixed_blocks(lines_df.sparkSession) else materialize(lines_df)
    )
    return number_lines_by_id(stable_df, headers)


def number_lines_by_id(lines_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Assign line numbers to the output of `add_line_ids`, whose ids must be stable across reads.

    Lines are counted within each block and joined to a table of per-block offsets, so no single
    task has to collect an entire file.
    """
    line = col("line")
    non_blank_id = when(~line.isin("", "\r"), col("id"))
    # Keep all aggregates numeric: a string aggregate would force a sort-based aggregation.
    block_stats_df = lines_df.groupBy("file", "block").agg(
        count("*").alias("line_count"),
        F.max("id").alias("last_id"),
        F.min(non_blank_id).alias("first_id"),
        min_by(_match_header(line, headers), non_blank_id).alias("first_layout"),
    )
    running_window = Window.partitionBy("file").orderBy("block")
    offset = col("shift")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = block_stats_df.withColumn(
        "shift", F.sum("line_count").over(running_window) - 1 - col("last_id")
    )
    block_lookup_df = offsets_df.select(
        "file",
        "block",
        offset,
        first("first_layout", ignorenulls=True).over(file_window).alias("layout"),
        F.min(col("first_id") + offset).over(file_window).alias("header_no"),
    )
    # Materializing the lookup gives Spark its actual size, so it can avoid shuffling the lines.
    joined_df = join_balanced(
        lines_df, materialize(block_lookup_df.fillna(0)), ["file", "block"], "left"
    )
    checked_offset = coalesce(
        offset, raise_error("A file's blocks changed while it was read")
    )
    return joined_df.withColumn("line_no", col("id") + checked_offset).select(
        *LINE_COLUMNS
    )


def compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute (file, digest) from numbered lines, using the size and two 64-bit content hashes."""
    hashes = (bit_xor(xxhash64(lit(seed), "line_no", "line")) for seed in range(2))
    digest = concat_ws("-", F.max("size"), *map(F.hex, hashes)).alias("digest")
    return lines_df.groupBy("file").agg(digest)
