"""Read metadata CSV files of any size, with headers and quoted commas, quotes and line breaks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    exists,
    expr,
    from_csv,
    get,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from tablewash.functions.binding import let
from tablewash.functions.conversions import marker_to_null
from tablewash.operators.columns import compute_once, require_columns
from tablewash.operators.joins import join_balanced
from tablewash.sources import parts
from tablewash.sources.dataset import METADATA_COLUMNS
from tablewash.sources.files import InputFiles, read_nonempty_files
from tablewash.sources.lines import strip_bom
from tablewash.sources.scan import (
    Scan,
    validate_files,
    check_file_text,
    build_scan,
    explode_entries,
)
from tablewash.storage import materialize

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear and
# prevent stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_CONTENT_PATTERN}'
# Disallow text after a closing quote: it indicates that the quote was meant to open a later field.
_STRICT_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"){_UNQUOTED_CONTENT_PATTERN})'
)
_ROW_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BALANCED_QUOTES_PATTERN = rf"\A{_ROW_PATTERN}(?:\r?\n{_ROW_PATTERN})*+\z"
_NEXT_ROW_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_ROW_PATTERN})"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"

QUOTED_CSV_SYNTAX = parts.SplitSyntax(
    "\n", is_closed=lambda text: text.rlike(_BALANCED_QUOTES_PATTERN)
)


def _unquote(field: Column) -> Column:
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def _split_fields(row: Column) -> Column:
    fields = regexp_extract_all(concat(row, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    return transform(fields, _unquote)


def _rows(text: Column) -> Column:
    return regexp_extract_all(text, lit(_NEXT_ROW_PATTERN), 1)


def _extract_first_row(text: Column) -> Column:
    return regexp_extract(strip_bom(text), _NEXT_ROW_PATTERN, 1)


def scan_metadata_csv(
    texts: DataFrame, names: Sequence[str] = METADATA_COLUMNS
) -> Scan:
    """Parse (file, text) rows, each with its own header, into the string columns in `names`.

    Missing columns, missing trailing fields, empty fields and markers such as 'NA' become null.
    A file is rejected entirely if it ends inside quotes or has a row longer than its header.
    Parsing uses column expressions because Spark's CSV reader matches columns by position and
    reads past unclosed quotes.
    """
    text = strip_bom(col("text"))
    rows = col("rows")
    header = get(rows, 0)
    split_rows = transform(_rows(text), _split_fields)
    file_error = (
        check_file_text()
        .when(~QUOTED_CSV_SYNTAX.is_closed(text), "ends_inside_quotes")
        .when(
            exists(rows, lambda row: size(row) > size(header)), "row_longer_than_header"
        )
    )
    field_indices = transform(
        lit(list(names)), lambda name: array_position(header, name) - 1
    )
    parsed_df = compute_once(
        compute_once(texts, "rows", split_rows), "file_fault", file_error
    )
    entries_df = explode_entries(
        parsed_df.withColumn("places", field_indices), F.slice(rows, 2, size(rows))
    )

    values = transform("places", lambda index: let(get("entry", index), marker_to_null))
    columns = [expr(f"`values`[{i}]").alias(name) for i, name in enumerate(names)]
    null_string = lit(None).cast("string")
    return build_scan(
        compute_once(entries_df, "values", values), null_string, null_string, *columns
    )


def _build_parts_with_headers(runs_df: DataFrame) -> DataFrame:
    parts_df = materialize(parts.assemble_parts(runs_df))
    text = col("text")
    headers_df = materialize(
        parts_df.select("file", "part_no", _extract_first_row(text).alias("header"))
        .filter(col("header") != "")
        .groupBy("file")
        .agg(
            F.min("part_no").alias("header_part"),
            min_by("header", "part_no").alias("header"),
        )
    )
    text_with_header = when(
        col("part_no") > col("header_part"), concat("header", lit("\n"), text)
    )
    return join_balanced(parts_df, headers_df, ["file"], "left").withColumn(
        "text", text_with_header.otherwise(text)
    )


def scan_metadata_files(
    files: InputFiles, names: Sequence[str] = METADATA_COLUMNS
) -> Scan:
    """Apply `scan_metadata_csv` to files of any size."""
    parse = partial(scan_metadata_csv, names=names)

    def parse_large_files(lines_df: DataFrame) -> DataFrame:
        runs_df = parts.split_into_runs(lines_df, QUOTED_CSV_SYNTAX)
        return parts.merge_parsed_parts(
            parts.parse_parts(_build_parts_with_headers(runs_df), parse), runs_df
        )

    return Scan(files.apply(lambda texts: parse(texts).entries, parse_large_files))


def _parse_and_validate_rows(texts: DataFrame, header: list[str]) -> DataFrame:
    """Parse (file, part_no, text) into rows with `file` and `entry_no`. Bad input fails the job."""
    text = strip_bom(col("text"))
    valid_row_pattern = (
        rf"{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN}){{0,{len(header) - 1}}}+"
    )
    is_well_formed = text.rlike(
        rf"\A{valid_row_pattern}(?:\r?\n{valid_row_pattern})*+\z"
    )
    has_valid_header = (col("part_no") > 0) | (
        _split_fields(_extract_first_row(col("text"))) == lit(header)
    )
    texts = validate_files(texts, has_valid_header, "Another header")
    texts = validate_files(
        texts, is_well_formed, "An unclosed quote or a row longer than the header"
    )

    row = posexplode_outer(_rows(text)).alias("entry_no", "row")
    rows_df = parts.to_file_order(texts.select("file", "part_no", row)).filter(
        col("entry_no") > 0
    )
    schema = ", ".join(f"field_{i} string" for i in range(len(header)))
    parsed_df = compute_once(rows_df, "row", from_csv("row", schema, {"escape": '"'}))
    select_exprs = (
        f"row.field_{header.index(name)} AS {name}" for name in METADATA_COLUMNS
    )
    return parsed_df.selectExpr("file", "entry_no", *select_exprs)


def read_metadata_csv(
    spark: SparkSession, path: str, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a header as strings. `row_no` sorts by file name, then by row.

    Short rows are padded with nulls. A header mismatch, an unclosed quote or a row with too many
    fields fails the job regardless of file size, where Spark's CSV reader would drop rows or
    shift values.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    require_columns(raw_df, METADATA_COLUMNS)
    texts = read_nonempty_files(spark, path).apply(
        lambda whole_files_df: whole_files_df.selectExpr(
            "file", "0L AS part_no", "text"
        ),
        lambda lines_df: parts.assemble_parts(
            parts.split_into_runs(lines_df, QUOTED_CSV_SYNTAX)
        ).drop("is_last"),
    )
    rows_df = _parse_and_validate_rows(texts, raw_df.columns)
    rows_df = rows_df.select(
        struct("file", "entry_no").alias("row_no"), *METADATA_COLUMNS
    )
    return rows_df.replace(list(null_markers), None) if null_markers else rows_df
