"""Split a large JSON array or quoted CSV file into parts that can be parsed in parallel.

These formats cannot be split at arbitrary offsets: whether a brace or newline ends an entry depends
on every preceding quote. Consecutive lines are therefore grouped into short runs, and each run is
summarized twice, once for starting outside quotes and once for starting inside them. A prefix scan
over these summaries, a few numbers per run, identifies exactly which runs start at an entry
boundary. The file is split there, and each part is parsed as a small standalone file.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    sort_array,
    struct,
    when,
)

from tablewash.operators.joins import join_balanced
from tablewash.sources.scan import Scan
from tablewash.storage import materialize

# Prime, so run boundaries do not keep landing at the same offset in entries with equal line counts.
LINES_PER_RUN = 1009
# Larger than any valid entry; exceeding it without a split point indicates an unclosed quote.
MAX_PART_BYTES = 512 * 2**20


@dataclass(frozen=True)
class SplitSyntax:
    """A format's entry boundaries: after `separator`, outside quotes, at nesting level `depth`.

    For text that starts outside quotes, `is_closed` checks whether it also ends outside quotes and
    `nesting` returns the net change in bracket depth. `shorten` strips characters neither needs.
    """

    separator: str
    is_closed: Callable[[Column], Column]
    nesting: Callable[[Column], Column] = lambda text: lit(0)
    shorten: Callable[[Column], Column] = lambda text: text
    depth: int = 0


def _concat_ordered(text: Column, order_col: str) -> Column:
    """Return an aggregate that concatenates a group's `text` values, ordered by `order_col`."""
    sorted_pieces = sort_array(collect_list(struct(order_col, text.alias("piece"))))
    return array_join(sorted_pieces["piece"], "").alias("text")


def _assign_part_numbers(runs_df: DataFrame, syntax: SplitSyntax) -> DataFrame:
    """Return each run's part and piece numbers, plus the metadata that `split_into_runs` needs."""
    unquoted_text = col("marks")
    quoted_text = concat(lit('"'), "marks")
    summaries_df = runs_df.withColumn("marks", syntax.shorten(col("text"))).select(
        "file",
        "run",
        "size",
        octet_length("text").alias("bytes"),
        (~syntax.is_closed(unquoted_text)).alias("opens"),
        (~syntax.is_closed(quoted_text)).alias("stays_open"),
        syntax.nesting(unquoted_text).alias("nesting_outside"),
        syntax.nesting(quoted_text).alias("nesting_inside"),
    )
    ordered_window = Window.partitionBy("file").orderBy("run")
    running_window, preceding_window = (
        ordered_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )

    # A run preserves the quote state, flips it, or resets it to a value independent of its starting
    # state. The current state therefore follows from the last reset and the number of flips since.
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    reset_state = when(opens == stays_open, flips + opens.cast("int"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(0)
    )
    in_quotes = col("in_quotes")
    part_no = col("part_no")
    depth_delta = when(in_quotes, col("nesting_inside")).otherwise(
        col("nesting_outside")
    )
    file_window = Window.partitionBy("file")
    part_window = Window.partitionBy("file", part_no)
    unsplit_bytes = F.sum("bytes").over(part_window) - F.max("bytes").over(part_window)
    return (
        summaries_df.withColumn(
            "flips", count_if(opens & ~stays_open).over(preceding_window)
        )
        .withColumn("in_quotes", (flips + last_reset_state) % 2 == 1)
        .withColumn(
            "is_cut",
            ~in_quotes & (F.sum(depth_delta).over(preceding_window) == syntax.depth),
        )
        .withColumn("part_no", count_if("is_cut").over(running_window))
        .select(
            "file",
            "run",
            part_no,
            (count("*").over(running_window) - 1).alias("piece_no"),
            (part_no == F.max(part_no).over(file_window)).alias("is_last"),
            (unsplit_bytes > MAX_PART_BYTES).alias("is_oversized"),
            (col("run") == F.max("run").over(file_window)).alias("ends_file"),
            (col("size") + 1 - F.sum("bytes").over(file_window)).alias("unread_bytes"),
        )
    )


def split_into_runs(lines_df: DataFrame, syntax: SplitSyntax) -> DataFrame:
    """Group `read_lines` output, split on `syntax.separator`, into runs and assign each to a part.

    Concatenating a file's runs in `piece_no` order reproduces the file exactly.
    """
    indexed_df = lines_df.withColumn("id", monotonically_increasing_id())
    run_key = expr(
        f"named_struct('block', block, 'run_no', id div {LINES_PER_RUN})"
    ).alias("run")
    terminated_line = concat("line", lit(syntax.separator))
    runs_df = materialize(
        indexed_df.groupBy("file", "size", run_key).agg(
            _concat_ordered(terminated_line, "id")
        )
    )

    # The line reader silently drops a byte order mark (3 bytes) and a trailing separator (1 byte).
    text = col("text")
    unread_bytes = col("unread_bytes")
    bom = when(
        (col("piece_no") == 0) & (unread_bytes >= 3), "\N{BYTE ORDER MARK}"
    ).otherwise("")
    trimmed_text = when(
        col("ends_file") & (unread_bytes % 3 == 0), left(text, length(text) - 1)
    )
    assigned_df = runs_df.join(
        materialize(_assign_part_numbers(runs_df, syntax)), ["file", "run"], "left"
    )
    return assigned_df.withColumn("text", concat(bom, trimmed_text.otherwise(text)))


def assemble_parts(runs_df: DataFrame) -> DataFrame:
    """Concatenate runs into (file, part_no, is_last, text) rows. Oversized parts have null text."""
    usable_text = when(~col("is_oversized"), col("text"))
    return (
        runs_df.groupBy("file", "part_no", "is_last", "is_oversized")
        .agg(_concat_ordered(usable_text, "piece_no"))
        .select("file", "part_no", "is_last", usable_text.alias("text"))
    )


def parse_parts(parts_df: DataFrame, parse: Callable[[DataFrame], Scan]) -> DataFrame:
    """Apply `parse` to each part as a separate file and return the entries with their `part_no`."""
    part_files_df = parts_df.select(struct("file", "part_no").alias("file"), "text")
    entries_df = parse(part_files_df).entries
    return entries_df.withColumns(
        {"part_no": col("file.part_no"), "file": col("file.file")}
    )


def to_file_order(entries_df: DataFrame) -> DataFrame:
    """Pack `part_no` into `entry_no`, producing a non-consecutive sort key within each file."""
    entry_no = shiftleft("part_no", 32) + col("entry_no")
    return entries_df.withColumn("entry_no", entry_no).drop("part_no")


def merge_parsed_parts(entries_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Merge the output of `parse_parts` to match the result of parsing whole files.

    Entries are renumbered across each file. If any part is rejected entirely, so is its file, and
    the file's text is preserved as one row per run.
    """
    entries_df = materialize(entries_df)
    entry_no = col("entry_no")
    part_no = col("part_no")
    first_reason = min_by("reason", part_no).alias("reason")
    rejected_files_df = materialize(
        entries_df.filter(entry_no.isNull()).groupBy("file").agg(first_reason)
    )
    pieces_df = runs_df.selectExpr("file", "piece_no", "text AS rejected_text")

    part_counts_df = entries_df.groupBy("file", part_no).agg(
        count(entry_no).alias("entry_count"), F.max(entry_no).alias("last_no")
    )
    running_count = F.sum("entry_count").over(
        Window.partitionBy("file").orderBy(part_no)
    )
    offsets_df = part_counts_df.select(
        "file", part_no, (running_count - 1 - col("last_no")).alias("shift")
    )
    return (
        join_balanced(
            entries_df,
            offsets_df.join(rejected_files_df, "file", "left_anti"),
            ["file", "part_no"],
        )
        .withColumn("entry_no", entry_no + col("shift"))
        .drop("part_no", "shift")
        .unionByName(
            join_balanced(pieces_df, rejected_files_df, ["file"]),
            allowMissingColumns=True,
        )
    )
