"""Tests for the file readers. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import json
import random
from contextlib import contextmanager, nullcontext

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring_index, to_json

from tablewash.concurrency import MIN_PARTITIONS_CONFIG_KEY
from tablewash.functions.conversions import NULL_MARKERS
from tablewash.sources import files, parts
from tablewash.sources.dataset import METADATA_COLUMNS, RATING_COLUMNS
from tablewash.sources.json_files import (
    JSON_ARRAY_SYNTAX,
    read_json_arrays,
    read_json_lines,
    scan_json_arrays,
    scan_json_files,
)
from tablewash.sources.lines import (
    compute_file_digests,
    number_lines,
    read_lines,
    split_lines,
)
from tablewash.sources.metadata_csv import (
    read_metadata_csv,
    scan_metadata_csv,
    scan_metadata_files,
)
from tablewash.sources.ratings_csv import (
    KNOWN_HEADERS,
    read_ratings_csv,
    scan_rating_files,
    scan_rating_lines,
)
from tests.support import collect_as_dict, make_df, rows_of, settings, write_files

HEADER = "userId,movieId,rating,timestamp"
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}

few_examples = hypothesis.settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def make_texts_df(*contents: str):
    return make_df(enumerate(contents), "file int, text string")


def with_file_basename(df):
    return df.withColumn("file", substring_index("file", "/", -1))


def make_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(max_size=8),
    lambda children: st.one_of(
        st.lists(children, max_size=3),
        st.dictionaries(st.text(max_size=3), children, max_size=3),
    ),
    max_leaves=6,
)


@few_examples
@hypothesis.given(st.lists(json_values, min_size=20, max_size=30))
def test_json_objects_round_trip_and_other_elements_are_rejected(elements):
    escaped = json.dumps(elements)
    indented = json.dumps(elements, ensure_ascii=False, indent=1)
    scan = scan_json_arrays(make_texts_df(escaped, indented))
    actual = rows_of(scan.entries.select("file", "entry_no", to_json("record")))
    expected = [element if isinstance(element, dict) else None for element in elements]
    assert [json.loads(text or "null") for _, _, text in actual] == expected * 2


def test_malformed_json_files_are_rejected_with_their_raw_text():
    malformed = ["", "{}", '[{"a": 1}, {"b', "[] []", "<html>"]
    assert rows_of(
        scan_json_arrays(make_texts_df(*malformed, "[]", '[{}, "{}"]')).rejects
    ) == [
        (0, None, "empty_file", "", 0),
        *((i, None, "not_an_array", malformed[i], 0) for i in range(1, 5)),
        (6, 1, "not_an_object", "{}", None),
    ]


def test_json_readers_preserve_order_across_files_and_blocks(spark, tmp_path):
    pages = [json.dumps({"n": i}) for i in range(120)]
    first, second = (f"[{','.join(part)}]" for part in (pages[:50], pages[50:]))
    arrays_path = write_files(tmp_path / "arrays", b=second, a=first)
    lines_path = write_files(
        tmp_path / "lines", b="\r\n\r\n".join(pages[50:]), a="\n".join(pages[:50])
    )
    with settings(SMALL_PARTITION_CONF):
        for records_df in (
            read_json_arrays(spark, arrays_path),
            read_json_lines(spark, lines_path),
        ):
            numbers_df = records_df.orderBy("record_no").select(
                col("record")["n"].cast("int")
            )
            assert [row[0] for row in numbers_df.collect()] == list(range(120))


@pytest.mark.parametrize("read", [read_json_arrays, read_json_lines])
def test_json_readers_report_malformed_file_name(spark, tmp_path, read):
    with pytest.raises(Exception, match="JSON.*cut_off"):
        read(spark, write_files(tmp_path, cut_off='[{"a": 1')).count()


csv_fields = st.text('ab ,"\\\r\né😀\u2028', max_size=6) | st.sampled_from(NULL_MARKERS)


@few_examples
@hypothesis.given(
    st.lists(st.tuples(csv_fields, csv_fields, csv_fields), min_size=20, max_size=30)
)
def test_quoted_csv_round_trips_by_header_name(rows):
    csv_rows = [("b", "unknown", "a"), *rows]
    all_quoted = make_csv_text(csv_rows, quoting=csv.QUOTE_ALL, lineterminator="\n")
    texts_df = make_texts_df(
        make_csv_text(csv_rows), "\N{BYTE ORDER MARK}" + all_quoted
    )
    actual = rows_of(scan_metadata_csv(texts_df, ["a", "b", "missing"]).rows)
    values = [
        [None if text in ("", *NULL_MARKERS) else text for text in row] for row in rows
    ]
    assert [row[2:] for row in actual] == [(a, b, None) for b, _, a in values] * 2


def test_malformed_csv_files_are_rejected_entirely():
    long_field = '"x"",\n' + 'x"",\n' * 100_000 + '"'
    texts_df = make_texts_df('a\n1\n"cut""', "a\n1\n2,3", "", "a", f"a\n{long_field}")
    scan = scan_metadata_csv(texts_df, ["a"])
    assert collect_as_dict(scan.rejects, "file", "reason") == {
        0: "ends_inside_quotes",
        1: "row_longer_than_header",
        2: "empty_file",
    }
    assert collect_as_dict(scan.rows, "file", "a") == {4: 'x",\n' * 100_001}


def test_metadata_reader_preserves_text_and_pads_short_rows(spark, tmp_path):
    special_chars = ' a "b", c\r\nd\\'
    rows = [METADATA_COLUMNS, [special_chars] * 24, ["False", "NA"]]
    path = write_files(tmp_path, export=make_csv_text(rows, lineterminator="\n"))
    actual = read_metadata_csv(spark, path).orderBy("row_no").drop("row_no").collect()
    assert list(map(list, actual)) == [
        [special_chars] * 24,
        ["False", "NA", *[None] * 22],
    ]
    with_nulls_df = read_metadata_csv(spark, path, NULL_MARKERS)
    assert (
        collect_as_dict(with_nulls_df, "adult", "belongs_to_collection")["False"]
        is None
    )


@pytest.mark.parametrize(
    "text", ["movieId,userId,rating,timestamp\n1,2,3,4", f"{HEADER}\n1,2,x,4"]
)
def test_ratings_reader_fails_on_invalid_header_or_line(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_ratings_csv(spark, write_files(tmp_path, ratings=text)).collect()


@pytest.mark.parametrize("whole_up_to", [files.WHOLE_FILE_BYTES, 4])
def test_rating_scan_rejects_invalid_files_and_lines(
    spark, tmp_path, monkeypatch, whole_up_to
):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", whole_up_to)
    path = write_files(
        tmp_path / "with space",
        good=f"\ufeff\r\n{HEADER}\r\n 1 ,2,NA,\r\n{HEADER}\n1,2\n1,2,3,4.5\n",
        headless="1,2,3,4\n1,2,3,4",
        blank="\n\n\n\n\n",
        mark="\ufeff",
        empty="",
        lone_header=HEADER,
    )
    scan = scan_rating_files(files.read_all_files(spark, path))
    assert rows_of(scan.rows, *RATING_COLUMNS) == [(1, 2, None, None)]
    assert rows_of(with_file_basename(scan.rejects)) == [
        ("blank", None, "wrong_header", "", 0),
        ("empty", None, "empty_file", "", 0),
        ("good", 3, "not_a_number", HEADER, None),
        ("good", 4, "wrong_field_count", "1,2", None),
        ("good", 5, "not_a_number", "1,2,3,4.5", None),
        ("headless", None, "wrong_header", "1,2,3,4", 0),
        ("headless", None, "wrong_header", "1,2,3,4", 1),
        ("mark", None, "wrong_header", "", 0),
    ]


@pytest.mark.parametrize("fixed_blocks", [True, False])
def test_rating_file_header_applies_to_all_its_blocks(
    spark, tmp_path, monkeypatch, fixed_blocks
):
    monkeypatch.setattr(
        "tablewash.sources.lines.has_fixed_blocks", lambda _: fixed_blocks
    )
    ratings = [f"{i},4.5,7,1" for i in range(100)]
    lines = [*[""] * 300, "timestamp,rating,movieId,userId", *ratings]
    swapped = [*lines[:-2], lines[-1], lines[-2]]
    path = write_files(
        tmp_path, a="\n".join(lines), b="\n".join(lines), c="\n".join(swapped)
    )
    with settings(SMALL_PARTITION_CONF):
        lines_df = read_lines(spark.read, path)
        assert lines_df.select("file", "block").distinct().count() > 15
        numbered_df = number_lines(lines_df, KNOWN_HEADERS)
        ratings_df = with_file_basename(scan_rating_lines(numbered_df).rows).filter(
            "file = 'a'"
        )
        assert rows_of(ratings_df) == [("a", 301 + i, 1, 7, 4.5, i) for i in range(100)]
        digests = collect_as_dict(
            with_file_basename(compute_file_digests(numbered_df)), "file", "digest"
        )
    assert digests["a"] == digests["b"] != digests["c"]
    for alternate_df in (
        number_lines(lines_df),
        split_lines(files.read_nonempty_files(spark, path).small),
    ):
        assert (
            collect_as_dict(
                with_file_basename(compute_file_digests(alternate_df)), "file", "digest"
            )
            == digests
        )


@pytest.mark.parametrize("fixed_blocks", [True, False])
def test_line_numbers_are_stable_when_parallelism_changes(
    spark, tmp_path, fixed_blocks
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    path = str(tmp_path)
    write_files(tmp_path, numbers="\n".join(map(str, range(300))))
    min_partitions = "5" if fixed_blocks else None
    scan_conf = {
        "spark.sql.files.openCostInBytes": "1",
        MIN_PARTITIONS_CONFIG_KEY: min_partitions,
    }
    with settings({**scan_conf, parallelism_key: "7"}):
        numbered_df = number_lines(read_lines(spark.read, path))
    with settings({**scan_conf, parallelism_key: "3"}):
        assert collect_as_dict(numbered_df, "line_no", "line") == {
            i: str(i) for i in range(300)
        }
    assert (
        any(name.endswith("/numbers") for name in numbered_df.inputFiles())
        == fixed_blocks
    )


@contextmanager
def as_if_large(max_part_bytes: int = parts.MAX_PART_BYTES):
    """Force the large-file code path for every file, with small blocks and three lines per run."""
    with pytest.MonkeyPatch.context() as patch, settings(SMALL_PARTITION_CONF):
        patch.setattr(files, "WHOLE_FILE_BYTES", 0)
        patch.setattr(parts, "LINES_PER_RUN", 3)
        patch.setattr(parts, "MAX_PART_BYTES", max_part_bytes)
        yield


def random_delimiter_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(["}", "},{", "[", "]", '"', "\\", "\n", "\r\n", ",", "é"], k=4)
    )


def add_corrupted_copies(rng: random.Random, *valid_texts: str) -> dict[str, str]:
    """Map file names to each text, a truncated copy and three copies with one character deleted."""
    copies = list(valid_texts)
    for text in valid_texts:
        end, *delete_positions = rng.sample(range(1, len(text)), 4)
        copies += [
            text[:end],
            *(text[:pos] + text[pos + 1 :] for pos in delete_positions),
        ]
    return {f"file_{i}": text for i, text in enumerate(copies)}


def split_accepted_and_rejected(entries_df) -> tuple[list, dict]:
    """Return the accepted files' entries and the rejected files' reassembled text by (file, reason)."""
    accepted, rejected = [], {}
    for row in sorted(
        with_file_basename(entries_df).collect(),
        key=lambda r: (r.file, r.entry_no, r.piece_no),
    ):
        if row.piece_no is None:
            accepted.append(row)
        else:
            prefix = rejected[row.file, row.reason] if row.piece_no else ""
            rejected[row.file, row.reason] = prefix + row.rejected_text
    return accepted, rejected


def test_json_array_read_in_parts_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(1)
    element_builders = (
        lambda t: {t: t},
        lambda t: {"a": [{}, {"b": t}]},
        lambda t: t,
        lambda t: [{}, {}],
    )
    elements = [
        rng.choice(element_builders)(random_delimiter_text(rng)) for _ in range(40)
    ]
    contents = add_corrupted_copies(
        rng, json.dumps(elements), json.dumps(elements, indent=1) + "\n"
    )
    # These cases are malformed exactly at a split boundary.
    boundary_cases = dict(
        gap="[{},{},{} {}]", comma="[{},{},{},]", open="[{},{},{}", two="[{},{}][{}]"
    )
    boundary_cases |= dict(
        brace="[{},{},{}]}", mark="\ufeff[{},{},{}]", both="\ufeff[{},{},{}]}"
    )
    path = write_files(
        tmp_path, **contents, **boundary_cases, short="[{},{},{}]", none="[]"
    )

    def read_entries() -> tuple[list, dict]:
        scan = scan_json_files(
            files.read_nonempty_files(spark, path, JSON_ARRAY_SYNTAX.separator)
        )
        return split_accepted_and_rejected(
            scan.entries.withColumn("record", to_json("record"))
        )

    expected = read_entries()
    with as_if_large():
        assert read_entries() == expected
        lines_df = read_lines(spark.read, f"{path}/file_0", JSON_ARRAY_SYNTAX.separator)
        assert (
            parts.assemble_parts(
                parts.split_into_runs(lines_df, JSON_ARRAY_SYNTAX)
            ).count()
            > 4
        )


def test_csv_read_in_parts_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(2)
    csv_rows = [("b", "a"), *((random_delimiter_text(rng), i) for i in range(50))]
    stray_quotes = "a,b\n" + '5" disk,"x\n\n""y"\n\n7"","\n"\n' * 20
    leading_blank_lines = "\N{BYTE ORDER MARK}" + "\r\n" * 8 + make_csv_text(csv_rows)
    path = write_files(
        tmp_path, **add_corrupted_copies(rng, leading_blank_lines, stray_quotes)
    )

    def read_entries() -> tuple[list, dict]:
        scan = scan_metadata_files(files.read_nonempty_files(spark, path), ["a", "b"])
        return split_accepted_and_rejected(scan.entries)

    expected = read_entries()
    with as_if_large():
        assert read_entries() == expected


def test_unclosed_quote_is_rejected_as_oversized_with_text_preserved(spark, tmp_path):
    malformed = 'a\n1\n2\n"3\n' + "4\n" * 100
    path = write_files(tmp_path, broken=malformed, sound="a\n" + f"{'4' * 60}\n" * 100)
    with as_if_large(max_part_bytes=50):
        scan = scan_metadata_files(files.read_nonempty_files(spark, path), ["a"])
        assert split_accepted_and_rejected(scan.entries)[1] == {
            ("broken", "oversized_entry"): malformed
        }
        assert scan.rows.count() == 100


def test_metadata_reader_is_consistent_for_large_and_small_files(spark, tmp_path):
    rows = [METADATA_COLUMNS, *([i, "NA", "", ' a,\n"b"\\ '] for i in range(20))]
    path = write_files(
        tmp_path / "sound", b="\ufeff" + make_csv_text(rows[:5]), a=make_csv_text(rows)
    )

    def read_ordered_rows(folder: str) -> list:
        return (
            read_metadata_csv(spark, folder).orderBy("row_no").drop("row_no").collect()
        )

    expected = read_ordered_rows(path)
    with as_if_large():
        assert read_ordered_rows(path) == expected
        with pytest.raises(Exception, match="Another header.*narrow"):
            read_ordered_rows(write_files(tmp_path / "sound", narrow="id\n1"))


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
@pytest.mark.parametrize(
    "bad_row", ['1,"open', '1,"open\n2,"b"', "1," * 24 + "x", "1," * 24]
)
def test_metadata_reader_fails_on_unclosed_quotes_and_extra_fields(
    spark, tmp_path, size, bad_row
):
    lines = [",".join(METADATA_COLUMNS), *["1,a"] * 20, bad_row, *["1,a"] * 20]
    with size(), pytest.raises(
        Exception, match="unclosed quote or a row longer.*export"
    ):
        read_metadata_csv(spark, write_files(tmp_path, export="\n".join(lines))).count()


def test_json_reader_preserves_order_across_parts(spark, tmp_path):
    pages = json.dumps([{"n": i} for i in range(60)])
    with as_if_large():
        records_df = read_json_arrays(
            spark, write_files(tmp_path, pages=pages)
        ).orderBy("record_no")
        assert [
            row[0] for row in records_df.selectExpr("int(record.n)").collect()
        ] == list(range(60))
        with pytest.raises(Exception, match="JSON.*cut_off"):
            read_json_arrays(spark, write_files(tmp_path, cut_off=pages[:-1])).count()


def test_identical_large_files_have_equal_digests(spark, tmp_path):
    path = write_files(
        tmp_path, a="[{},{ },{}]" * 50, b="[{},{ },{}]" * 50, c="[{},{},{ }]" * 50
    )
    with as_if_large():
        digests = collect_as_dict(
            with_file_basename(files.read_nonempty_files(spark, path, "}").digests()),
            "file",
            "digest",
        )
    assert digests["a"] == digests["b"] != digests["c"]


def test_empty_files_are_found_without_calling_input_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    (tmp_path / "later").mkdir()
    texts = {"full": "a", "blank": "", "later/blank": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    actual = files.read_all_files(spark, str(tmp_path)).small.collect()
    assert sorted(actual) == sorted(
        (f"file:{tmp_path}/{name}", texts[name]) for name in texts
    )
