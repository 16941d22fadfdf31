"""Test the as-of join against a replay of the URL list's change log. All URLs are made up."""

import random
from collections import Counter
from datetime import UTC, date, datetime

from tablewash.llm.url_lists import flag_blocked_captures, validity_intervals
from tests.llm.support import (
    preserves_conflicting_columns,
    count_row_occurrences,
    add_conflicting_columns,
)
from tests.support import make_df, rows_of

ENTRIES_SCHEMA = "pattern string, action string, effective_at bigint, expires_at bigint"
CAPTURES_SCHEMA = "url string, fetched_at bigint"
SECONDS_PER_DAY = 86_400


def reference_url_decision(
    url: str, fetched_at: int, entries: list[tuple]
) -> tuple[bool, str | None]:
    host = url.partition("/")[0]
    change_log = sorted(
        (entry for entry in entries if entry[2] <= fetched_at),
        key=lambda entry: entry[2],
    )
    active_matches = [
        (len(pattern), action == "block", pattern)
        for pattern, action, _, expiry in {
            entry[0]: entry for entry in change_log
        }.values()
        if action != "remove" and (expiry is None or fetched_at < expiry)
        if f".{host}".endswith(f".{pattern}") or f"{url}/".startswith(f"{pattern}/")
    ]
    return max(active_matches, default=(0, False, None))[1:]


def test_builds_validity_intervals_from_entries():
    entries = [
        ("a.example", "block", 10, None),
        ("A.example.", "allow", 20, 25),
        ("a.example", "block", 3 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY),
        ("a.example", "remove", 5 * SECONDS_PER_DAY, None),
        *[
            ("b.example/x/", action, 7, 50)
            for action in ("allow", "block", "block", None)
        ],
        ("c.example", "block", 9, 9),
        (None, "block", 1, None),
        ("/x", "block", 1, None),
    ]
    assert rows_of(
        validity_intervals(add_conflicting_columns(make_df(entries, ENTRIES_SCHEMA)))
    ) == [
        ("a.example", "allow", 20, 25),
        ("a.example", "block", 10, 20),
        ("a.example", "block", 3 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY),
        ("b.example/x", "block", 7, 50),
    ]


def test_flags_captures_using_entries_active_at_fetch_time():
    rng = random.Random(1)
    patterns = ["a.example", "m.a.example", "a.example/x", "a.example/x/y", "b.example"]
    urls = [
        *patterns,
        "ma.example",
        "a.example/xy",
        "n.m.a.example/x",
        "a.example/x/y/z",
    ]
    times = sorted(
        {rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 28)) for _ in range(150)}
    )
    entries = [
        (rng.choice(patterns), rng.choice(["block", "allow", "remove"]), time, expiry)
        for time in times
        for expiry in [rng.choice([None, time + rng.randint(0, 5000)])]
    ]
    captures = [
        (rng.choice(urls), rng.choice(times) + rng.randint(-1, 1)) for _ in range(1500)
    ]
    result_df = flag_blocked_captures(
        make_df(captures, CAPTURES_SCHEMA), make_df(entries, ENTRIES_SCHEMA)
    )
    expected = Counter(
        (*capture, *reference_url_decision(*capture, entries)) for capture in captures
    )
    assert (
        count_row_occurrences(result_df, "url", "fetched_at", "blocked", "pattern")
        == expected
    )


def test_handles_edge_case_captures_and_mixed_temporal_types():
    entries = [
        ("*.bad.example", "block", date(2024, 1, 2), None),
        ("[::1]", "block", None, None),
    ]
    entries += [("old.example", "block", None, datetime(2024, 1, 2))]
    schema = (
        "pattern string, action string, effective_at date, expires_at timestamp_ntz"
    )
    before_cutoff = datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC)
    cutoff = datetime(2024, 1, 2, tzinfo=UTC)
    expected = [
        *[("HTTPS://me@WWW.Bad.Example:8080/a?b#c", cutoff, True)] * 2,
        ("http://" + "x." * 50_000 + "bad.example" + "/y" * 50_000, cutoff, True),
        *[
            ("bad.example", before_cutoff, False),
            ("bad.example", None, True),
            ("//[::1]:80/", before_cutoff, True),
        ],
        *[
            ("old.example", before_cutoff, True),
            ("old.example", cutoff, False),
            ("old.example", None, False),
        ],
        *[
            (url, cutoff, False)
            for url in (None, "", "?", "http://good.example/?to=x@bad.example")
        ],
    ]
    captures_df = add_conflicting_columns(
        make_df(expected, "url string, fetched_at timestamp, pattern boolean")
    )
    labeled_df = captures_df.selectExpr("*", "pattern AS expected")
    rows = flag_blocked_captures(labeled_df, make_df(entries, schema)).collect()
    assert len(rows) == len(expected) and preserves_conflicting_columns(rows)
    assert [row.blocked for row in rows] == [row.expected for row in rows]


def test_handles_empty_inputs():
    captures_df = make_df([("a.example", 1)], CAPTURES_SCHEMA)
    entries_df = make_df([], ENTRIES_SCHEMA)
    assert count_row_occurrences(
        flag_blocked_captures(captures_df, entries_df), "blocked"
    ) == {(False,): 1}
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
