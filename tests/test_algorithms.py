"""Test the distributed algorithms against brute-force reference implementations on random data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pytest

from tablewash.operators import graph, history, overlap, screening, sketches
from tablewash.operators.changes import row_differences
from tablewash.operators.fuzzy import candidate_pairs, join_within_two_edits
from tablewash.operators.ordering import with_position
from tablewash.operators.overlap import SHARD_WORK, nearest_by_overlap
from tablewash.operators.quantiles import exact_quantiles
from tablewash.storage import materialize
from tests.support import collect_as_dict, make_df, rows_of, settings


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_partitions():
    """Disable AQE partition coalescing so that small test inputs span multiple partitions."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_positions_are_consecutive_across_range_partitions(dice, many_partitions):
    numbers = dice.sample(range(-(10**6), 10**6), 500)
    ranked_df = with_position(make_df(zip(numbers), "n bigint"), ["n"])
    assert collect_as_dict(ranked_df, "position", "n") == dict(
        enumerate(sorted(numbers))
    )


def test_quantiles_match_numpy(dice, many_partitions):
    groups = {"hot": [dice.randint(0, 9) / 2 for _ in range(300)], "one": [4.0]}
    groups[None] = [dice.gauss(0, 1) for _ in range(100)]
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    probabilities = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    result_df = exact_quantiles(
        make_df(rows, "name string, x double"), "x", ["name"], probabilities
    )
    assert {name: values for name, *values in result_df.collect()} == {
        name: pytest.approx(np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    }


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_fuzzy_join_finds_every_pair_within_two_edits(dice):
    def apply_random_edits(word: str) -> str:
        for _ in range(dice.randint(0, 3)):
            pos = dice.randint(0, len(word))
            word = (
                word[:pos]
                + dice.choice(["", "a", "😀"])
                + word[pos + dice.randint(0, 1) :]
            )
        return word

    index = sorted(
        {"".join(dice.choices("abé😀", k=dice.randint(0, 14))) for _ in range(50)}
    )
    probes = sorted({apply_random_edits(word) for word in index * 4})
    dfs = make_df(zip(probes), "a string"), make_df(zip(index), "b string")
    result_df = join_within_two_edits(*dfs, "a", "b")
    distances = ((a, b, edit_distance(a, b)) for a in probes for b in index)
    assert rows_of(result_df) == [pair for pair in distances if pair[2] <= 2]


def test_fuzzy_join_limits_candidate_pairs_for_common_prefixes(dice):
    def generate_titles(count: int, alphabet: str) -> list[str]:
        suffixes = {
            "".join(dice.choices(alphabet, k=dice.randint(5, 6))) for _ in range(count)
        }
        return [f"untitled horror project {suffix}" for suffix in sorted(suffixes)]

    def make_self_join_args(texts: list[str]) -> tuple:
        return (
            make_df(zip(texts), "a string"),
            make_df(zip(texts), "b string"),
            "a",
            "b",
        )

    similar_titles = generate_titles(70, "ab")
    distances = (
        (a, b, edit_distance(a, b)) for a in similar_titles for b in similar_titles
    )
    assert rows_of(join_within_two_edits(*make_self_join_args(similar_titles))) == [
        p for p in distances if p[2] <= 2
    ]
    for count in (500, 2000):
        assert (
            candidate_pairs(
                *make_self_join_args(generate_titles(count, ascii_lowercase))
            ).count()
            < 500 * count
        )


def reference_neighbours(rows: list[tuple], top_k: int, min_shared: int) -> list[tuple]:
    members_by_item, expected = defaultdict(set), []
    for item, member in rows:
        members_by_item[item].add(member)
    for item, members in sorted(members_by_item.items()):
        scored = [
            (-len(members & m) / len(members | m), other, len(members & m))
            for other, m in members_by_item.items()
        ]
        nearest = sorted(
            pair for pair in scored if pair[1] != item and pair[2] >= min_shared
        )[:top_k]
        expected += [
            (item, rank, other, n, -score)
            for rank, (score, other, n) in enumerate(nearest, 1)
        ]
    return expected


def test_overlap_limits_candidate_pairs_for_hot_members(dice):
    rows = [
        (item, hot_member)
        for hot_member in range(-5, 0)
        for item in range(600)
        if dice.random() < 0.9
    ]
    rows += [(dice.randrange(400), dice.randrange(700)) for _ in range(1200)]
    df = make_df(rows, "item bigint, member bigint")
    result_df = nearest_by_overlap(df, "item", "member", 4, 3)
    assert rows_of(result_df) == reference_neighbours(rows, 4, 3)
    assert overlap._scored_pairs(df.distinct(), 4, 3, SHARD_WORK).count() < 40 * 600


@pytest.mark.parametrize(
    ("min_shared", "shard_work"), [(3, SHARD_WORK), (3, 30), (1, SHARD_WORK)]
)
def test_overlap_neighbours_are_exact_with_hot_items_and_members(
    dice, min_shared, shard_work
):
    items = [2**40, *range(-2, 33)]
    rows = [(dice.choice(items), dice.randrange(25)) for _ in range(90)]
    rows += [
        (item, hot_member)
        for hot_member in (100, 101, 102)
        for item in items
        if dice.random() < 0.9
    ]
    rows += [(0, member) for member in range(60)] + [(None, 1), (1, None)]
    expected = reference_neighbours(rows[:-2], 4, min_shared)
    df = make_df(rows * 2, "film bigint, fan bigint")
    assert (
        rows_of(nearest_by_overlap(df, "film", "fan", 4, min_shared, shard_work))
        == expected
    )


@pytest.mark.parametrize(("broadcast_rows", "last_fans"), [(25, 2), (1000, 9)])
def test_overlap_neighbours_are_exact_with_ties_nulls_and_duplicates(
    dice, monkeypatch, broadcast_rows, last_fans
):
    monkeypatch.setattr(overlap, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (item, fan)
        for item in range(-5, 55)
        for fan in dice.sample(range(14), 4 + item % 3)
    ]
    rows += [
        (item, hot_member)
        for hot_member in (-1, -2)
        for item in range(55)
        if dice.random() < 0.8
    ]
    rows += [
        (hot_item, fan) for hot_item in (70, 71, 72) for fan in range(hot_item - 58)
    ]
    # With too few fans, this 64-bit ID is filtered out and does not prevent downcasting the others.
    rows += [(2**40, fan) for fan in range(last_fans)]
    df = make_df(
        [*rows, *rows[::3], (None, 1), (1, None), (None, None)], "film long, fan long"
    )
    result_df = nearest_by_overlap(df, "film", "fan", 2, 3, 200)
    assert rows_of(result_df) == reference_neighbours(rows, 2, 3)


def test_clustering_handles_long_chains_and_large_groups(dice):
    chain = dice.sample(range(1000), 200)
    rows = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in range(2000, 2100)] + [(3000, None), (3001, None)]
    result_df = graph.cluster_members(
        make_df(rows * 2, "node int, tie string"), "node", "tie"
    )
    groups = [chain, range(2000, 2100), [3000], [3001]]
    assert rows_of(result_df) == sorted(
        (node, min(g), len(g)) for g in groups for node in g
    )


@pytest.mark.parametrize("iterations", [3, 20])
def test_pagerank_matches_power_iteration(dice, iterations, small_and_large):
    edges = sorted(
        {(dice.randrange(15), dice.choice([0, 0, *range(8)])) for _ in range(40)}
    )
    neighbours = defaultdict(list)
    for member, group in edges:
        neighbours["member", member].append(("group", group))
        neighbours["group", group].append(("member", member))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        incoming = {
            node: sum(map(contributions.get, neighbours[node])) for node in scores
        }
        scores = {node: 0.15 / len(scores) + 0.85 * incoming[node] for node in scores}
    result_df = graph.member_pagerank(
        materialize(make_df(edges, "m int, g int")), "m", "g", iterations
    )
    assert collect_as_dict(result_df, "m", "score") == pytest.approx(
        {m: scores["member", m] for m, _ in edges}
    )


def test_hop_distances_use_shortest_paths(small_and_large):
    ring = [((group + offset) % 9, group) for group in range(9) for offset in (0, 1)]
    edges_df = materialize(make_df([*ring, (20, 0), (30, 99)], "m int, g int"))
    result_df = graph.hop_distances(edges_df, "m", "g", make_df([(0,)], "m int"))
    assert collect_as_dict(result_df, "m", "distance") == {
        20: 1,
        **{m: min(m, 9 - m) for m in range(9)},
    }


def test_hop_distances_match_bfs_across_graph_pruning(dice, monkeypatch):
    monkeypatch.setattr(graph, "LEVELS_PER_SWEEP", 2)
    groups = [{3 * i, 3 * i + 3, 3 * i + dice.randrange(6)} for i in range(7)] + [
        {90, 91}
    ]
    expected, frontier = {}, {0}
    for distance in range(len(groups)):
        expected |= dict.fromkeys(frontier, distance)
        frontier = set().union(
            *(members for members in groups if members & frontier)
        ) - set(expected)

    edges_df = make_df(
        [(m, g) for g, members in enumerate(groups) for m in members], "m int, g int"
    )
    result_df = graph.hop_distances(
        materialize(edges_df), "m", "g", make_df([(0,)], "m int")
    )
    assert (
        collect_as_dict(result_df, "m", "distance") == expected
        and max(expected.values()) > 4
    )


@pytest.mark.parametrize("words", [screening.BITMAP_WORDS, 1])
def test_bitmap_filter_has_no_false_negatives(dice, monkeypatch, words):
    monkeypatch.setattr(screening, "BITMAP_WORDS", words)
    numbers = [None, *range(-20, 20)]
    texts = [None, "", "é"]
    keys = [(dice.choice(numbers), dice.choice(texts)) for _ in range(300)]
    df = make_df(
        [(i, *key) for i, key in enumerate(keys)], "no int, `a.1` bigint, b string"
    )
    batch_df = make_df(keys[:20], "`a.1` int, b string")
    candidates, unmatched = map(
        rows_of, screening.split_by_batch_keys(df, batch_df, ["a.1", "b"])
    )
    assert sorted(candidates + unmatched) == rows_of(df)
    assert len(unmatched) > 100 and not {row[1:] for row in unmatched} & set(keys[:20])


def test_builds_versions_across_and_within_hours(dice):
    rows, expected = [], []
    for key in range(6):
        minutes = sorted(dice.sample(range(1500), dice.choice([1, 5, 80])))
        times = [None] * (key % 2) + [
            datetime(2024, 3, 10) + timedelta(minutes=m) for m in minutes
        ]
        states = [(key, time, dice.choice(["a", "a", "a", None])) for time in times]
        changes = [next(run) for _, run in groupby(states, lambda state: state[2])]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        expected += [
            (key, version, row[2], row[1], end)
            for version, (row, end) in enumerate(zip(changes, end_times), 1)
        ]
        rows += states
    df = make_df(rows[::-1], "key int, at timestamp_ntz, title string")
    assert rows_of(history.build_versions(df, "key", "at", ["title"])) == expected


def test_incremental_sessionization_matches_full_recompute(dice):
    times = sorted(dice.choices(range(-300, 300), k=90))
    starts = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] > 10]
    stops = [*starts[1:], len(times)]
    expected = [
        (1, times[start], times[stop - 1], stop - start)
        for start, stop in zip(starts, stops)
    ]

    def build_sessions(intervals_df):
        return history.sessionize(intervals_df, "key", "start", "end", 10, ["n"])

    first_batch_df, second_batch_df = (
        make_df(
            [(1, t, t, 1) for t in times[offset::2]],
            "key int, start long, end long, n long",
        )
        for offset in (0, 1)
    )
    assert (
        rows_of(build_sessions(build_sessions(first_batch_df).union(second_batch_df)))
        == expected
    )


def test_merged_distinct_sketches_count_shared_values_once(spark):
    def build_sketches(start: int, stop: int):
        numbers_df = spark.range(start, stop).selectExpr(
            "'big' AS key", "CAST(id AS string) AS value"
        )
        edge_cases_df = make_df(
            [("small", ""), ("small", None), (None, "x")], "key string, value string"
        )
        return sketches.build_distinct_sketches(
            numbers_df.union(edge_cases_df), "key", "value"
        )

    result_df = sketches.merge_distinct_sketches(
        build_sketches(0, 60_000).union(build_sketches(20_000, 80_000)), "key"
    )
    assert rows_of(result_df) == [
        ("big", 120_000, pytest.approx(80_000, rel=0.03)),
        ("small", 2, 1),
    ]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    case_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 WHEN id % 999 = 2 THEN -3 "
    df = spark.range(150_000).selectExpr(case_expr + "WHEN id % 7 > 0 THEN id END AS x")
    counts = Counter(row.x for row in df.dropna().collect())
    total = counts.total()
    assert rows_of(sketches.frequent_values(df, ["x"], 0.02)) == [
        ("x", x, total, pytest.approx(counts[x], abs=0.002 * total)) for x in (-2, -1)
    ]


def test_approximate_percentiles_have_bounded_rank_error(spark):
    df = spark.range(1, 200_001).selectExpr("'x' AS name", "id")
    result_df = sketches.approximate_percentiles(
        df, "name", "id", [1, 50, 99], input_bytes=0
    )
    expected = {pct: pct * 2000 for pct in (1, 50, 99)}
    assert collect_as_dict(result_df, "pct", "estimate") == pytest.approx(
        expected, abs=200
    )


def test_as_of_join_matches_state_at_event_time(dice):
    starts = {(dice.choice([1, 1, 2, None]), dice.randrange(5, 30)) for _ in range(40)}
    states = [(key, start, i) for i, (key, start) in enumerate([(2, None), *starts])]
    events = [
        (dice.choice([1, 1, 2, 3, None]), dice.randrange(35), i) for i in range(300)
    ]

    def get_state_as_of(key, time):
        versions = [
            (start or 0, state_no)
            for state_key, start, state_no in states
            if key and state_key == key
        ]
        return max(
            ((start, state_no) for start, state_no in versions if start <= time),
            default=(0, None),
        )[1]

    joined_df = history.join_as_of(
        make_df(events, "key int, time int, event_no int"),
        make_df(states, "key int, valid_from int, state_no int"),
        "key",
        "time",
    )
    assert collect_as_dict(joined_df, "event_no", "state_no") == {
        event_no: get_state_as_of(k, t) for k, t, event_no in events
    }


def test_row_differences_count_duplicates_and_distinguish_nulls(dice):
    choices = [
        (1, None, None),
        (None, 1, None),
        (1, 1, ["a", None]),
        (1, 1, ["a"]),
        (2, 2, []),
    ]
    expected = dice.choices(choices, k=50)
    actual = [*expected, choices[0], choices[2], choices[2]]
    for row in (choices[1], choices[3], choices[3]):
        actual.remove(row)
    dfs = (
        make_df(rows, "a int, `b.c` int, d array<string>")
        for rows in (expected, actual)
    )
    arrays_by_surplus = collect_as_dict(row_differences(*dfs), "surplus", "d")
    assert arrays_by_surplus == {1: None, -1: None, 2: ["a", None], -2: ["a"]}
