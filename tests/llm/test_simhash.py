"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import pytest
import xxhash

from tablewash.llm import queries, simhash
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
    count_row_occurrences,
)
from tests.support import dataset, make_df


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_fingerprint_groups(fingerprints: set[int], max_distance: int = 4) -> dict:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_simhash_result(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_fingerprint_groups({value for _, value in fingerprints})
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    long_text = generate_text(rng, 30_000)
    unique_text = generate_text(rng, 50)
    blank_rows = [(7, None), (3, ""), (9, " \n\x0b")]
    short_rows = [
        (10, "Ab  É\tc"),
        (11, "ab É c"),
        (12, "ab é c"),
        (12, "a\xa0b"),
        (None, "ab É c"),
    ]
    return [
        (2, long_text),
        (1, f"{long_text} end"),
        (1, f"{long_text} end"),
        (None, unique_text),
        *blank_rows,
        *short_rows,
    ]


def test_query_matches_brute_force(spark):
    expected = reference_simhash_result(
        read_corpus_columns("documents", "doc_id", "text")
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    actual = count_row_occurrences(queries.near_duplicates(spark, dataset("sf0.001")))
    assert actual == Counter(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )


def test_edge_case_groups_match_brute_force():
    actual = simhash.near_duplicate_groups(
        make_documents_df(make_edge_case_rows())
    ).collect()
    unsigned = Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    )
    assert unsigned == Counter(reference_simhash_result(make_edge_case_rows()))


def test_deduplication_keeps_one_complete_row_per_group():
    deduplicated = simhash.drop_near_duplicates(
        make_documents_df(make_edge_case_rows())
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == {
        1: 1,
        None: 1,
        3: 1,
        10: 1,
        12: 2,
    }
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_groups():
    assert simhash.near_duplicate_groups(make_documents_df([])).isEmpty()


@pytest.mark.parametrize(
    "limit, shard_rows, bits", [(4, 16, range(63)), (2, 1, range(0, 63, 3))]
)
def test_skewed_buckets_preserve_connected_components(limit, shard_rows, bits):
    rng = random.Random(2)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(2, 6))) for _ in range(300)
    )
    fingerprints = {0x1234_5678_9ABC_DEF0 ^ mask for mask in flip_masks}
    df = make_df([(value,) for value in fingerprints], "fingerprint bigint")
    edges = simhash.link_fingerprints(df, limit, shard_rows).collect()
    expected = reference_fingerprint_groups(fingerprints, limit)
    assert (
        find_connected_components(fingerprints, edges) == expected
        and 1 < len(set(expected.values())) < 250
    )


def test_oversized_buckets_are_split_to_limit_candidate_pairs():
    rng = random.Random(4)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), 4)) for _ in range(900)
    }
    df = make_df([(value,) for value in fingerprints], "fingerprint bigint")
    tables = [
        (count_row_occurrences(tiles_df, "tile"), size)
        for tiles_df, size in simhash.generate_tile_tables(df, 2, 2)
    ]
    assert len(tables) > 2 and all(
        tile_counts.total() <= size for tile_counts, size in tables
    )
    pair_count = sum(
        comb(row_count, 2)
        for tile_counts, _ in tables
        for row_count in tile_counts.values()
    )
    assert pair_count < comb(len(fingerprints), 2) / 4
    edges = simhash.link_fingerprints(df, 2, 2).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == reference_fingerprint_groups(fingerprints, 2)


@pytest.mark.parametrize("rows", [0, 10**7, 10**11])
@pytest.mark.parametrize("limit", [0, 3, 4])
def test_similar_fingerprints_share_a_bucket_for_any_row_count(rows, limit):
    rng = random.Random(3)
    masks = simhash.build_bucket_masks(simhash.choose_block_count(rows, limit), limit)
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), limit))
        assert any(not mask & differing_bits for mask in masks)
