"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

from collections import Counter
from math import floor, inf, nan
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm import inner_products, queries
from tablewash.llm.inner_products import find_top_inner_products
from tests.llm.support import (
    read_corpus_columns,
    count_row_occurrences,
    add_conflicting_columns,
)
from tests.support import dataset, make_df


def vectors(rows, element_type: str = "bigint"):
    return add_conflicting_columns(
        make_df(rows, f"id bigint, vector array<{element_type}>")
    )


def reference_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> Counter:
    results = Counter()
    for query_id, query in query_rows:
        neg_scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], 1)
        results.update(
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        )
    return results


def make_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    correlated = (
        rng.normal(size=(count, 8)) * 0.5 ** np.arange(8) @ rng.normal(size=(8, 8))
    )
    return (8 * correlated * rng.lognormal(size=(count, 1))).astype(int)


def test_best_inner_products_matches_brute_force(spark):
    embeddings = read_corpus_columns("embeddings", "vec_id", "embedding")
    rows = [(vec_id, [floor(64 * x) for x in vector]) for vec_id, vector in embeddings]
    expected = reference_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert (
        count_row_occurrences(queries.best_inner_products(spark, dataset("sf0.001")))
        == expected
    )


def test_handles_ties_and_duplicates_across_many_bands(monkeypatch):
    monkeypatch.setattr(inner_products, "MAX_MARKS", 3)
    large_vectors = [[2**30 + i, 2**30 - i - 1] for i in range(4)]
    rows = list(
        enumerate(
            make_skewed_vectors(150).tolist()
            + [[90] * 8] * 40
            + [[0] * 8] * 3
            + large_vectors
        )
    )
    result_df = find_top_inner_products(
        vectors(rows[::3]), vectors(rows), 5, block_bytes=8 * 8 * 40
    )
    assert count_row_occurrences(result_df) == reference_top_k(rows[::3], rows, 5)


def test_skips_invalid_vectors_and_pads_short_ones():
    valid_rows = [(1, [1.0, 2.0]), (2, [-0.5]), (3, []), (4, [2.0, 1.0, 4.0])]
    edge_case_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [inf]),
        (None, [9.0]),
        (4, [0.0]),
        valid_rows[0],
    ]
    df = vectors(valid_rows + edge_case_rows, "double")
    assert count_row_occurrences(
        find_top_inner_products(df, df, 20)
    ) == reference_top_k(valid_rows, valid_rows, 20)


@pytest.mark.parametrize("asked, offered", [([], [(1, [1])]), ([(1, [1])], [])])
def test_returns_no_rows_when_either_input_is_empty(asked, offered):
    assert find_top_inner_products(vectors(asked), vectors(offered), 3).collect() == []


def test_bounds_prune_most_pairs(monkeypatch):
    matrix = np.array(
        sorted(make_skewed_vectors(4000).tolist(), key=np.linalg.norm, reverse=True)
    )
    norms = np.linalg.norm(matrix, axis=1)
    scored = []
    original_products = inner_products._products
    table = pa.table({"id": range(4000), "vector": matrix.tolist(), "length": norms})
    basis = inner_products.SvdBasis(
        np.linalg.svd(matrix, full_matrices=False).Vh.T, leading=3
    )
    query_block, candidate_block = (
        inner_products._build_block(rows, basis) for rows in (table[::40], table)
    )
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: scored.extend(args[2]) or original_products(*args),
    )
    inner_products._scan_top_k(query_block, candidate_block, np.full(100, -inf), 5)
    assert len(scored) < 0.02 * 100 * 4000
