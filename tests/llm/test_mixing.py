"""Test domain posteriors and that sampling rates meet the target token totals in expectation."""

import random
from itertools import product

import numpy as np
import pytest

from tablewash.errors import TablewashError
from tablewash.llm import mixing, queries
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
    count_row_occurrences,
    add_conflicting_columns,
)
from tests.support import dataset, make_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = ["north"] * 400 + ["south"] * 120 + ["east"] * 80
    return [
        (doc_id, generate_text(rng, rng.randint(5, 60), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


def weighted_token_totals(rows: list, weight_col: str) -> np.ndarray:
    return sum(row[weight_col] * row.n_tokens * np.array(row.posterior) for row in rows)


@pytest.fixture(scope="module")
def model():
    edge_case_rows = [(None, None, "north"), (1, "la mi", None)]
    return mixing.fit_domains(
        add_conflicting_columns(make_df(corpus(1) + edge_case_rows, LABELLED_SCHEMA)),
        "lang",
    )


def test_token_totals_meet_targets_with_edge_case_rows(model):
    long_text = generate_text(random.Random(3), 50_000)
    edge_case_rows = [
        (-1, None),
        (-2, " "),
        (-3, "kra la"),
        (-4, "new"),
        (None, "la"),
        *[(-5, "ша")] * 3,
    ]
    docs_df = make_documents_df(
        [row[:2] for row in corpus(2)] + edge_case_rows + [(-6, long_text)]
    )
    weights = {"east": 1, "north": 1, "south": 2}
    rates_df = mixing.compute_mixing_rates(
        docs_df.selectExpr("*", "'old' AS rate"), model, weights, 20_000
    )
    rows = rates_df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert (
        len(rows) == 609
        and preserves_conflicting_columns(rows)
        and model.domains == list(weights)
    )
    assert weighted_token_totals(rows, "rate") == pytest.approx(
        [5000, 5000, 10_000], rel=1e-4
    )
    assert weighted_token_totals(rows, "draws")[::2] == pytest.approx(
        [5000, 10_000], rel=0.1
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in (-1, -2, -5, -6)] == [
        0,
        0,
        1,
        50_000,
    ]
    assert (
        rows_by_id[-1].rate == rows_by_id[-2].draws == 0
        and min(rows_by_id[-3].posterior[1:]) > 0.3
    )
    assert rows_by_id[-4].posterior == pytest.approx([1 / 3] * 3)
    sample_counts = count_row_occurrences(
        mixing.sample_mixture(rates_df), "doc_id", "draw_no"
    )
    assert set(sample_counts) == {
        (row.doc_id, i + 1) for row in rows for i in range(row.draws)
    }


def test_approximates_infeasible_target_within_rate_bounds():
    mass = np.array([10, 20, 30])
    posteriors = np.array([[0.9, 0.1], [0.5, 0.5], [0.2, 0.8]])
    gram = (posteriors.T * mass) @ posteriors
    targets = np.array([40.0, 0.0])
    posteriors_df = make_df(
        zip(mass.tolist(), posteriors.tolist()), "mass long, posterior array<double>"
    )
    rates = [
        row.rate
        for row in mixing.fit_sampling_rates(posteriors_df, gram, targets, 2)
        .sort("mass")
        .collect()
    ]

    def compute_loss(rates) -> float:
        residual = (mass * rates) @ posteriors - targets
        return residual @ np.linalg.solve(gram, residual)

    assert all(0 <= rate <= 2 for rate in rates)
    assert compute_loss(rates) <= 1.001 * min(
        map(compute_loss, product(np.linspace(0, 2, 21), repeat=3))
    )


@pytest.mark.parametrize(
    "weights", [{"west": 1}, {"east": 0}, {"east": 2, "north": -1}, {}]
)
def test_rejects_invalid_weights(model, weights):
    with pytest.raises(TablewashError, match="weights"):
        mixing.compute_mixing_rates(make_documents_df([]), model, weights)


def test_handles_empty_inputs(model):
    assert mixing.compute_mixing_rates(make_documents_df([]), model).isEmpty()
    empty_model = mixing.fit_domains(make_df([], LABELLED_SCHEMA), "lang")
    assert count_row_occurrences(
        mixing.compute_mixing_rates(make_documents_df([(1, "a b")]), empty_model),
        "draws",
    ) == {(1,): 1}


def test_mixture_rates_identifies_languages_and_upsamples_rare_ones(spark):
    true_langs = dict(read_corpus_columns("documents", "doc_id", "lang"))
    rows = queries.mixture_rates(spark, dataset("sf0.001")).collect()
    assert sum(row.domain == true_langs[row.doc_id] for row in rows) > 0.95 * len(
        true_langs
    )
    input_tokens, sampled_tokens = (
        np.array(
            [
                sum(r.n_tokens * get_rate(r) for r in rows if r.domain == lang)
                for lang in langs
            ]
        )
        for langs in [sorted(set(true_langs.values()))]
        for get_rate in (lambda row: 1, lambda row: row.rate)
    )
    assert sampled_tokens == pytest.approx(
        input_tokens.sum() * input_tokens**0.5 / (input_tokens**0.5).sum(), rel=0.02
    )
