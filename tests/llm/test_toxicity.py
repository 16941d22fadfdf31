"""Test the toxicity tagger's accuracy and check its marginals by exhaustive enumeration.

The insults are made up for the tests.
"""

import random
from itertools import product

import numpy as np
import pytest

from tablewash.llm import chain_crf, queries, toxicity
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
    add_conflicting_columns,
)
from tests.support import dataset, make_df

INSULTS = ("grubwit", "grubface", "grubling", "fëzzpot")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def offenders(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.toxic_spans]


@pytest.fixture(scope="module")
def model():
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(300):
        words = generate_text(rng, 40).split() + rng.choices(
            INSULTS, k=2 * (doc_id % 4 == 0)
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    # Near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    docs += [
        (doc_id, f"{docs[0][1]} teapot kettle {doc_id}") for doc_id in range(300, 400)
    ]
    labels += [(doc_id, 1) for doc_id in range(300, 400)]
    docs += [(400, None), (401, ""), (None, "grubwit"), docs[1]]
    labels += [(400, 1), (401, 0), (None, 1), (2, None), (4, 0), (999, 1)]
    return toxicity.fit_toxicity(
        make_documents_df(docs), add_conflicting_columns(make_df(labels, LABELS_SCHEMA))
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 4.0])
def test_marginals_match_exhaustive_enumeration(transition):
    scores = np.random.default_rng(1).normal(-transition, 2, 12)
    text_indices = np.array([0] * 7 + [2] + [3] * 4)
    tag_sequences = np.array(list(product([0, 1], repeat=12)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1] * (np.diff(text_indices) == 0)
    weights = np.exp(tag_sequences @ scores + transition * pairs.sum(axis=1))
    marginals = chain_crf.forward_backward(scores, text_indices, transition)
    assert marginals.tagged == pytest.approx(
        weights @ tag_sequences / weights.sum(), abs=1e-6
    )
    assert marginals.paired[1:] == pytest.approx(
        weights @ pairs / weights.sum(), abs=1e-6
    )
    assert marginals.log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_corpus_columns("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, dataset("sf0.1")).collect()
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives > 9 * false_negatives and true_positives > 19 * false_positives
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_span_offsets_match_toxic_words(model):
    long_text = f"{generate_text(random.Random(2), 200_000)} grubface grubwit"
    texts = [None, "", "?!", "teapot kettle", "😀 “GRUBWIT”, kra Fëzzpot", long_text]
    docs_df = make_documents_df((None, text) for text in [*texts, texts[4]]).selectExpr(
        "*", "'old' AS score"
    )
    rows = toxicity.score_toxicity(docs_df, model).collect()
    toxic_words = ["GRUBWIT", "Fëzzpot"]
    assert list(map(offenders, rows)) == [
        [],
        [],
        [],
        [],
        toxic_words,
        ["grubface grubwit"],
        toxic_words,
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3].score < 0.5 < rows[
        4
    ].score
    assert preserves_conflicting_columns(rows)


def test_drops_only_toxic_rows(model):
    rows = [
        (1, "grubwit kra grubling"),
        (2, "kra vik"),
        (2, "kra vik"),
        (3, None),
        (None, ""),
    ]
    rows.append((4, generate_text(random.Random(5), 400_000)))
    clean_rows = toxicity.drop_toxic(make_documents_df(rows), model).collect()
    assert [(row.doc_id, row.text) for row in clean_rows] == rows[
        1:
    ] and preserves_conflicting_columns(clean_rows)
    assert toxicity.drop_toxic(make_documents_df([]), model).isEmpty()


def test_learns_toxic_phrases_of_benign_words_from_span_labels():
    rng, docs, labels = random.Random(3), [], []
    for doc_id in range(200):
        prefix = (
            "soggy biscuit"
            if doc_id % 4 == 0
            else f"soggy {generate_text(rng, 3)} biscuit"
        )
        docs.append((doc_id, f"{prefix} {generate_text(rng, 20)}"))
        labels.append(
            (doc_id, int(doc_id % 4 == 0), [(0, 13)] if doc_id % 4 == 0 else [])
        )
    labels_df = make_df(
        labels, f"{LABELS_SCHEMA}, spans array<struct<start: int, end: int>>"
    )
    fitted_model = toxicity.fit_toxicity(make_documents_df(docs), labels_df, "spans")
    test_df = make_documents_df(
        [(1, "kra soggy biscuit vik"), (2, "soggy kra vik biscuit")]
    )
    rows = toxicity.score_toxicity(test_df, fitted_model).collect()
    assert list(map(offenders, rows)) == [["soggy biscuit"], []]


def test_benign_word_sharing_a_prefix_with_an_insult_is_not_tagged():
    rng = random.Random(4)
    leading_words = [
        ["grubwit"] * (i % 4 == 0) + ["gruel"] * (i % 39 == 0) for i in range(400)
    ]
    texts = [
        " ".join(f"{word} {generate_text(rng, 9)}" for word in [*words, "so"])
        for words in leading_words
    ]
    tokens = chain_crf.tokenize(texts)
    tags = toxicity.label_tokens(tokens, np.arange(400) % 4 == 0)
    spans = zip(tokens.text_nos[tags], tokens.starts[tags], tokens.ends[tags])
    assert [texts[i][start:end] for i, start, end in spans] == ["grubwit"] * 100


def test_training_uses_one_text_per_doc_id():
    rng = random.Random(6)
    clean_rows = [(doc_id, generate_text(rng, 30)) for doc_id in range(1, 20)]
    docs_df = make_documents_df(
        [(0, "grubwit"), *((0, f"teapot {i}") for i in range(500)), *clean_rows]
    )
    fitted_model = toxicity.fit_toxicity(
        docs_df,
        make_df([(doc_id, int(doc_id == 0)) for doc_id in range(20)], LABELS_SCHEMA),
    )
    rows = toxicity.score_toxicity(
        make_documents_df([(1, "grubwit kra teapot")]), fitted_model
    ).collect()
    assert list(map(offenders, rows)) == [["grubwit"]]


def test_model_trained_without_labels_drops_no_rows():
    docs_df = make_documents_df([(1, "grubwit")])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(docs_df, make_df([], LABELS_SCHEMA))
        ).count()
        == 1
    )
