"""Test cross-parsing against naive substring search, and its accuracy on held-out documents."""

import random

import pytest

from tablewash.errors import TablewashError
from tablewash.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
    count_row_occurrences,
)
from tests.support import dataset, make_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@pytest.fixture(scope="module")
def automata():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 5)
    ]
    edge_case_rows = [
        (20, None, "north"),
        (21, "123", "digits"),
        (22, "la la", None),
        (None, "ny", "north"),
    ]
    return language.fit_languages(
        make_df([*rows, *rows[:3], *edge_case_rows], LABELLED_SCHEMA)
    )


def test_count_phrases_uses_longest_matches():
    rng = random.Random(2)
    samples = [bytes(rng.choices(b"abc", k=size)) for size in (1, 30, 2000)] + [
        b"ab" * 400
    ]
    texts = [
        bytes(rng.choices(b"aabbcd", k=size)) for size in (0, 1, 7, 512, 1500)
    ] + samples
    counts = language.count_phrases(
        texts, [language.build_automaton(sample) for sample in samples]
    )
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for sample in samples] for text in texts
    ]


def test_counts_periodic_texts_correctly_across_chunk_boundaries():
    samples = [b"aaa", b"aaaaab", b"abababa", b"abcab"]
    sizes = (511, 512, 513, 1024, 5000)
    texts = [
        (pattern * 5000)[:size]
        for pattern in (b"a", b"ab", b"abc", b"aaaab")
        for size in sizes
    ]
    counts = language.count_phrases(
        texts, [language.build_automaton(sample) for sample in samples]
    )
    assert counts.tolist() == [
        [reference_phrase_count(text, sample) for sample in samples] for text in texts
    ]
    assert (
        language.count_phrases([b"a" * 900_000], [language.build_automaton(b"aaa")])
        == 300_000
    )


def test_identifies_language_of_held_out_documents(spark):
    true_langs = dict(
        read_corpus_columns("documents", "doc_id", "lang", scale="sf0.01")
    )
    rows = queries.document_languages(spark, dataset("sf0.01")).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_langs) and sum(is_correct) > 0.97 * len(is_correct) > 100
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_assigns_language_to_edge_case_texts(automata):
    rng = random.Random(3)
    mostly_south_text = (
        f"{generate_text(rng, 20_000)} {generate_text(rng, 90_000, 'south')}"
    )
    texts = [None, "", "12 + 3 = …", "ШАКО МИРУ", mostly_south_text, "kravik", "kravik"]
    docs_df = make_documents_df((None, text) for text in texts).selectExpr(
        "*", "'old' AS score"
    )
    rows = language.identify_languages(docs_df, automata).collect()
    assert set(automata) == set(SYLLABLES)
    assert [row.lang_pred for row in rows] == ["und"] * 3 + [
        "east",
        "south",
        "north",
        "north",
    ]
    assert [row.score > 0.5 for row in rows] == [False] * 3 + [
        True
    ] * 4 and preserves_conflicting_columns(rows)


def test_breaks_ties_by_first_language(automata):
    identical_automata = {"z": automata["north"], "a": automata["north"]}
    result_df = language.identify_languages(
        make_documents_df([(1, "kravik")]), identical_automata
    )
    assert count_row_occurrences(result_df, "lang_pred", "score") == {("z", 0.5): 1}


def test_handles_empty_inputs(automata):
    assert language.identify_languages(make_documents_df([]), automata).isEmpty()
    empty_automata = language.fit_languages(make_df([], LABELLED_SCHEMA))
    result_df = language.identify_languages(
        make_documents_df([(1, "kravik")]), empty_automata
    )
    assert count_row_occurrences(result_df, "lang_pred", "score") == {("und", 0.0): 1}


def test_splits_sample_budget_across_languages_and_raises_if_too_small():
    df = make_df(
        [(i, generate_text(random.Random(i), 900), str(i)) for i in range(3)],
        LABELLED_SCHEMA,
    )
    automata = language.fit_languages(df, total_bytes=3000)
    assert [automaton.sample_bytes for automaton in automata.values()] == [1000] * 3
    with pytest.raises(TablewashError, match="Over 2 languages"):
        language.fit_languages(df, total_bytes=2 * language.PASSAGE_CHARS)
