"""Test repeated span removal against a brute-force search over all sentence spans."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tablewash.llm import queries
from tablewash.llm.repeated_spans import (
    RunThresholds,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
)
from tests.support import collect_as_dict, dataset


def reference_span_removal(
    texts: list[list[str]], thresholds: RunThresholds
) -> list[str]:
    seen, results = set(), []
    for sentences in texts:
        removed = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            words = tuple("".join(sentences[start:stop]).split())
            min_words = (
                thresholds.words
                if stop - start >= thresholds.sentences
                else thresholds.passage_words
            )
            if len(words) >= min_words:
                removed.update(range(start, stop) if words in seen else ())
                seen.add(words)
        results.append(
            "".join(
                sentence for i, sentence in enumerate(sentences) if i not in removed
            )
        )
    return results


def test_splits_sentences_on_punctuation_and_newlines():
    text = ' \n"Go!" she said. It is 3.5 m\n\nlong?  你好。再见'
    bounds = find_sentence_boundaries(text)
    sentences = [text[start:end] for start, end in zip(bounds, bounds[1:])]
    assert sentences == [
        '"Go!" ',
        "she said. ",
        "It is 3.5 m\n\n",
        "long?  ",
        "你好。",
        "再见",
    ]


@pytest.mark.parametrize("passage_words", [50, 11, 9])
def test_removes_all_previously_seen_spans(passage_words):
    rng = random.Random(1)
    thresholds = RunThresholds(sentences=3, words=9, passage_words=passage_words)
    sentence_pool = [
        generate_text(rng, word_count) for word_count in (1, 1, 2, 3, 5, 9)
    ]
    texts = [
        [
            rng.choice(sentence_pool) + rng.choice([". ", ".\n"])
            for _ in range(rng.randint(0, 12))
        ]
        for _ in range(60)
    ]
    result_df = remove_repeated_spans(
        make_documents_df(enumerate(map("".join, texts))), thresholds
    )
    assert collect_as_dict(result_df, "doc_id", "text") == dict(
        enumerate(reference_span_removal(texts, thresholds))
    )


def test_removes_long_repeated_passage_without_punctuation():
    rng = random.Random(3)
    long_text = generate_text(rng, 60)
    short_text = generate_text(rng, 40)
    texts = [
        f"One\n{long_text}\nTwo\n{short_text}\nThree",
        f"Four\n{long_text}\nFive\n{short_text}\nSix",
    ]
    actual = collect_as_dict(
        remove_repeated_spans(make_documents_df(enumerate(texts))), "doc_id", "text"
    )
    assert actual == {0: texts[0], 1: f"Four\nFive\n{short_text}\nSix"}


def test_preserves_edge_case_rows():
    rng = random.Random(2)
    passage, long_text = (
        "".join(f"{generate_text(rng, 12)}. " for _ in range(n)) for n in (5, 10_000)
    )
    unchanged = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, "Oh. No. So."),
        (5, "Oh. No. So."),
    ]
    rows = [
        *unchanged,
        (None, f"😀! {passage}End"),
        (6, long_text + passage),
        (7, passage),
    ]
    actual = remove_repeated_spans(
        make_documents_df(rows).selectExpr("*", "0 AS removed_spans")
    ).collect()
    expected = [*unchanged, (None, "😀! End"), (6, long_text), (7, "")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    spans = {row.doc_id: row.removed_spans for row in actual}
    assert (
        spans[None] == [(3, 3 + len(passage))]
        and spans[2] == []
        and preserves_conflicting_columns(actual)
    )


def test_empty_input_returns_empty_result():
    assert remove_repeated_spans(make_documents_df([])).isEmpty()


def test_query_retained_and_removed_chars_sum_to_original_length(spark):
    original_texts = dict(read_corpus_columns("documents", "doc_id", "text"))
    rows = queries.texts_without_repeats(spark, dataset("sf0.001")).collect()
    assert (
        len(rows)
        == len(original_texts)
        > 4 * sum(row.n_removed_chars > 0 for row in rows)
        > 0
    )
    assert all(
        len(row.text) + row.n_removed_chars == len(original_texts[row.doc_id])
        for row in rows
    )
