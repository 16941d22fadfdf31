"""Test the phrase index and contamination report against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tablewash.llm import phrase_index, queries
from tablewash.llm.decontamination import detect_contamination, drop_contaminated
from tablewash.llm.phrase_index import build_index, find_phrases
from tablewash.storage import materialize
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_corpus_columns,
    count_row_occurrences,
    add_conflicting_columns,
)
from tests.support import dataset, make_df

BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)


def words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination_report(
    docs: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) for each document."""
    item_ids_by_ngram, report = defaultdict(set), []
    for item_id, tokens in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(tokens) - 12, 1)):
            item_ids_by_ngram[tokens[start : start + 13]].add(item_id)
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[tokens[start : start + size]] - {None}
        report.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                frozenset(item_ids),
                20 * len(hit_positions) >= len(tokens) > 0,
            )
        )
    return report


def digest(ids: frozenset) -> str:
    return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()


def make_benchmark_df(items):
    return add_conflicting_columns(make_df(items, "item_id bigint, text string"))


def make_edge_case_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM[4:]),
        (3, "Éa b!"),
        (None, "zed"),
    ]
    items += [(4, None), (5, "?")]
    docs = [
        *[(1, BENCHMARK_ITEM.upper().replace(" ", ",\n"))] * 2,
        (2, f"{generate_text(rng, 266)} {BENCHMARK_ITEM}"),
        (3, f"{generate_text(rng, 267)} {BENCHMARK_ITEM}"),
        (4, f"{generate_text(rng, 60_000)} {BENCHMARK_ITEM} Éa-b"),
        (5, BENCHMARK_ITEM.replace("six", "six and")),
        (6, BENCHMARK_ITEM[:30]),
        (7, BENCHMARK_ITEM[30:]),
        *[(8, None), (9, ""), (9, "éa b"), (None, "zed zed"), (10, "... Éa")],
    ]
    return docs, items


def test_benchmark_overlap_matches_reference(spark):
    docs = read_corpus_columns("documents", "doc_id", "text")
    items = read_corpus_columns("benchmark", "item_id", "text")
    report = reference_contamination_report(docs, items)
    expected = Counter(
        (*fields, len(ids), digest(ids), contaminated)
        for *fields, ids, contaminated in report
    )
    result_df = queries.benchmark_overlap(spark, dataset("sf0.001")).drop(
        "n_near_items"
    )
    assert count_row_occurrences(result_df) == expected and any(
        row[-1] for row in expected
    )


def test_reports_each_edge_case_row_separately():
    docs, items = make_edge_case_corpus()
    rows = detect_contamination(
        materialize(build_index(make_documents_df(docs))), make_benchmark_df(items)
    ).collect()
    actual = (
        (r.doc_id, r.n_words, r.n_hit, frozenset(r.item_ids), r.contaminated)
        for r in rows
    )
    assert Counter(actual) == Counter(reference_contamination_report(docs, items))
    assert {row.doc_id: row.near_item_ids for row in rows if row.near_item_ids} == {
        5: [9, 10]
    }


def test_drops_only_contaminated_rows():
    docs, items = make_edge_case_corpus()
    clean_rows = drop_contaminated(
        make_documents_df([*docs, (8, None)]), make_benchmark_df(items)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [3, 4, 5, 6, 7, 8, 8, 9, 9, 10]
    assert preserves_conflicting_columns(clean_rows)


@pytest.mark.parametrize(
    "docs, items", [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM), (2, None)], [])]
)
def test_drops_nothing_when_either_input_is_empty(docs, items):
    assert drop_contaminated(
        make_documents_df(docs), make_benchmark_df(items)
    ).count() == len(docs)


def test_proximity_search_finds_all_minimal_spans(monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 100)
    rng, slop = random.Random(2), 2
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(40)
    ]
    phrases = {" ".join(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(60)}

    def has_subsequence(span: list[str], phrase: str) -> bool:
        remaining = iter(span)
        return all(word in remaining for word in phrase.split())

    expected = Counter(
        (doc_id, phrase, start, stop, extra_words)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for start in range(len(text))
        for extra_words in range(slop + 1)
        if has_subsequence(
            text[start : (stop := start + len(phrase.split()) + extra_words)], phrase
        )
        if not has_subsequence(text[start + 1 : stop], phrase)
        and not has_subsequence(text[start : stop - 1], phrase)
    )
    index = materialize(
        build_index(
            make_documents_df(enumerate(map(" ".join, texts))), segment_bytes=200
        )
    )
    matches_df = find_phrases(
        index, make_df([(p,) for p in (*phrases, "", None)], "phrase string"), slop
    )
    assert (
        count_row_occurrences(
            matches_df, "key.doc_id", "phrase", "start", "stop", "extra_words"
        )
        == expected
    )
