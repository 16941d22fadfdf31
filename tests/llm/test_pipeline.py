"""End-to-end corpus pipeline tests. All texts, toxic words and PII are synthetic."""

import random

import corpus_pipeline
from tablewash.llm.corpus import read_corpus
from tablewash.storage import materialize
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import write_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(corpus_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(corpus_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    langs = {doc_id: "north" if doc_id % 5 else "south" for doc_id in range(200)}
    texts, benchmark_item = {
        doc_id: generate_text(rng, 80, lang) for doc_id, lang in langs.items()
    }, generate_text(rng, 20)
    texts |= {doc_id: f"grubwit {texts[doc_id]} fezzpot" for doc_id in range(30)}
    long_text = generate_text(rng, 20_000)
    contaminated_text = f"{generate_text(rng, 50)} {benchmark_item}"
    texts |= {
        200: texts[51].upper(),
        201: long_text,
        202: f"{long_text} end",
        203: contaminated_text,
    }
    texts |= {
        204: "Write to jo@example.org soon",
        205: None,
        206: "",
        None: generate_text(rng, 30),
    }
    rows = [
        (doc_id, text, langs.get(doc_id), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
    rows.append(rows[60])
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    docs_df = add_conflicting_columns(read_corpus(spark, corpus_dir, "documents"))
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(30), (200, 202, 206), (203,), ()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids = expected_ids - set(dropped_ids)
        clean_rows = docs_df.collect()
        assert {
            row.doc_id for row in clean_rows
        } == expected_ids and docs_df.dtypes == expected_dtypes
    changed = [
        (row.text, row.n_chars) for row in clean_rows if row.text != texts[row.doc_id]
    ]
    assert changed == [("Write to [EMAIL] soon", 21)] and len(clean_rows) == len(
        expected_ids
    )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    south_counts = [
        sum(row.lang == "south" for row in rows) for rows in (clean_rows, mixed_rows)
    ]
    assert (
        south_counts[1] > 2 * south_counts[0]
        and {row.doc_id for row in mixed_rows} < expected_ids
    )
    assert preserves_conflicting_columns(mixed_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
