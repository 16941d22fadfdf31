"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewash.llm import boosting, personal_data, queries
from tablewash.llm.personal_data import detect_pii, redact_pii
from tablewash.llm.personal_examples import generate_synthetic_examples
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    read_corpus_columns,
)
from tests.support import dataset, make_df


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_pii_model(generate_synthetic_examples(spark))


def test_personal_data_spans_matches_regex_reference(spark):
    texts = dict(read_corpus_columns("documents", "doc_id", "text"))
    result_df = queries.personal_data_spans(spark, dataset("sf0.001"))
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().simpleString()
    )
    for row in result_df.collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert +Counter({kind: row[f"n_{kind}"] for kind in PII_RULES}) == Counter(
            s[0] for s in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts


def test_base_spans_match_reference_on_random_texts(model):
    rng = random.Random(1)
    fragments = [*"@@..+- (😀\n_a", "a@b.c", "1.2.3", "255", "256", "007", "+49 30 1"]
    fragments.append("4111111111111111")
    texts = [None, "", *("".join(rng.choices(fragments, k=30)) for _ in range(300))]
    rows = detect_pii(
        make_documents_df((None, text) for text in texts * 2), model
    ).collect()
    base_spans = [
        [span[:3] for span in row.personal_spans if span.is_base] for row in rows
    ]
    assert base_spans == [
        reference_pii_spans(text) for text in texts * 2
    ] and preserves_conflicting_columns(rows)


def test_redacts_based_on_format_and_context(model):
    redacted = {
        "\ufeff😀 jo@mail.example.org, 10.0.0.1": "\ufeff😀 [EMAIL], [IP]",
        "Ask jo.vale [at] example [dot] org today": "Ask [EMAIL] today",
        "ring (212) 555-0142 or phone 2125550142": "ring [PHONE] or phone [PHONE]",
        "so +1 (269) 555-0196 4111111111111111 ok": "so [PHONE] [CARD] ok",
        "She was born on 1984-03-17.": "She was born on [BIRTH_DATE].",
        "use password=hunter42x now": "use password=[SECRET] now",
        "from 2001:db8::8a2e:7334 came 219-09-9999": "from [IP] came [NATIONAL_ID]",
    }
    non_pii_texts = [
        None,
        "",
        "Order 2125550142 left on 1984-03-17 at 12:30:45.",
        "Version 2.0: better",
    ]
    expected = redacted | {text: text for text in non_pii_texts}
    rows = redact_pii(make_documents_df(enumerate(expected)), model).collect()
    assert [row.text for row in rows] == list(
        expected.values()
    ) and preserves_conflicting_columns(rows)


def test_redacts_long_texts_without_truncation(model):
    prefixes = ["1 " * 50_000, "a" * 200_000, "1" * 100_000]
    texts = [f"{prefix} jo@example.org" for prefix in prefixes] + ["é a@b.c " * 5000]
    rows = redact_pii(make_documents_df(enumerate(texts)), model).collect()
    assert [row.text for row in rows] == [
        f"{prefix} [EMAIL]" for prefix in prefixes
    ] + ["é [EMAIL] " * 5000]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 10).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    confusion_matrix = Counter()
    for row in detect_pii(held_out_df, model).collect():
        detected = [
            span[:3] for span in row.personal_spans if row.spans or not span.is_base
        ]
        confusion_matrix[
            bool(row.spans), row.spans[0] in detected if row.spans else bool(detected)
        ] += 1
    assert confusion_matrix[True, True] > 19 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_falls_back_to_base_spans_without_training_examples(spark):
    untrained_model = personal_data.fit_pii_model(
        generate_synthetic_examples(spark).limit(0)
    )
    docs_df = make_documents_df([(1, "a@b.c (212) 555-0142")])
    assert redact_pii(docs_df, untrained_model).first().text == "[EMAIL] (212) 555-0142"
    assert detect_pii(docs_df.limit(0), untrained_model).isEmpty()


def test_trees_learn_xor_and_spark_margins_match_numpy():
    features = np.random.default_rng(1).integers(0, 100, (400, 3))
    labels = (features[:, 0] > 30) ^ (features[:, 1] > 50)
    trees = boosting.fit_trees(features, labels, 10)
    features_df = make_df([(row,) for row in features.tolist()], "row array<int>")
    margins = [
        row[0]
        for row in features_df.select(
            boosting.predict_margin_column(trees, col("row"))
        ).collect()
    ]
    assert margins == pytest.approx(boosting.predict_margins(trees, features))
    assert ((np.array(margins) > 0) == labels).all()
