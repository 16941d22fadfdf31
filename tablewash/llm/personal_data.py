"""Detect and redact PII using native Spark expressions, without a shuffle.

Four strict patterns produce the base spans, which are always redacted. High-recall patterns add
many more candidates, which may overlap: numbers in any grouping, obfuscated email addresses, and
values after an equals sign. Boosted trees score each candidate on its format and context. Scores
are calibrated on a holdout set, where each PII type gets the lowest threshold that meets the
target precision.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tablewash.functions.binding import let
from tablewash.llm import boosting
from tablewash.llm.documents import sanitize_text
from tablewash.llm.logistic import fit_logistic, sigmoid
from tablewash.llm.text_spans import find_spans, replace_spans

BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*BASE_PII_TYPES, "national_id", "iban", "birth_date", "secret")
SAMPLE_ROWS = 20_000
TARGET_PRECISION = 0.98
# Lower bound on thresholds, regardless of how well a PII type performs on the calibration set.
MIN_THRESHOLD = 0.3

Patterns = Mapping[str, list[tuple[str, str]]]

# (kind, pattern) rules, keyed by a cheap prefilter regex that the text must match first. The
# lookbehinds and possessive quantifiers do not affect matches, but avoid rescanning long runs.
BASE_PATTERNS: Patterns = {
    "@": [
        (
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ),
    ],
    "[0-9]": [
        ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        ("card", r"[0-9](?:[ -]?[0-9])++"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ],
}
_NAME = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at | AT )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot | DOT )"
CANDIDATE_PATTERNS: Patterns = {
    r"[@\[(]| dot | DOT ": [
        (
            "email",
            rf"(?<!{_NAME}){_NAME}{{1,64}}+{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,5}}",
        ),
    ],
    "[0-9]": [
        ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])"),
        ("card", r"(?<!\d)\d{13,19}(?!\d)"),
        ("card", r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)"),
        ("phone", r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ ./-]?\d{1,4}+){2,5}(?!\d)"),
        (
            "phone",
            r"(?<!\d)(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        ),
        ("phone", r"(?<![\w.+-])\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}(?!\d)"),
        ("phone", r"(?<![\w.+-])(?:\d{7,12}|\d{3}-\d{4})(?![\w-])"),
        ("national_id", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
        ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"),
        ("birth_date", r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)"),
        ("secret", r"(?<![\w-])(?=[A-Za-z_-]{0,99}+\d)[\w-]{20,100}+(?![\w-])"),
    ],
    "[=:]": [
        ("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;./]{6,100}+"""),
    ],
}
# Keywords that typically precede each PII type, or a non-sensitive number or code.
CONTEXT_KEYWORDS = {
    "email": "mail|write|contact|reach",
    "ip": "ip|host|server|client",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": "phone|t[eé]l|call|mobile?|cell|fax|handy|móvil",
    "national_id": "ssn|social security|tax id|passport",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": r"born|birth|dob|geb|née? le|naci",
    "secret": "pass|pwd|secret|token|key|auth|bearer",
    "harmless": "order|invoice|version|isbn|commit|sha|checksum|serial|tracking|total|ref|item",
}
_OCTET_PATTERN = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"


class PiiModel(NamedTuple):
    """Boosted trees, their calibration (intercept, slope), and per-type probability thresholds."""

    trees: list[boosting.Tree]
    calibration: list[float]
    thresholds: dict[str, float]


def luhn_sum(value: Column) -> Column:
    """Return the Luhn sum of the digits in a string. It is a multiple of 10 for valid numbers."""
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    doubled = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return aggregate(doubled, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int"))


def _find_matches(text: Column, patterns: Patterns) -> Column:
    rule_groups = [
        when(text.rlike(prefilter), array(*(array(*map(lit, rule)) for rule in rules)))
        for prefilter, rules in patterns.items()
    ]
    active_rules = flatten(array_compact(array(*rule_groups)))
    return flatten(
        transform(active_rules, lambda rule: find_spans(text, rule[1], rule[0]))
    )


def _is_valid(match: Column) -> Column:
    pii_type, value = match["kind"], match["value"]
    num_digits = length(regexp_replace(value, "[^0-9]", ""))
    return (
        when(
            pii_type == "ip",
            forall(split(value, r"\."), lambda octet: octet.rlike(_OCTET_PATTERN)),
        )
        .when(
            pii_type == "card", num_digits.between(13, 19) & (luhn_sum(value) % 10 == 0)
        )
        .when(pii_type == "phone", num_digits.between(9, 15))
        .otherwise(True)
    )


def _pii_type_index(span: Column) -> Column:
    return (array_position(lit(list(PII_TYPES)), span["kind"]) - 1).cast("int")


def _extract_features(match: Column) -> list[Column]:
    """Return a candidate's features: its PII type, format and surrounding context."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    has_keyword = {
        name: before.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})")
        for name, words in CONTEXT_KEYWORDS.items()
    }
    count_patterns = (
        r"\d",
        r"\d+",
        r"\p{Ll}",
        r"\p{Lu}",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        ":",
    )
    flag_patterns = (r"^\+", r"^\(?0", "^[2-6]", r"[(\[]", "@", "(?i)dot", "_")
    return [
        _pii_type_index(match),
        length(value),
        luhn_sum(value) % 10 == 0,
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in flag_patterns),
        coalesce(
            *(
                when(match["kind"] == pii_type, has_keyword[pii_type])
                for pii_type in PII_TYPES
            )
        ),
        has_keyword["harmless"],
        before.rlike(r"[\p{L}\d$€£#./-]\z"),
        before.rlike(r"[\d)] \z"),
        after.rlike(r"^(?:\p{L}|[.,/-]\d)"),
        after.rlike(r"^ \d"),
    ]


def _build_feature_vector(match: Column) -> Column:
    return array(*(feature.cast("int") for feature in _extract_features(match)))


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest probability threshold that meets the target precision, or 1 if none does."""
    for threshold in np.linspace(MIN_THRESHOLD, 0.99, 70):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= target_precision:
            return float(threshold)
    return 1.0


def fit_pii_model(
    labeled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    target_precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Fit a model on texts in which all PII is annotated as `spans` of (kind, start, end).

    At most `sample_rows` candidates are used, and those from a quarter of the texts are held out
    for calibration. A PII type with no holdout examples is detected by the base patterns only.
    """
    match = col("match")
    sample = (
        labeled_df.select(
            sanitize_text().alias("text"), transform("spans", _span_key).alias("places")
        )
        .withColumn("digest", xxhash64("text"))
        .withColumn("match", explode(_find_matches(col("text"), CANDIDATE_PATTERNS)))
        .select(
            "digest", "match", array_contains("places", _span_key(match)).alias("label")
        )
        .orderBy(xxhash64("digest", "match"))
        .limit(sample_rows)
        .select("digest", "label", _build_feature_vector(match).alias("features"))
        .collect()
    )
    if not sample:
        return PiiModel([], [0.0, 1.0], dict.fromkeys(PII_TYPES, 1.0))
    features = np.array([row.features for row in sample])
    labels = np.array([bool(row.label) for row in sample])
    is_holdout = np.array([row.digest % 4 == 0 for row in sample])
    trees = boosting.fit_trees(features[~is_holdout], labels[~is_holdout])

    features, labels = features[is_holdout], labels[is_holdout]
    design_matrix = np.column_stack(
        [np.ones(len(features)), boosting.predict_margins(trees, features)]
    )
    calibration = fit_logistic(
        design_matrix, labels, np.ones(len(features)), prior=(0, 1)
    )
    probabilities = sigmoid(design_matrix @ calibration)
    thresholds = {
        pii_type: _select_threshold(
            probabilities[features[:, 0] == i],
            labels[features[:, 0] == i],
            target_precision,
        )
        for i, pii_type in enumerate(PII_TYPES)
    }
    return PiiModel(trees, calibration.tolist(), thresholds)


def personal_spans(text: Column, model: PiiModel) -> Column:
    """Return a non-null text's (kind, start, end, chance, is_base) spans, by type then start."""
    intercept, slope = model.calibration
    thresholds = lit([model.thresholds[pii_type] for pii_type in PII_TYPES])

    def build_span(match: Column, probability: Column, is_base: bool) -> Column:
        key_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        score_fields = probability.alias("chance"), lit(is_base).alias("is_base")
        return struct(
            _pii_type_index(match).alias("kind_no"), *key_fields, *score_fields
        )

    def score_candidate(match: Column) -> Column:
        margin = let(
            _build_feature_vector(match),
            lambda row: boosting.predict_margin_column(model.trees, row),
        )
        return build_span(match, 1 / (1 + exp(-intercept - slope * margin)), False)

    def deduplicate_keep_last(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, i: _span_key(span) != _span_key(get(spans, i + 1))
        )

    valid_matches = F.filter(_find_matches(text, BASE_PATTERNS), _is_valid)
    base_spans = transform(
        valid_matches, lambda match: build_span(match, lit(1.0), True)
    )
    scored_spans = transform(_find_matches(text, CANDIDATE_PATTERNS), score_candidate)
    accepted_spans = F.filter(
        scored_spans, lambda span: span["chance"] > thresholds[span["kind_no"]]
    )
    distinct_spans = let(
        sort_array(concat(base_spans, accepted_spans)), deduplicate_keep_last
    )
    return transform(distinct_spans, lambda span: span.dropFields("kind_no"))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace a `personal_spans` column with the PII spans found in the full `text`.

    Offsets are in code points with an exclusive end. Spans are deduplicated but may overlap. Null
    and empty texts have no spans. Rows are neither dropped nor merged, so empty input produces
    empty output.
    """
    spans = let(sanitize_text(), lambda text: personal_spans(text, model))
    return docs.withColumn("personal_spans", spans)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace spans found by `detect_pii` with placeholders such as `[EMAIL]`, preserving nulls."""

    def redact(text: Column) -> Column:
        spans = personal_spans(text, model)
        return let(spans, lambda spans: replace_spans(text, spans, build_placeholder))

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    return docs.withColumn(
        "text", when(col("text").isNotNull(), let(sanitize_text(), redact))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return array_join(transform(spans, _span_key), ",")
