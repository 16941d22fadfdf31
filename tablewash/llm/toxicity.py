"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on token labels. When span annotations are available, the tokens inside them are
labeled toxic. With only document-level labels, token labels are inferred first: a token in a toxic
document is labeled toxic if it has a feature that rarely occurs in clean documents.

Training uses a bounded sample. Scoring is a single pass over the full texts, with no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tablewash.llm.chain_crf import (
    CrfModel,
    Marginals,
    Tokens,
    predict_marginals,
    tokenize,
    fit_crf,
)
from tablewash.llm.documents import sanitize_text, expand_struct
from tablewash.llm.logistic import fit_logistic, sigmoid
from tablewash.llm.pieces import map_texts
from tablewash.operators.dedup import keep_first

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 4 * 2**20
THRESHOLD = 0.5
# Assumed fraction of a toxic word's occurrences that fall in documents labeled toxic.
TOXIC_PURITY = 0.95
# Ignore token probabilities up to this value so that noise does not accumulate over long texts.
NOISE_FLOOR = 0.05

_RESULT_SCHEMA = "score double, toxic_spans array<struct<start: bigint, end: bigint, chance: double>>"
# Under the prior, a single word known to be toxic makes a document of any length toxic.
_PRIOR_CALIBRATION = (-3.0, 6.0, 0.0)


class ToxicityModel(NamedTuple):
    """The CRF tagger and the calibration weights that map `_document_features` to log odds."""

    field: CrfModel
    calibration: np.ndarray


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None,
    sample_rows: int,
    sample_bytes: int,
) -> tuple[list[Row], dict[bool, int]]:
    """Sample whole documents within the per-class row and byte limits.

    Return the sampled rows and the total number of labeled documents in each class.
    """
    annotations = col(spans_col) if spans_col else lit(None).cast("string")
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("boolean")).alias("toxic"),
            F.max(annotations).alias("spans"),
        )
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("lot", xxhash64("doc_id"))
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(condition).orderBy("lot").limit(sample_rows)
        for condition in ("toxic", "NOT toxic")
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy("lot", "text")
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .withColumn("text", sanitize_text())
        .filter(text_bytes <= sample_bytes // 4)
        .transform(keep_first, ["doc_id"], ["text"])
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= sample_bytes)
        .collect()
    )
    rows.sort(key=lambda row: (row.lot, row.so_far))
    return rows, dict(doc_labels.groupBy("toxic").count().collect())


def _is_novel_token(tokens: Tokens) -> np.ndarray:
    """Flag tokens whose centered trigram is a first occurrence, in texts where most tokens are."""
    words = tokens.features[tokens.word_nos, 0]
    trigram_hashes = np.uint64(0)
    for shift in (-1, 0, 1):
        trigram_hashes = trigram_hashes * np.uint64(1_000_003) + np.roll(words, shift)
    is_novel = np.zeros(len(words), bool)
    is_novel[np.unique(trigram_hashes, return_index=True)[1]] = True
    return (
        is_novel & (np.bincount(tokens.text_nos, is_novel - 0.5) > 0)[tokens.text_nos]
    )


def label_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token-level toxicity labels from document-level labels.

    Each feature is scored by the log-likelihood ratio of its occurrences under the toxic versus the
    background distribution. The score must reach a threshold that corrects for multiple comparisons
    across features, but the top-scoring word in each toxic text is always labeled. A word inherits
    the score of its prefixes unless a longer prefix or the whole word scores negative. Duplicate
    texts and passages do not contribute to the scores.
    """
    vocab_size = len(tokens.features)
    in_toxic_text = is_toxic[tokens.text_nos]
    if not in_toxic_text.any():
        return in_toxic_text
    text_word_pairs = np.unique(
        (tokens.text_nos * vocab_size + tokens.word_nos)[_is_novel_token(tokens)]
    )
    text_indices, word_indices = np.divmod(text_word_pairs, vocab_size)
    base_rate = (is_toxic[text_indices].sum() + 1) / (len(text_word_pairs) + 2)
    likelihood_ratios = np.where(
        is_toxic, TOXIC_PURITY / base_rate, (1 - TOXIC_PURITY) / (1 - base_rate)
    )
    log_ratios = np.bincount(
        word_indices, np.log(likelihood_ratios)[text_indices], vocab_size
    )

    (whole_words, *prefixes), word_scores = tokens.features.T, np.full(
        vocab_size, -np.inf
    )
    for features in (*prefixes, whole_words):
        feature_indices = np.unique(features, return_inverse=True)[1]
        scores = np.bincount(feature_indices, log_ratios)[feature_indices]
        word_scores = np.select(
            [features == 0, scores < 0],
            [word_scores, scores],
            np.maximum(word_scores, scores),
        )

    token_scores = word_scores[tokens.word_nos]
    max_scores = np.full(len(is_toxic), -np.inf)
    np.maximum.at(max_scores, tokens.text_nos, token_scores)
    thresholds = np.minimum(max_scores, np.log(tokens.features.size))
    return in_toxic_text & (token_scores >= thresholds[tokens.text_nos])


def _build_token_tags(
    rows: list[Row], tokens: Tokens, is_toxic: np.ndarray
) -> np.ndarray:
    tags = label_tokens(tokens, is_toxic)
    bounds = np.searchsorted(tokens.text_nos, np.arange(len(rows) + 1))
    for row, doc_slice in zip(rows, map(slice, bounds, bounds[1:])):
        if row.spans is not None:
            tags[doc_slice] = False
            for span in filter(None, row.spans):
                if span.start is not None and span.end is not None:
                    tags[doc_slice] |= (tokens.starts[doc_slice] < span.end) & (
                        tokens.ends[doc_slice] > span.start
                    )
    return tags


def _document_features(
    tokens: Tokens, marginals: Marginals, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability of containing a toxic word, and its calibration features.

    The features are an intercept and the log1p of the expected toxic and total word counts.
    """
    # The tag sequence with no toxic words has probability 1 / Z.
    prob_any_toxic = 1 - np.exp(
        -np.bincount(tokens.text_nos, marginals.log_partition, num_texts)
    )
    denoised_probs = np.where(marginals.tagged > NOISE_FLOOR, marginals.tagged, 0)
    expected_counts = np.bincount(tokens.text_nos, denoised_probs, num_texts)
    lengths = np.bincount(tokens.text_nos, minlength=num_texts)
    return prob_any_toxic, np.column_stack(
        [np.ones(num_texts), np.log1p(expected_counts), np.log1p(lengths)]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans_col: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on (doc_id, toxic) labels, with optional (start, end) spans in `spans_col`.

    Each class is sampled to at most `sample_rows` whole documents and `sample_bytes` in total;
    documents larger than a quarter of `sample_bytes` are skipped. Null labels and labels with no
    matching document are ignored. Conflicting labels resolve to toxic. If several texts share an
    ID, only the first in sort order is used. With no toxic examples, the model flags nothing.
    """
    rows, class_counts = _sample_training_docs(
        docs, labels, spans_col, sample_rows, sample_bytes
    )
    tokens = tokenize([row.text for row in rows])
    is_toxic = np.array([row.toxic for row in rows], bool)
    crf = fit_crf(tokens, _build_token_tags(rows, tokens, is_toxic))

    # Reweight the sample to match the class distribution of the full table.
    sampled_counts = np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    class_priors = np.array(
        [class_counts[row.toxic] / sum(class_counts.values()) for row in rows]
    )
    prob_any_toxic, features = _document_features(
        tokens, predict_marginals(crf, tokens), len(rows)
    )
    sample_weights = prob_any_toxic * len(rows) * class_priors / sampled_counts
    calibration = fit_logistic(features, is_toxic, sample_weights, _PRIOR_CALIBRATION)
    # Length may lower the score but must never raise it, so refit without it if its weight is > 0.
    if calibration[-1] > 0:
        calibration = fit_logistic(
            features * [1, 1, 0], is_toxic, sample_weights, _PRIOR_CALIBRATION
        )
    return ToxicityModel(crf, calibration)


def _extract_toxic_spans(
    tokens: Tokens, probs: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Return each text's spans of consecutive words with a toxic probability above 0.5."""
    toxic_indices = np.flatnonzero(probs > 0.5)
    # Adding the text index creates a gap between texts, so spans never cross a text boundary.
    is_span_start = (
        np.diff(toxic_indices + tokens.text_nos[toxic_indices], prepend=-2) > 1
    )
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    spans = {
        "start": tokens.starts[first_tokens],
        "end": tokens.ends[last_tokens],
        "chance": np.maximum.reduceat(
            probs[toxic_indices], np.flatnonzero(is_span_start)
        ),
    }
    offsets = np.searchsorted(tokens.text_nos[first_tokens], np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    tokens = tokenize(texts.to_pylist())
    marginals = predict_marginals(model.field, tokens)
    prob_any_toxic, features = _document_features(tokens, marginals, len(texts))
    scores = prob_any_toxic * sigmoid(features @ model.calibration)
    spans = _extract_toxic_spans(tokens, marginals.tagged, len(texts))
    return pa.StructArray.from_arrays([scores, spans], ["score", "toxic_spans"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `toxic_spans` columns, computed only from the full `text`.

    The score is the probability that the text contains any toxic word, multiplied by the calibrated
    probability that it is toxic given its expected toxic word count and length. Span offsets are in
    code points, with an exclusive end. Existing columns with these names are overwritten. Null and
    empty texts score 0 and have no spans. The row count is preserved, including for empty input.
    """
    prediction = map_texts(
        sanitize_text(), lambda texts: _score_texts(texts, model), _RESULT_SCHEMA
    )
    return expand_struct(docs, prediction, _RESULT_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns and duplicate rows."""
    prediction = map_texts(
        sanitize_text(), lambda texts: _score_texts(texts, model), _RESULT_SCHEMA
    )
    return docs.filter(prediction["score"] < threshold)
