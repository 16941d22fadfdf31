"""Match probabilities for pages and metadata rows that were joined on their title id.

This is the record-linkage model of Fellegi and Sunter (1969). Each field of a pair agrees, is
close or differs. Expectation-maximisation (EM) estimates, without labels, each outcome's rate among
matches and non-matches. It needs only the count of each comparison pattern (at most 4^5 patterns).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    map_from_arrays,
    when,
    year,
)

from tablewash.analytics.linking import normalize_title
from tablewash.operators.filters import is_true
from tablewash.plans import films
from tablewash.storage import checkpoint

OUTCOMES = ("agrees", "close", "differs")

# Initial EM parameters: the proportions of matches and non-matches, and each class's outcome rates.
# They also act as PRIOR_PAIRS pseudo-counts, which stabilises the fit on small or error-free input.
PRIOR_SHARES = np.array([0.95, 0.05])
PRIOR_OUTCOMES = np.array([[0.80, 0.15, 0.05], [0.05, 0.15, 0.80]])
PRIOR_PAIRS = 20
EM_ITERATIONS = 100


def _comparison_outcome(
    distance: Column, agree_threshold: float, close_threshold: float
) -> Column:
    """Map a distance to a comparison outcome, or to null if either source lacks the value."""
    return (
        when(distance <= agree_threshold, "agrees")
        .when(distance <= close_threshold, "close")
        .when(distance > close_threshold, "differs")
    )


def _field_comparisons() -> dict[str, Column]:
    wiki_title = normalize_title(col("title_wiki"))
    kaggle_title = normalize_title(col("title_kaggle"))
    title_distance = levenshtein(wiki_title, kaggle_title) / greatest(
        length(wiki_title), length(kaggle_title)
    )
    year_diff = F.abs(year("release_date_wiki") - year("release_date_kaggle"))
    outcomes = {
        "title": _comparison_outcome(title_distance, 0.0, 0.3),
        "year": _comparison_outcome(year_diff, 0, 2),
    }
    for measure, (kaggle_value, wiki_value) in films.MEASURES.items():
        outcomes[measure] = _comparison_outcome(
            F.abs(log(kaggle_value) - log(wiki_value)), 0.05, 0.25
        )
    return {f"{field}_match": outcome for field, outcome in outcomes.items()}


def _fit_match_weights(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the prior log-odds of a match and the additive weight of each (field, outcome) with EM.

    `patterns` is a one-hot array indexed by comparison pattern, field and outcome.
    """
    class_priors = PRIOR_SHARES
    outcome_rates = np.repeat(PRIOR_OUTCOMES[:, None, :], patterns.shape[1], axis=1)
    for _ in range(EM_ITERATIONS):
        likelihood = class_priors * np.exp(
            np.einsum("pfo,cfo->pc", patterns, np.log(outcome_rates))
        )
        expected_counts = (
            counts[:, None] * likelihood / likelihood.sum(axis=1, keepdims=True)
        )
        class_priors = (expected_counts.sum(axis=0) + PRIOR_PAIRS * PRIOR_SHARES) / (
            counts.sum() + PRIOR_PAIRS
        )
        outcome_rates = (
            np.einsum("pc,pfo->cfo", expected_counts, patterns)
            + PRIOR_PAIRS * PRIOR_OUTCOMES[:, None, :]
        )
        outcome_rates /= outcome_rates.sum(axis=2, keepdims=True)
    return float(np.log(class_priors[0] / class_priors[1])), np.log(
        outcome_rates[0] / outcome_rates[1]
    )


def match_confidence(pairs: DataFrame) -> DataFrame:
    """Return each pair's comparison outcomes, `confidence` and result of the fixed date rule."""
    comparisons = _field_comparisons()
    compared_df = checkpoint(
        pairs.select(
            "row_no",
            "record_no",
            "imdb_id",
            "title_wiki",
            "title_kaggle",
            *(outcome.alias(name) for name, outcome in comparisons.items()),
            is_true(films.dates_conflict()).alias("breaks_date_rule"),
        )
    )
    pattern_counts = compared_df.groupBy(*comparisons).count().collect()
    patterns = [
        [row[name] == o for name in comparisons for o in OUTCOMES]
        for row in pattern_counts
    ]
    log_odds, weights = _fit_match_weights(
        np.array(patterns, dtype=float).reshape(
            len(pattern_counts), len(comparisons), len(OUTCOMES)
        ),
        np.array([row["count"] for row in pattern_counts], dtype=float),
    )
    for name, field_weights in zip(comparisons, weights.tolist()):
        weight = map_from_arrays(lit(list(OUTCOMES)), lit(field_weights))[col(name)]
        log_odds = log_odds + coalesce(weight, lit(0.0))
    confidence = 1 / (1 + exp(-log_odds))
    return compared_df.withColumns(
        {"confidence": confidence, "is_suspect": log_odds < 0}
    )
