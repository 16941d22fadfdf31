"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labeled table, gives every document a posterior over the
domains. A document of t tokens sampled r times on average contributes r * t * posterior tokens to
them. The sampling rates r are fitted by least squares so that these totals match the targets.

The fit uses projected gradient descent, with the rates stored in a DataFrame column. Each step
aggregates the totals, moves every rate against its gradient, and clips it to its bounds; only one
value per domain is collected. Residuals are whitened by the Gram matrix of the posteriors, which
makes 1 a safe step size and lets overlapping domains converge as quickly as disjoint ones.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nvl,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablewash.errors import TablewashError
from tablewash.functions.binding import let
from tablewash.llm.documents import (
    join_on_document_key,
    select_keyed_texts,
    lot,
    sanitize_text,
)
from tablewash.storage import materialize

# The model holds at most one float per hash bucket and domain, and is broadcast for up to
# MAX_BROADCAST_DOMAINS domains. Each domain is a column, so query planning limits MAX_DOMAINS.
NUM_HASH_BUCKETS = 2**17
MAX_BROADCAST_DOMAINS = 64
MAX_DOMAINS = 1000
SAMPLE_ROWS = 2000
MAX_RATE = 8.0
MAX_STEPS = 200
# The fit has converged once no domain's total changes by more than this fraction of all tokens.
TOLERANCE = 1e-6

_SMOOTHING_WEIGHT = 0.05
_L2_PENALTY = 1e-3
_CHECKPOINT_INTERVAL = 10


class DomainModel(NamedTuple):
    """Domain labels and a table of `log_likelihoods` per token hash `bucket`, in domain order."""

    domains: list
    weights: DataFrame


def _tokenize() -> Column:
    return regexp_extract_all("text", lit(r"\S+"), 0)


def _token_bucket() -> Column:
    return pmod(xxhash64("token"), NUM_HASH_BUCKETS).alias("bucket")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def fit_domains(
    labeled_df: DataFrame, label_col: str, sample_rows: int = SAMPLE_ROWS
) -> DomainModel:
    """Fit a classifier for the domains in `label_col` on about `sample_rows` full documents each.

    Unlabeled rows are ignored. If no row has a label, all documents form the single domain None.
    """
    train_df = labeled_df.select(
        "doc_id", col(label_col).alias("domain"), sanitize_text().alias("text")
    )
    train_df = train_df.filter(col("domain").isNotNull())
    domain_sizes = dict(train_df.groupBy("domain").count().take(MAX_DOMAINS + 1))
    if len(domain_sizes) > MAX_DOMAINS:
        raise TablewashError(
            f"{label_col} has over {MAX_DOMAINS} values; group them into domains."
        )
    domains = sorted(domain_sizes) or [None]
    domain_index = (
        array_position(lit(domains), col("domain")) - 1 if domain_sizes else lit(0)
    )
    sample_fractions = lit(
        [sample_rows / domain_sizes.get(domain, 1) for domain in domains]
    )
    indices = range(len(domains))
    counts_df = materialize(
        train_df.withColumn("no", domain_index.cast("int"))
        .filter(lot("doc_id", "text") < get(sample_fractions, "no"))
        .select("no", explode(_tokenize()).alias("token"))
        .groupBy(_token_bucket())
        .agg(array(*(count_if(col("no") == i) for i in indices)).alias("counts"))
    )
    totals = [
        total or 1
        for total in counts_df.agg(
            *(F.sum(counts_df.counts[i]) for i in indices)
        ).first()
    ]
    frequencies = zip_with("counts", lit(totals), lambda count, total: count / total)
    # Smooth tokens unseen in a domain with a fraction of their mean frequency across all domains.
    smoothing = _SMOOTHING_WEIGHT * _array_sum(frequencies) / len(domains)
    log_likelihoods = let(
        smoothing, lambda floor: transform(frequencies, lambda freq: log(freq + floor))
    )
    weights_df = counts_df.select(
        "bucket", log_likelihoods.cast("array<float>").alias("log_likelihoods")
    )
    return DomainModel(domains, weights_df)


def _compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return (key, n_tokens, mass, posterior); `mass` is the token count of all rows with the key.

    Tokens are far from independent, so log likelihoods are divided by sqrt(n_tokens).
    """
    log_likelihood_sums = (
        F.sum(col("log_likelihoods")[i]) for i in range(len(model.domains))
    )
    scale = col("copies") * sqrt(greatest("n_tokens", lit(1)))
    max_score = array_max("sums")
    exp_scores = transform(
        "sums", lambda score: exp(nvl(score - max_score, lit(0)) / scale)
    )
    posterior = let(
        exp_scores, lambda values: transform(values, lambda x: x / _array_sum(values))
    )
    should_broadcast = len(model.domains) <= MAX_BROADCAST_DOMAINS
    return (
        select_keyed_texts(docs)
        .select("key", posexplode_outer(_tokenize()).alias("no", "token"))
        .select(
            "key", "no", when(col("no").isNotNull(), _token_bucket()).alias("bucket")
        )
        .join(
            broadcast(model.weights) if should_broadcast else model.weights,
            "bucket",
            "left",
        )
        .groupBy("key")
        .agg(
            F.count("no").alias("mass"),
            count_if(nvl("no", lit(0)) == 0).alias("copies"),
            array(*log_likelihood_sums).alias("sums"),
        )
        .withColumn("n_tokens", expr("mass div copies"))
        .select("key", "n_tokens", "mass", posterior.alias("posterior"))
    )


def _sum_by_domain(weight: Column, num_domains: int) -> list[Column]:
    return [
        nvl(F.sum(weight * col("posterior")[i]), lit(0.0)) for i in range(num_domains)
    ]


def _compute_gram_matrix(posteriors_df: DataFrame, num_domains: int) -> np.ndarray:
    """Return the token overlap of each pair of domains. A row sums to its domain's token count."""
    exploded_df = posteriors_df.select(
        "*", posexplode("posterior").alias("no", "share")
    )
    rows = (
        exploded_df.groupBy("no")
        .agg(*_sum_by_domain(col("mass") * col("share"), num_domains))
        .collect()
    )
    return (
        np.array(sorted(rows))[:, 1:] if rows else np.zeros((num_domains, num_domains))
    )


def fit_sampling_rates(
    posteriors_df: DataFrame,
    gram: np.ndarray,
    targets: np.ndarray,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Add a fitted `rate` to materialized (mass, posterior) rows, starting from a uniform rate."""
    whitening = np.linalg.pinv(gram + _L2_PENALTY * np.diag(gram.sum(axis=1)))
    totals = _sum_by_domain(col("mass") * col("rate"), len(targets))
    initial_rate = float(min(targets.sum() / (gram.sum() or 1), max_rate))
    rates_df = posteriors_df.withColumn("rate", lit(initial_rate))
    prev_residual = np.inf
    for step in range(1, MAX_STEPS + 1):
        residual = np.array(rates_df.agg(*totals).first()) - targets
        if (
            min(abs(residual).max(), abs(residual - prev_residual).max())
            <= TOLERANCE * targets.sum()
        ):
            break
        whitened_residual = lit((whitening @ residual).tolist())
        prev_residual = residual
        new_rate = col("rate") - _array_sum(
            zip_with("posterior", whitened_residual, lambda a, b: a * b)
        )
        rates_df = rates_df.withColumn(
            "rate", least(greatest(new_rate, lit(0.0)), lit(max_rate))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rates_df = materialize(rates_df)
    return rates_df.withColumn(
        "rate", when(col("mass") > 0, col("rate")).otherwise(0.0)
    )


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[object, float] | None = None,
    token_budget: float | None = None,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Add `n_tokens`, the domain `posterior`, a sampling `rate`, and the sample count `draws`.

    The mixture targets `token_budget` tokens (default: the corpus size), split in proportion to
    `weights`. Omitted domains get a target of 0. Weights default to the square roots of the current
    domain sizes, which upsamples small domains. Targets that are infeasible under `max_rate` are
    approximated as closely as possible. `draws` uses stochastic rounding, reproducible across runs.

    Tokens are the whitespace-separated words of the full text; null and blank texts have none and
    get a rate of 0. All rows and columns are preserved, except that the output columns overwrite
    any of the same name. Duplicate rows all count toward the totals and get the same `draws`.
    Empty input produces empty output.
    """
    if weights is not None:
        if set(weights) - set(model.domains):
            raise TablewashError(
                f"The weights may name only the domains {model.domains}."
            )
        if not sum(weights.values()) > 0 or min(weights.values()) < 0:
            raise TablewashError("The weights must not be negative, and not all 0.")
    posteriors_df = materialize(_compute_domain_posteriors(docs, model))
    gram = _compute_gram_matrix(posteriors_df, len(model.domains))
    domain_weights = np.sqrt(gram.sum(axis=1))
    if weights is not None:
        domain_weights = np.array(
            [weights.get(domain, 0) for domain in model.domains], float
        )
    targets = (
        (gram.sum() if token_budget is None else token_budget)
        * domain_weights
        / (domain_weights.sum() or 1)
    )
    rates_df = fit_sampling_rates(posteriors_df, gram, targets, max_rate).drop("mass")
    return join_on_document_key(
        docs,
        rates_df.withColumn("draws", F.floor(col("rate") + lot("key")).cast("int")),
    )


def sample_mixture(rates_df: DataFrame) -> DataFrame:
    """Repeat each row from `compute_mixing_rates` `draws` times, numbered from 1 in `draw_no`."""
    sampled_df = rates_df.filter("draws > 0")
    return sampled_df.withColumn("draw_no", explode(sequence(lit(1), "draws"))).drop(
        "draws"
    )
