"""A linear-chain conditional random field (Lafferty et al., 2001) for binary token tagging.

With two tags, the general model simplifies: the score of a tag sequence is the sum of the feature
weights of its tagged tokens, plus a transition weight for each pair of adjacent tagged tokens. All
operations are vectorized over the tokens of a batch of texts.
"""

import unicodedata
from typing import NamedTuple

import numpy as np

from tablewash.llm.logistic import sigmoid
from tablewash.llm.pieces import to_binary_array, concat_ranges

# A word's features are the word itself and its prefixes of these lengths, which inflections share.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
TRAINING_STEPS = 40
WEIGHT_DECAY = 0.1

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_LOG_ODDS = 50
_TOLERANCE = 1e-7


class Tokens(NamedTuple):
    """The tokens of a batch of texts, in order. Offsets are in code points within each text."""

    text_nos: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Each token's row in `features`, which holds the feature hashes per distinct word (0 if absent).
    word_nos: np.ndarray
    features: np.ndarray


class CrfModel(NamedTuple):
    """Sorted feature hashes and their weights, plus the shared bias and transition weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float


class Marginals(NamedTuple):
    """Per token: P(tagged), P(it and the previous token are tagged), and its term of log Z."""

    tagged: np.ndarray
    paired: np.ndarray
    log_partition: np.ndarray


def _fold_code_point(code_point: int) -> int:
    return (
        ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] in "LMN"
        else 0
    )


def _hash_features(code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
    """Compute polynomial feature hashes for words given as concatenated code points."""
    powers = np.cumprod(np.full(word_lengths.max(initial=0), _HASH_BASE, np.uint64))
    sums = np.pad(
        np.cumsum(
            code_points
            * powers[concat_ranges(np.zeros_like(word_lengths), word_lengths)]
        ),
        (1, 0),
    )
    offsets = np.cumsum(word_lengths) - word_lengths
    feature_lengths = (
        word_lengths,
        *(length * (word_lengths >= length) for length in PREFIX_LENGTHS),
    )
    word_hashes, *prefix_hashes = (
        sums[offsets + length] - sums[offsets] for length in feature_lengths
    )
    return np.column_stack([~word_hashes, *prefix_hashes])


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into case-insensitive tokens made of letters, marks and digits."""
    codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.int32)
    fold_table = np.zeros(codes.max() + 1, np.uint32)
    fold_table[codes] = 1
    fold_table[fold_table > 0] = [
        _fold_code_point(code) for code in np.flatnonzero(fold_table)
    ]
    codes = fold_table[codes]
    starts, ends = np.flatnonzero(np.diff(codes > 0)).reshape(-1, 2).T

    encoded = to_binary_array(codes[codes > 0], ends - starts).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    word_to_token = np.empty(len(encoded.dictionary), np.int64)
    word_to_token[word_indices] = np.arange(len(starts))
    word_lengths = ends[word_to_token] - starts[word_to_token]
    features = _hash_features(
        codes[concat_ranges(starts[word_to_token] + 1, word_lengths)], word_lengths
    )

    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    base_offsets = text_offsets[text_indices]
    return Tokens(
        text_indices, starts - base_offsets, ends - base_offsets, word_indices, features
    )


def _compute_forward_messages(
    odds: np.ndarray, text_indices: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute the factor by which the preceding tokens in a text scale each token's odds.

    The forward recursion runs as a fixed-point iteration: all tokens are updated at once, then only
    those whose predecessor changed, until convergence. A token's influence decays quickly along the
    chain, so few iterations are needed.
    """
    has_previous = np.append(np.diff(text_indices, prepend=-1) == 0, False)
    messages = np.ones(len(odds))
    pending = np.flatnonzero(has_previous)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + transition_factor * prev_odds) / (1 + prev_odds)
        affected = (
            pending[np.abs(updated - messages[pending]) > _TOLERANCE * updated] + 1
        )
        messages[pending] = updated
        pending = affected[has_previous[affected]]
    return messages


def forward_backward(
    scores: np.ndarray, text_indices: np.ndarray, transition: float
) -> Marginals:
    """Compute the marginals of each chain, given each token's unary score for being tagged."""
    odds = np.exp(np.minimum(scores, _MAX_LOG_ODDS))
    transition_factor = np.exp(transition)
    forward = odds * _compute_forward_messages(odds, text_indices, transition_factor)
    posterior_odds = (
        forward
        * _compute_forward_messages(odds[::-1], text_indices[::-1], transition_factor)[
            ::-1
        ]
    )
    tag_probs = posterior_odds / (1 + posterior_odds)
    prev_odds = np.where(
        np.diff(text_indices, prepend=-1) == 0,
        transition_factor * np.roll(forward, 1),
        0,
    )
    return Marginals(
        tag_probs, tag_probs * prev_odds / (1 + prev_odds), np.log1p(forward)
    )


def _lookup_feature_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each feature's index in the sorted vocabulary. Unknown features map to index 0."""
    indices = np.searchsorted(vocabulary, features, "right") - 1
    return np.where(vocabulary[indices] == features, indices, 0)


def predict_marginals(model: CrfModel, tokens: Tokens) -> Marginals:
    """Compute the token marginals under a trained model."""
    scores = model.bias + model.weights[
        _lookup_feature_indices(model.features, tokens.features)
    ].sum(axis=1)
    return forward_backward(scores[tokens.word_nos], tokens.text_nos, model.transition)


def fit_crf(tokens: Tokens, tags: np.ndarray) -> CrfModel:
    """Fit a CRF by maximum conditional likelihood, with one weight per feature of a tagged word.

    Most tokens have no such feature, and neither do their neighbours. These background tokens are
    interchangeable, so they are counted as single-token chains rather than evaluated individually.
    Resilient propagation (Rprop) gives each weight its own step size, which suits rare features.
    """
    vocabulary = np.union1d(np.uint64(0), tokens.features[tokens.word_nos[tags]])
    if not tags.any():
        return CrfModel(vocabulary, np.zeros(1), -_MAX_LOG_ODDS, 0.0)
    params = np.append(np.zeros(len(vocabulary)), [np.log(tags.mean()), 0])
    feature_indices = _lookup_feature_indices(vocabulary, tokens.features)
    has_weight = np.pad(feature_indices.any(axis=1)[tokens.word_nos], 1)
    active = np.flatnonzero(has_weight[:-2] | has_weight[1:-1] | has_weight[2:])
    chain_indices = np.cumsum(np.diff(active + tokens.text_nos[active], prepend=0) > 1)
    num_background, word_indices, tags = (
        len(tags) - len(active),
        tokens.word_nos[active],
        tags[active],
    )
    num_tagged_pairs = np.count_nonzero(
        tags[1:] & tags[:-1] & (np.diff(chain_indices) == 0)
    )

    def compute_gradient(
        weights: np.ndarray, bias: float, transition: float
    ) -> np.ndarray:
        scores = (bias + weights[feature_indices].sum(axis=1))[word_indices]
        marginals = forward_backward(scores, chain_indices, transition)
        errors = np.bincount(
            word_indices, marginals.tagged - tags, len(feature_indices)
        )
        weight_grad = np.bincount(
            feature_indices.ravel(),
            np.repeat(errors, feature_indices.shape[1]),
            len(vocabulary),
        )
        weight_grad[0] = 0
        bias_grad = errors.sum() + num_background * sigmoid(bias)
        transition_grad = marginals.paired.sum() - num_tagged_pairs + transition
        return np.append(
            weight_grad + WEIGHT_DECAY * weights, [bias_grad, transition_grad]
        )

    step_sizes = np.full(len(params), 0.3)
    prev_signs = np.zeros(len(params))
    for _ in range(TRAINING_STEPS):
        signs = np.sign(compute_gradient(params[:-2], *params[-2:]))
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([signs * prev_signs > 0, sign_changed], [1.2, 0.5], 1),
            1,
        )
        prev_signs = np.where(sign_changed, 0, signs)
        params -= prev_signs * step_sizes
    return CrfModel(vocabulary, params[:-2], *params[-2:])
