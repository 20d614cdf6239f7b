"""Document quality scoring with a pairwise preference model (Bradley and Terry, 1952).

A document's strength is a weighted sum of its features. The probability that one document is preferred to another is
the logistic function of their strength difference. This only defines a ranking, so the filtering threshold is set at a
quantile of the strengths across the whole corpus.
"""

import math
import operator
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import encoded_texts
from tickertide.llm.corpus import labelled_sample, sanitize_text
from tickertide.session import materialize

# ASCII character classes. The fraction of a text in each class is a feature.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<>@\\^_`|~",
    "\"'()[]{}+-/=",
    "\n",
)
_N_RATIO_FEATURES = len(_CHARACTER_KINDS) + 6
N_FEATURES = 2 * _N_RATIO_FEATURES + 1

_MAX_STRENGTH = 64.0
_BINS_PER_UNIT = 256


def _extract_features(text: bytes, class_masks: np.ndarray) -> np.ndarray | None:
    """Return ratios in [0, 1], their square roots (to separate small values from zero) and the log word count."""
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigram_hashes = np.sort(
        np.fromiter(map(hash, zip(words, words[1:], words[2:])), np.int64)
    )
    ratios = [
        *class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        min(word_lengths.sum() / len(words) / 20, 1),
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate(
        [ratios, np.sqrt(ratios), [math.log(len(words)) / 10]], dtype=np.float32
    )


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of the full text. Features are null if the text has no words."""

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        masks = np.array(
            [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_KINDS],
            np.int64,
        )
        return pa.array(
            [_extract_features(text, masks) for text in encoded_texts(texts)],
            pa.list_(pa.float32()),
        )

    return docs.select("doc_id", featurize(sanitize_text()).alias("features"))


def preference_differences(
    features: np.ndarray, is_positive: np.ndarray, pairs_per_row: int = 8
) -> np.ndarray:
    """Return feature differences (positive minus negative), with ``pairs_per_row`` pairs per majority-class row."""
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    n_pairs = (
        pairs_per_row * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    shuffled_negatives = np.random.default_rng(0).permutation(
        np.resize(negatives, n_pairs)
    )
    return features[np.resize(positives, n_pairs)] - features[shuffled_negatives]


def fit_preferences(differences: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Fit weights that minimise regularised mean logistic loss with damped Newton steps. Empty input gives zeros."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while len(differences):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-12:
            break
    return weights


def _strength(weights: np.ndarray) -> Column:
    weighted_sum = sum(
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    clipped = F.greatest(
        F.least(weighted_sum, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    return F.when(F.col("features").isNotNull(), clipped)


def strength_quantiles(ranked: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Return a threshold per quantile level, with that fraction of non-null strengths below it (less if there are ties).

    Uses a fine-grained histogram of the whole corpus. Strengths are clipped, so the number of bins is bounded.
    """
    histogram = (
        ranked.dropna(subset="strength")
        .groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT))
        .count()
    )
    bins, counts = np.array(sorted(histogram.collect()) or [(0, 1)]).T
    cutoffs = np.concatenate(
        [
            [bins[0] - _BINS_PER_UNIT],
            (bins[:-1] + 1 + bins[1:]) / 2,
            [bins[-1] + _BINS_PER_UNIT],
        ]
    )
    return (
        cutoffs[
            np.searchsorted(np.cumsum(counts), levels * counts.sum() + 1e-6, "right")
        ]
        / _BINS_PER_UNIT
    )


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    passing_score: float = 0.5,
    documents_per_label: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for every row, including duplicates and null ids.

    ``labels`` (doc_id, label) marks good documents with 1 and bad ones with 0. Training pairs are sampled from at most
    ``documents_per_label`` documents per class. The threshold is the ``drop_fraction`` quantile of all strengths and
    defaults to the quantile that best fits the labels, searched in steps of 0.001. ``score`` increases from 0 to 1 with
    strength and equals ``passing_score`` at the threshold. Documents at or above the threshold are kept, so identical
    texts always get the same result.

    A text that is null or has no words gets a null strength and a score of 0. If either class is missing from the
    labels, all other documents are kept. Texts are never truncated. Empty input returns no rows, and extra columns are
    ignored.
    """
    features_df = materialize(document_features(docs))
    sample = sorted(
        labelled_sample(features_df.dropna(), labels, documents_per_label).collect()
    )
    features = np.array([row.features for row in sample]).reshape(-1, N_FEATURES)
    is_positive = np.array([row.label == 1 for row in sample], bool)
    weights = fit_preferences(preference_differences(features, is_positive))
    ranked = features_df.select("doc_id", _strength(weights).alias("strength"))

    levels = (
        np.linspace(0, 1, 1001) if drop_fraction is None else np.array([drop_fraction])
    )
    thresholds = strength_quantiles(ranked, levels if weights.any() else np.zeros(1))
    strengths = features @ weights
    signs = np.where(is_positive, 1, -1)
    threshold = min(
        np.unique(thresholds),
        key=lambda value: np.logaddexp(0, signs * (value - strengths)).sum(),
    )

    odds_against = (
        F.exp(float(threshold) - F.col("strength"))
        * (1 - passing_score)
        / passing_score
    )
    scored = ranked.withColumn("score", F.coalesce(1 / (1 + odds_against), F.lit(0.0)))
    return scored.withColumn("kept", F.col("score") >= passing_score)
