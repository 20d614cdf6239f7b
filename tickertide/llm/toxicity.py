"""A toxicity classifier that reduces identity-term bias with counterfactual logit pairing.

Abuse often targets certain groups, so a standard classifier learns to flag the identity terms themselves. Here, each
labelled sentence with an identity term is rewritten with other terms, and the squared logit difference is added to the
loss (Garg et al., 2019). The model is a sparse logistic regression over words and the stems of longer words.

A text's score is the maximum over its passages. This stops scattered features from accumulating in a long clean text,
and stops surrounding clean text from diluting a toxic passage.
"""

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import split_batches, lower_letters, text_slices
from tickertide.llm.corpus import labelled_sample, sanitize_text
from tickertide.session import materialize, scratch_scope

# Neutral identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_PASSAGE_LENGTH = 768
_SATURATION_COUNT = 4
_MIN_LIFT = 3.0
_HALF_CONFIDENCE_THRESHOLD = 40.0
_L2_PENALTY = 0.003
_TOLERANCE = 1e-7

_PASSAGE_TYPE = pa.list_(pa.struct({"cue": pa.int32(), "presence": pa.float64()}))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression coefficients. A passage's logit is ``bias`` plus the weighted sum of its feature values.

    Spaces in the keys of ``weights`` mark word boundaries.
    """

    weights: Mapping[str, float]
    bias: float


class _FeatureMatcher:
    """Aho-Corasick matcher that finds all features in one pass over a text."""

    def __init__(self, patterns: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for feature_id, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, feature_id)
        self._automaton.make_automaton()

    def _matches(self, text: str) -> Iterator[tuple[int, int]]:
        padded = f" {text} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        return (
            (end, feature_id)
            for end, feature_id in matches
            if padded[end] == " " or padded[end + 1] != " "
        )

    def presence(self, text: str) -> dict[int, float]:
        return _compute_feature_values(
            feature_id for _, feature_id in self._matches(text)
        )

    def in_passages(self, text: str) -> list[dict[int, float]]:
        """Return feature values for passages covering the text with 50% overlap. Empty text yields one passage."""
        stride = _PASSAGE_LENGTH // 2
        buckets = [[] for _ in range(max((len(text) + 1) // stride + 1, 2))]
        for end, feature_id in self._matches(text):
            buckets[end // stride].append(feature_id)
        return [
            _compute_feature_values(first + second)
            for first, second in pairwise(buckets)
        ]

    def heaviest_passage(self, text: str, weights: Sequence[float]) -> float:
        """Return the maximum weighted feature sum over a sliding window, so a passage's offset does not affect it."""
        window = deque()
        counts = Counter()
        score = 0.0
        max_score = 0.0

        def update_count(index: int, delta: int) -> float:
            counts[index] += delta
            return weights[index] * (
                _saturate_count(counts[index]) - _saturate_count(counts[index] - delta)
            )

        for end, feature_id in self._matches(text):
            while window and window[0][0] <= end - _PASSAGE_LENGTH:
                score += update_count(window.popleft()[1], -1)
            window.append((end, feature_id))
            score += update_count(feature_id, 1)
            max_score = max(max_score, score)
        return max_score


def _saturate_count(count: int) -> float:
    """Convert a count to a feature value that grows from 1 and saturates at 2 after a few occurrences."""
    return math.sqrt(min(count, _SATURATION_COUNT))


def _compute_feature_values(feature_ids: Iterable[int]) -> dict[int, float]:
    return {
        feature_id: _saturate_count(count)
        for feature_id, count in Counter(feature_ids).items()
    }


def _iter_normalised_texts(texts: pa.Array) -> Iterator[str]:
    return (
        text
        for chunk in text_slices(texts)
        for text in lower_letters(chunk).to_pylist()
    )


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.columns, kind="stable")
        boundaries = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], boundaries),
                np.split(self.values[order], boundaries),
            )
        )

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


class _FeatureStats(NamedTuple):
    """Statistics for a candidate feature.

    ``evidence`` is the log-likelihood ratio of its document counts, and ``share`` is the fraction of toxic documents
    that contain it. Some features correlate with the label by chance, so ``trust`` is a confidence score that rises
    from 0 to 1 with ``evidence``.
    """

    text: str
    evidence: float
    share: float
    trust: float


class _TrainingSet(NamedTuple):
    """The feature matrix (``presence``, one row per example), labels and sample weights (``counts``)."""

    presence: _SparseMatrix
    labels: np.ndarray
    counts: np.ndarray


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"cue": pa.string(), "label": pa.int32(), "documents": pa.int64()}
    )
    for batch in split_batches(batches, "text", 1 << 22):
        counts_by_label = Counter(), Counter()
        for text, label in zip(
            lower_letters(batch["text"]).to_pylist(), batch["label"].to_pylist()
        ):
            words = set(text.split())
            stems = {
                f" {word[:length]}"
                for word in words
                for length in _STEM_LENGTHS
                if length < len(word)
            }
            counts_by_label[label].update(stems.union(f" {word} " for word in words))
        for label, counts in enumerate(counts_by_label):
            yield pa.record_batch(
                [list(counts), [label] * len(counts), list(counts.values())],
                schema=schema,
            )


def _select_toxic_features(
    sample: DataFrame, n_clean: int, n_toxic: int
) -> list[_FeatureStats]:
    """Select the features over-represented in toxic documents, ordered by descending log-likelihood ratio."""
    counts = sample.select("text", "label").mapInArrow(
        _count_features, "cue string, label int, documents bigint"
    )
    totals = counts.groupBy("cue").agg(
        F.sum(F.col("documents") * F.col("label")).alias("toxic"),
        F.sum("documents").alias("seen"),
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("seen") - F.col("toxic")
    log_likelihood_ratio = sum(
        F.coalesce(
            count * F.log(count / F.col("seen") * (n_clean + n_toxic) / class_size),
            F.lit(0.0),
        )
        for count, class_size in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    candidates = totals.filter(
        (toxic_count >= 2)
        & (toxic_count / n_toxic >= _MIN_LIFT * clean_count / n_clean)
    )
    rows = candidates.select(
        "cue", log_likelihood_ratio.alias("evidence"), toxic_count / n_toxic
    ).collect()
    # With few labels all ratios are low, so scale the confidence threshold to the strongest feature.
    threshold = min(
        _HALF_CONFIDENCE_THRESHOLD, max((row.evidence for row in rows), default=0) / 2
    )
    features = [
        _FeatureStats(*row, trust=1 / (1 + (threshold / row.evidence) ** 2))
        for row in rows
    ]
    return sorted(
        features,
        key=lambda feature: (-feature.evidence, -len(feature.text), feature.text),
    )


def generate_counterfactuals(
    words: Sequence[str], groups: Mapping[str, Sequence[str]]
) -> Iterator[list[str]]:
    """Yield sentence variants by rotating each identity term within its group, or nothing if there are no terms."""
    for shift in range(
        1, max((len(groups[word]) for word in words if word in groups), default=0)
    ):
        yield [
            (
                groups[word][(groups[word].index(word) + shift) % len(groups[word])]
                if word in groups
                else word
            )
            for word in words
        ]


def _build_counterfactual_penalty(
    sample: DataFrame, patterns: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> _SparseMatrix:
    """Build the matrix Q such that w'Qw sums each sentence's mean squared logit difference from its counterfactuals."""
    groups = {term: tuple(terms) for terms in identity_terms for term in terms}

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _FeatureMatcher(patterns)
        entries = Counter()
        for batch in split_batches(batches, "text", 1 << 21):
            sentences = [
                part
                for text in batch["text"].to_pylist()
                for part in re.split(r"[.!?\n]", text)
            ]
            for sentence in lower_letters(pa.array(sentences)).to_pylist():
                if groups.keys().isdisjoint(words := sentence.split()):
                    continue
                before = matcher.presence(sentence)
                variants = [
                    matcher.presence(" ".join(swapped))
                    for swapped in generate_counterfactuals(words, groups)
                ]
                for after in variants:
                    deltas = [
                        (i, delta)
                        for i in before | after
                        if (delta := before.get(i, 0) - after.get(i, 0))
                    ]
                    for (row, row_delta), (column, column_delta) in product(
                        deltas, repeat=2
                    ):
                        entries[row * len(patterns) + column] += (
                            row_delta * column_delta / len(variants)
                        )
        yield pa.record_batch(
            {
                "cell": np.fromiter(entries, np.int64),
                "value": np.fromiter(entries.values(), float),
            }
        )

    totals = (
        sample.select("text")
        .mapInArrow(compute_entries, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = (
        column.to_numpy() for column in totals.toArrow().sort_by("cell").columns
    )
    return _SparseMatrix(*np.divmod(flat_indices, len(patterns)), values.round(9))


def _select_training_passages(
    passages: list[dict[int, float]], label: int, scores: Sequence[float]
) -> list[dict]:
    """Select all passages of a clean document, or the top-scoring passage of a toxic one (the rest may be clean)."""
    if label:
        return [
            max(
                passages,
                key=lambda passage: sum(
                    scores[i] * value for i, value in passage.items()
                ),
            )
        ]
    return passages


def _extract_labelled_passages(
    sample: DataFrame, features: Sequence[_FeatureStats]
) -> pa.Table:
    """Collect each row's ``label`` and the feature values of its training ``passages``."""
    patterns = [feature.text for feature in features]
    scores = [feature.evidence for feature in features]

    @F.arrow_udf("array<array<struct<cue: int, presence: double>>>")
    def extract_passages(texts: pa.Array, labels: pa.Array) -> pa.Array:
        documents = zip(
            map(_FeatureMatcher(patterns).in_passages, _iter_normalised_texts(texts)),
            labels.to_pylist(),
        )
        rows = [
            [
                list(passage.items())
                for passage in _select_training_passages(*doc, scores)
            ]
            for doc in documents
        ]
        return pa.array(rows, pa.list_(_PASSAGE_TYPE))

    labelled_passages = sample.select(
        "doc_id", "label", extract_passages("text", "label").alias("passages")
    )
    return labelled_passages.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )


def _build_training_set(
    labelled_passages: pa.Table, features: Sequence[_FeatureStats]
) -> _TrainingSet:
    """Combine the labelled passages with a low-weight synthetic toxic example for each whole-word feature.

    Insults tend to co-occur, so training only on passages would give none of them enough weight to flag a text alone.
    Each synthetic example has weight ``share * trust``. This boosts common insults that are absent from clean
    documents and has little effect on other features.
    """
    matcher = _FeatureMatcher(f.text for f in features)
    words = [f for f in features if f.text.endswith(" ")]
    synthetic_rows = pa.array(
        [list(matcher.presence(word.text).items()) for word in words], _PASSAGE_TYPE
    )
    passages_by_doc = labelled_passages["passages"].combine_chunks()
    rows = pa.concat_arrays(
        [passages_by_doc.flatten().cast(_PASSAGE_TYPE), synthetic_rows]
    )
    matrix = _SparseMatrix(
        *(
            array.to_numpy()
            for array in (pc.list_parent_indices(rows), *rows.flatten().flatten())
        )
    )
    labels = (
        labelled_passages["label"]
        .take(pc.list_parent_indices(passages_by_doc))
        .to_numpy()
    )
    sample_weights = np.append(
        np.ones(len(labels)), [word.share * word.trust for word in words]
    )
    return _TrainingSet(matrix, np.append(labels, np.ones(len(words))), sample_weights)


def _fit_logistic_regression(
    examples: _TrainingSet, penalty: _SparseMatrix, l1: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise logistic loss + l1'w + w'(penalty + ridge)w subject to w >= 0, using coordinate descent."""
    (matrix, labels, sample_weights), n_features = examples, len(l1)
    feature_columns = matrix.by_column(n_features)
    penalty_columns = penalty.by_column(n_features)
    weights, bias, logits = np.zeros(n_features), 0.0, np.zeros(len(labels))

    def predict(rows: np.ndarray | slice) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -logits[rows]))

    def apply_penalty() -> np.ndarray:
        return penalty.column_sums(weights, n_features) + _L2_PENALTY * weights

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray, grad: float, hessian: float
    ) -> float:
        probabilities = predict(rows)
        weighted_values = values * sample_weights[rows]
        grad += weighted_values @ (probabilities - labels[rows])
        hessian += weighted_values @ (values * probabilities * (1 - probabilities))
        return float(np.clip(-grad / (hessian + 1e-9), -0.5, 0.5))

    previous_loss = math.inf
    while True:
        step = newton_step(slice(None), np.ones(len(labels)), 0.0, 0.0)
        bias, logits = bias + step, logits + step
        grads = (
            matrix.column_sums(
                sample_weights * (predict(slice(None)) - labels), n_features
            )
            + l1
            + 2 * apply_penalty()
        )
        for i in np.flatnonzero((weights > 0) | (grads < 0)):
            (rows, values), (q_rows, q_values) = feature_columns[i], penalty_columns[i]
            grad = l1[i] + 2 * (q_values @ weights[q_rows] + _L2_PENALTY * weights[i])
            step = max(
                newton_step(
                    rows, values, grad, 2 * (q_values[q_rows == i].sum() + _L2_PENALTY)
                ),
                -weights[i],
            )
            weights[i] += step
            logits[rows] += step * values
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + (l1 + apply_penalty()) @ weights
        )
        if abs(previous_loss - loss) < _TOLERANCE * len(labels):
            return weights, bias
        previous_loss = loss


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    documents_per_label: int = 6000,
    sparsity: float = 0.02,
) -> ToxicityModel:
    """Train on up to ``documents_per_label`` documents per class in ``labels`` (doc_id, label): 1 toxic, 0 clean.

    ``fairness`` scales the counterfactual penalty over the lowercase words in ``identity_terms``; 0 disables it.
    Every feature over-represented in toxic documents is a candidate. ``sparsity`` is the L1 penalty, scaled up for
    low-confidence features, and weights are non-negative. The bias is adjusted to a uniform class prior, so scores
    are comparable whether or not a class was downsampled. If either class is missing, the returned model scores every
    text 0.5.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = materialize(labelled_sample(texts, labels, documents_per_label))
    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return ToxicityModel({}, 0.0)
    features = _select_toxic_features(sample, class_sizes[0], class_sizes[1])
    penalty = _build_counterfactual_penalty(
        sample, [feature.text for feature in features], identity_terms
    )
    l1_penalties = np.array([sparsity / feature.trust for feature in features])
    examples = _build_training_set(
        _extract_labelled_passages(sample, features), features
    )
    weights, bias = _fit_logistic_regression(
        examples, penalty._replace(values=fairness * penalty.values), l1_penalties
    )
    nonzero_weights = {
        feature.text: float(weight)
        for feature, weight in zip(features, weights)
        if weight > 0
    }
    return ToxicityModel(
        nonzero_weights, bias + math.log(class_sizes[0] / class_sizes[1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, including duplicates and null ids.

    Null or empty text gets the model's minimum score, and identical texts get identical scores. The score is the
    maximum over all passages in the full text, so length alone does not inflate it. Empty input returns no rows, and
    other columns are ignored. No shuffle is required.
    """
    patterns = list(model.weights)
    weights = list(model.weights.values())

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        matcher = _FeatureMatcher(patterns)
        return pa.array(
            [
                matcher.heaviest_passage(text, weights)
                for text in _iter_normalised_texts(texts)
            ],
            pa.float64(),
        )

    return docs.select(
        "doc_id",
        (1 / (1 + F.exp(-model.bias - score_texts(sanitize_text())))).alias("score"),
    )
