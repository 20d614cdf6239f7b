"""Spherical k-means over sets of hashed terms, deterministic regardless of partitioning.

Initial centroids are selected from the documents with the smallest hashes. Sums use fixed-point integers, so they
do not depend on the order of addition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 1 << 16
_TEXT_BATCH_SIZE = 500
_SEED_CANDIDATES = 1000
# The fit has converged when an iteration improves the total cosine similarity by less than this fraction.
_TOLERANCE = 1e-3


def _build_unit_vectors(
    term_indices: pa.ListArray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalised document vectors in sparse COO form: row indices, column indices and values."""
    rows = np.repeat(
        np.arange(len(term_indices)), term_indices.value_lengths().to_numpy()
    )
    cols = term_indices.flatten().to_numpy()
    return (
        rows,
        cols,
        weights[cols] / np.sqrt(np.bincount(rows, weights[cols] ** 2))[rows],
    )


def _cosine_similarities(
    term_indices: pa.ListArray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    centroids_t = np.ascontiguousarray(centroids.T)
    chunks = []
    for start in range(0, len(term_indices), _TEXT_BATCH_SIZE):
        rows, cols, values = _build_unit_vectors(
            term_indices.slice(start, _TEXT_BATCH_SIZE), weights
        )
        chunks.append(
            np.add.reduceat(
                centroids_t[cols] * values[:, None],
                np.flatnonzero(np.diff(rows, prepend=-1)),
            )
        )
    return np.concatenate(chunks)


def _sum_vectors_by_cluster(
    texts: DataFrame, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.size)
        for batch in batches:
            labels = _cosine_similarities(batch["slots"], weights, centroids).argmax(
                axis=1
            )
            rows, cols, values = _build_unit_vectors(batch["slots"], weights)
            sums += np.bincount(
                labels[rows] * len(weights) + cols,
                np.rint(values * _FIXED_POINT_SCALE),
                len(sums),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "value": sums[sums > 0].astype(np.int64)}
        )

    totals = (
        texts.select("slots")
        .mapInArrow(sum_partition, "cell bigint, value bigint")
        .groupBy("cell")
        .sum("value")
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.toArrow().columns), centroids.size
    )


def _init_centroids(
    texts: DataFrame, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Greedily select seed vectors that maximise the candidates' total similarity to their nearest seed."""
    candidates = (
        texts.select("slots")
        .orderBy(F.xxhash64("slots"))
        .limit(_SEED_CANDIDATES)
        .toArrow()
    )
    rows, cols, values = _build_unit_vectors(
        candidates["slots"].combine_chunks(), weights
    )
    vectors = np.zeros((len(candidates), len(weights)), np.float32)
    vectors[rows, cols] = values
    similarities = vectors @ vectors.T
    best_similarity = np.zeros(len(candidates))
    seeds = []
    while (
        len(seeds) < num_clusters
        and (gains := np.maximum(similarities - best_similarity, 0).sum(axis=1)).max()
        > 1e-3
    ):
        seeds.append(gains.argmax())
        best_similarity = np.maximum(best_similarity, similarities[seeds[-1]])
    return vectors[seeds]


def fit_centroids(
    texts: DataFrame, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids to ``slots``, a column of non-empty index arrays into ``weights``."""
    centroids = _init_centroids(texts, weights, num_clusters)
    prev_similarity = 0.0
    while True:
        sums = _sum_vectors_by_cluster(texts, weights, centroids).reshape(
            centroids.shape
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = (sums / norms.clip(1)).astype(np.float32)
        if norms.sum() <= prev_similarity * (1 + _TOLERANCE):
            return centroids
        prev_similarity = norms.sum()


def nearest_centroid(weights: np.ndarray, centroids: np.ndarray) -> Column:
    """Map the ``slots`` column to a struct of the nearest ``cluster`` and its cosine similarity, ``closeness``."""

    @F.arrow_udf("struct<cluster: int, closeness: double>")
    def assign_cluster(term_indices: pa.Array) -> pa.Array:
        similarities = _cosine_similarities(term_indices, weights, centroids)
        fields = [
            similarities.argmax(axis=1).astype(np.int32),
            similarities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "closeness"])

    return assign_cluster("slots")
