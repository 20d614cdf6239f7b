"""Per-shard posting lists, clustered into blocks of similar documents that a search can skip.

A document is a vector of impacts, one per term, and a block's summary is the element-wise maximum of its document
vectors (Bruch, Nardini, Rulli and Venturini, 2024). Summaries here are neither pruned nor quantized, so the dot product
of a query and a summary is a true upper bound and skipping never changes the results.

Terms are numbered by ascending document frequency within the shard. For a given query, each document is attributed to
the posting list of its first matching term, so a list's bounds only need to cover its own term and later ones. This
allows the long posting lists of frequent terms to be skipped.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from tickertide.llm.buffers import run_start_mask, runs

# An upper bound uses the block summary for this many query terms and the posting list maxima for the rest,
# which keeps summary size linear in query length for very long queries.
REACH = 64

_LOOKUPS_AT_ONCE = 1 << 21


class Postings:
    """Concatenated posting lists for all terms. Each posting holds a shard-local document index and an impact."""

    def __init__(self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self._offsets, self._docs = offsets, docs
        self.maxima = np.maximum.reduceat(impacts, offsets[:-1])
        term_doc_keys = (
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32 | docs
        )
        order = np.argsort(term_doc_keys)
        self._cells = term_doc_keys[order]
        self._impacts = impacts[order]

    def docs_of(self, term: int) -> np.ndarray:
        return self._docs[self._offsets[term] : self._offsets[term + 1]]

    def vectors(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a document-term matrix of impacts, with 0 where a document does not contain the term."""
        lookup_keys = terms[:, None] << 32 | docs
        indices = np.searchsorted(self._cells[:-1], lookup_keys)
        return (self._impacts[indices] * (self._cells[indices] == lookup_keys)).T

    def scores(
        self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        chunks = np.array_split(docs, len(docs) * len(terms) // _LOOKUPS_AT_ONCE + 1)
        return np.concatenate(
            [self.vectors(chunk, terms) @ weights[terms] for chunk in chunks]
        )


class Blocks(NamedTuple):
    """Block layout of one posting list: block ``sizes`` and one row of ``summaries`` per block over ``coordinates``."""

    sizes: np.ndarray
    coordinates: np.ndarray
    summaries: np.ndarray


def coordinates_by_term(queries: Iterable[np.ndarray]) -> dict[int, np.ndarray]:
    """Map each term to the terms its block summaries must cover. Each query is an ascending array of term ids."""
    windows = defaultdict(list)
    for terms in queries:
        for pos, term in enumerate(terms.tolist()):
            windows[term].append(terms[pos : pos + REACH])
    return {term: np.unique(np.concatenate(parts)) for term, parts in windows.items()}


def cluster_list(
    postings: Postings,
    term: int,
    coordinates: np.ndarray,
    weights: np.ndarray,
    block_size: int,
) -> tuple[np.ndarray, Blocks]:
    """Cluster a term's posting list, returning the permutation into block order and the blocks.

    Every ``block_size``-th document is a centroid, and each document is assigned to the nearest one after scaling
    coordinates by term weight. Grouping similar vectors keeps their element-wise maximum a tight bound.
    """
    vectors = postings.vectors(postings.docs_of(term), coordinates)
    points = (vectors * weights[coordinates]).astype(np.float32)
    centroids = points[::block_size]
    assignments = np.argmax(
        points @ centroids.T - (centroids * centroids).sum(axis=1) / 2, axis=1
    )
    order = np.argsort(assignments, kind="stable")
    starts, sizes = runs(run_start_mask(assignments[order]))
    return order, Blocks(
        sizes, coordinates, np.maximum.reduceat(vectors[order], starts)
    )


def block_bounds(
    postings: Postings, blocks: Sequence[Blocks], terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a score upper bound for the documents attributed to each block of the query's posting lists, in order."""
    suffix_bounds = np.append(
        np.cumsum((weights * postings.maxima)[terms[::-1]])[::-1],
        np.zeros(REACH, np.int64),
    )
    bounds = []
    for pos, term in enumerate(terms.tolist()):
        window, (_, coordinates, summaries) = terms[pos : pos + REACH], blocks[term]
        bounds.append(
            summaries[:, coordinates.searchsorted(window)] @ weights[window]
            + suffix_bounds[pos + REACH]
        )
    return np.concatenate(bounds)


def top_k_documents(
    postings: Postings,
    blocks: Sequence[Blocks],
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of a query's top ``k`` documents with a positive score; lower indices win ties.

    Blocks are scored in descending order of upper bound, in batches that double in size, until all remaining bounds
    are below the current k-th score. Blocks that could tie with that score are still evaluated.
    """
    bounds = block_bounds(postings, blocks, terms, weights)
    sizes = np.concatenate([blocks[term].sizes for term in terms.tolist()])
    posting_docs = np.concatenate([postings.docs_of(term) for term in terms.tolist()])
    ends = np.cumsum(sizes)
    pending = np.argsort(-bounds)

    scored_docs = docs = scores = np.empty(0, np.int64)
    threshold, batch_size = 1, 8
    while (pending := pending[bounds[pending] >= threshold]).size:
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        entries = np.repeat(
            ends[batch] - np.cumsum(sizes[batch]), sizes[batch]
        ) + np.arange(sizes[batch].sum())
        new_docs = np.setdiff1d(posting_docs[entries], scored_docs)
        scored_docs = np.append(scored_docs, new_docs)
        docs = np.append(docs, new_docs)
        scores = np.append(scores, postings.scores(new_docs, terms, weights))
        top_indices = np.lexsort((docs, -scores))[: min(k, np.count_nonzero(scores))]
        docs = docs[top_indices]
        scores = scores[top_indices]
        if len(top_indices) == k:
            threshold = scores[-1]
    return docs, scores
