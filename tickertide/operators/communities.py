"""Community detection by modularity maximisation, using the Louvain method (Blondel et al., 2008).

Edges stay on the executors as adjacency lists, one row per node. In each iteration every node proposes its best move,
and moves guaranteed to increase modularity are applied. The driver holds only one label and one strength per node,
so this suits graphs whose nodes come from a dimension table, such as the listed stocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.graphs import connected_components
from tickertide.session import materialize

MAX_NODES = 2_000_000


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    neighbours = F.collect_list(F.struct("b", "weight")).alias("links")
    return materialize(
        edges.filter(F.col("a") != F.col("b")).groupBy("a").agg(neighbours)
    )


def _propose_moves(
    adjacency: DataFrame, labels: np.ndarray, strengths: np.ndarray
) -> list[tuple[int, int, float]]:
    """Return each node's best modularity-improving move, if any, as (node, target community, edge weight delta)."""
    strength_shares = np.bincount(labels, strengths) / strengths.sum()

    def find_best_move(
        node: int, neighbours: pa.ListScalar, weights: pa.ListScalar
    ) -> tuple[int, float] | None:
        communities, index = np.unique(
            labels[neighbours.values.to_numpy()], return_inverse=True
        )
        community_weights = np.bincount(index, weights.values.to_numpy())
        is_current = communities == labels[node]
        weight_deltas = community_weights - community_weights[is_current].sum()
        gains = weight_deltas - strengths[node] * (
            strength_shares[communities]
            - strength_shares[labels[node]]
            + strengths[node] / total_strength
        )
        best = np.where(is_current, 0, gains).argmax()
        return (communities[best], weight_deltas[best]) if gains[best] > 0 else None

    total_strength = strengths.sum()

    @F.arrow_udf("struct<community: bigint, more: double>")
    def propose(nodes: pa.Array, neighbours: pa.Array, weights: pa.Array) -> pa.Array:
        move_type = pa.struct({"community": pa.int64(), "more": pa.float64()})
        return pa.array(
            map(find_best_move, nodes.to_pylist(), neighbours, weights), move_type
        )

    proposals = adjacency.select(
        "a", propose("a", F.col("links.b"), F.col("links.weight"))
    ).collect()
    return sorted((node, *move) for node, move in proposals if move)


def _run_local_moves(
    adjacency: DataFrame, labels: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Move nodes until modularity stops improving, then renumber the communities from 0.

    A proposal stays valid unless its source community has since gained a node or its target has lost one. Every
    applied move therefore increases modularity, which guarantees termination.
    """
    labels = labels.copy()
    total_strength = strengths.sum()
    while True:
        community_strengths = np.bincount(labels, strengths)
        grown = set()
        shrunk = set()
        for node, target, weight_delta in _propose_moves(adjacency, labels, strengths):
            source, strength = labels[node], strengths[node]
            improves_modularity = weight_delta * total_strength > strength * (
                community_strengths[target] - community_strengths[source] + strength
            )
            if improves_modularity and source not in grown and target not in shrunk:
                labels[node] = target
                community_strengths[[source, target]] += -strength, strength
                grown.add(target)
                shrunk.add(source)
        if not grown:
            return np.unique(labels, return_inverse=True)[1]


def _label_edges(
    edges: DataFrame, nodes: pa.Array | np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Add the labels of each edge's endpoints as ``label_a`` and ``label_b``."""
    lookup = edges.sparkSession.createDataFrame(
        pa.table({"node": nodes, "label": labels})
    )
    return edges.join(lookup.toDF("a", "label_a"), "a").join(
        lookup.toDF("b", "label_b"), "b"
    )


def _contract_graph(
    edges: DataFrame, nodes: pa.Array | np.ndarray, labels: np.ndarray
) -> DataFrame:
    return (
        _label_edges(edges, nodes, labels)
        .groupBy("label_a", "label_b")
        .sum("weight")
        .toDF("a", "b", "weight")
    )


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by one of its members.

    ``edges`` must be materialized, have columns ``a``, ``b`` and ``weight``, and list each edge in both directions.
    Every community is a connected subgraph. The result is deterministic for a given set of edges.
    """
    node_strengths = (
        edges.groupBy("a").sum("weight").limit(MAX_NODES + 1).toArrow().sort_by("a")
    )
    if len(node_strengths) > MAX_NODES:
        raise ValueError(f"The graph has more than {MAX_NODES} nodes.")
    nodes = node_strengths["a"]
    strengths = node_strengths.column(1).to_numpy().astype(float)
    node_indices = np.arange(len(node_strengths))
    if not len(nodes):
        return edges.select(F.col("a").alias("node"), F.col("a").alias("community"))
    indexed_edges = materialize(_contract_graph(edges, nodes, node_indices))
    adjacency = _build_adjacency_lists(indexed_edges)

    labels = node_indices
    while True:
        labels = _run_local_moves(adjacency, labels, strengths)
        coarse_adjacency = _build_adjacency_lists(
            _contract_graph(indexed_edges, node_indices, labels)
        )
        coarse_labels = _run_local_moves(
            coarse_adjacency,
            np.arange(labels.max() + 1),
            np.bincount(labels, strengths),
        )
        if coarse_labels.max() == labels.max():
            break
        labels = coarse_labels[labels]

    internal_edges = _label_edges(edges, nodes, labels).filter(
        F.col("label_a") == F.col("label_b")
    )
    components = (
        edges.select(F.col("a").alias("node"))
        .distinct()
        .join(connected_components(internal_edges), "node", "left")
    )
    return components.select("node", F.coalesce("component", "node").alias("community"))
