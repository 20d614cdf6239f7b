"""Graph algorithms built from joins and aggregations.

Each iteration is checkpointed to shared storage to truncate the lineage.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.session import IterationCheckpointer, materialize

# With the default damping the error shrinks by a factor of 0.56 or better per iteration, so this is never reached.
_MAX_PAGERANK_STEPS = 500


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, mapping every node to the lowest-hash node in its local component."""
    for batch in batches:
        parent = {}

        def find(node: tuple) -> tuple:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[parent_node]
            return node

        for a, a_hash, b, b_hash in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            low, high = sorted((find((a_hash, a)), find((b_hash, b))))
            parent[high] = low
        root_hashes, roots = zip(*map(find, parent))
        yield pa.record_batch(
            {"node": [node for _, node in parent], "ticket": root_hashes, "root": roots}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a connected ``component``, identified by one of its members.

    The endpoint columns ``a`` and ``b`` may be strings or bigints.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration rehashes the nodes (``ticket``) and
    merges each into the lowest-hash node in its neighbourhood, so even a long chain takes only O(log n) iterations.
    Edges are first contracted within each batch, which resolves most small components immediately. The edges of a
    high-degree node stay distributed across partitions.
    """
    node_type = dict(edges.dtypes)["a"]
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        hash_cols = {
            end: F.xxhash64(end, F.lit(iteration)).alias(f"{end}_ticket")
            for end in "ab"
        }
        hashed_edges = edges.select("a", hash_cols["a"], "b", hash_cols["b"])
        local_roots = hashed_edges.mapInArrow(
            _local_components, f"node {node_type}, ticket bigint, root {node_type}"
        )
        mapping = materialize(
            local_roots.groupBy("node").agg(
                F.min(F.struct("ticket", "root"))["root"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
        )
        edges = checkpointer.advance(contracted.distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = previous_mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _apply_pagerank_operator(
    state: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    """Add ``image``: each node's ``direction`` minus the damped contributions from its neighbours.

    Each node receives the total contribution of its groups, from which its own contribution is then subtracted.
    """
    contribution = F.col("direction") / F.col("strength")
    group_contributions = (
        memberships.join(state.select("node", contribution.alias("share")), "node")
        .groupBy("group")
        .agg(
            F.sum(F.col("weight") * F.col("share")).alias("passed"),
            F.collect_list("node").alias("nodes"),
        )
        .select(F.explode("nodes").alias("node"), "passed")
    )
    combined = state.unionByName(group_contributions, allowMissingColumns=True)
    node_totals = combined.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != "node")
    )
    image = F.col("direction") - damping * (
        F.col("passed") - F.col("own_weight") * contribution
    )
    return node_totals.withColumn("image", image).drop("passed")


def group_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``strength`` and weighted PageRank ``centrality`` per node, treating each group as a clique.

    ``memberships`` has one row per ``group`` and ``node`` with the group's ``weight``. Each group must have at least
    two members and fit in a single row. Edges are never enumerated, so an iteration is linear rather than quadratic
    in the memberships. Because the graph is undirected, the conjugate gradient method applies, and it converges much
    faster than power iteration. It stops once every node's relative error is guaranteed to be below ``tolerance``.
    """
    with_group_size = memberships.withColumn(
        "size", F.count("*").over(Window.partitionBy("group"))
    )
    nodes = with_group_size.groupBy("node").agg(
        F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength"),
        F.sum("weight").alias("own_weight"),
    )
    # Ranks are scaled to a mean of 1 and start proportional to strength, the undamped stationary distribution.
    initial_rank = F.col("strength") / nodes.agg(F.avg("strength")).scalar()
    initial_residual = (1 - damping) * (1 - initial_rank)
    checkpointer = IterationCheckpointer()
    state = checkpointer.advance(
        nodes.withColumns(
            {
                "rank": initial_rank,
                "residual": initial_residual,
                "direction": initial_residual,
            }
        )
    )

    def dot(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right) / F.col("strength"))

    metric_exprs = [
        F.count("*").alias("nodes"),
        F.max(F.abs("residual")).alias("worst"),
        dot("residual", "residual").alias("norm"),
        dot("direction", "image").alias("curvature"),
        dot("residual", "image").alias("overlap"),
        dot("image", "image").alias("image_norm"),
    ]
    for _ in range(_MAX_PAGERANK_STEPS):
        state = checkpointer.advance(
            _apply_pagerank_operator(state, memberships, damping)
        )
        metrics = state.agg(*metric_exprs).first()
        if not metrics["nodes"] or metrics["worst"] <= tolerance * (1 - damping):
            return state.select(
                "node",
                "strength",
                (F.col("rank") / max(metrics["nodes"], 1)).alias("centrality"),
            )
        step_size = metrics["norm"] / metrics["curvature"]
        momentum = max(
            1
            - (
                2 * step_size * metrics["overlap"]
                - step_size**2 * metrics["image_norm"]
            )
            / metrics["norm"],
            0.0,
        )
        residual = F.col("residual") - step_size * F.col("image")
        state = state.withColumns(
            {
                "rank": F.col("rank") + step_size * F.col("direction"),
                "residual": residual,
                "direction": residual + momentum * F.col("direction"),
            }
        ).drop("image")
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance}; doubles may be too coarse for it."
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the other nodes that share a group with each node, as ``neighbours``.

    Each group is encoded as a sparse bitset of node indices, 64 nodes per word, and a node's bitsets are combined with
    bitwise OR. Indices are consecutive, so a bitset needs at most about one word per 64 nodes in the graph.
    """
    node_index = F.row_number().over(Window.orderBy("node")).cast("bigint")
    indexed_nodes = materialize(
        memberships.select("node").distinct().withColumn("number", node_index)
    )
    group_bitsets = (
        memberships.join(indexed_nodes, "node")
        .groupBy("group", F.shiftright("number", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(number & 63))")).alias("bits"))
    )
    neighbour_bitsets = (
        memberships.join(group_bitsets, "group")
        .groupBy("node", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return neighbour_bitsets.groupBy("node").agg(
        (F.sum(F.bit_count("bits")) - 1).alias("neighbours")
    )
