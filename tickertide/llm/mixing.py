"""Mix sources to target weights, rounding fractional copies by pivotal sampling (Deville and Tille, 1998).

At a sampling rate of 1.4, every document gets one copy and a second with probability 0.4. Independent Bernoulli draws
would miss the target due to sampling variance. Instead, documents are paired and their mass (expected word count) is
randomly shifted to one of them, preserving both expectations, until one is fully included or excluded. The undecided
document is then paired with another. Total mass is conserved, so only the last undecided document needs rounding.

That document tends to be long, so each source's long documents are sampled first, and the sampling rate of its short
documents is adjusted to offset the rounding error.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.corpus import WORD, sanitize_text
from tickertide.session import materialize, scratch_scope


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    cases = (
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.array(*(F.lit(float(weight)) for weight in weights)),
        source_idx % len(weights),
    )


def with_source_targets(
    sources: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total size across sources by weight.

    Expects one row per ``source``, with its ``source_size``. Targets are capped at ``max_copies`` times the source
    size, and the excess is redistributed by weight (water-filling). Sources reach their cap in order of cap / weight,
    and the fill level (words per unit of weight) is the maximum obtained by capping any prefix of that order.
    """
    cap = F.col("source_size") * max_copies
    weighted = sources.withColumn("weight", weight)
    running_window = Window.orderBy(
        F.try_divide(cap, F.col("weight")).asc_nulls_last(), "source"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = share * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    weight_left = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    with_level = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, words_left / weight_left).otherwise(0.0)
    )
    target = F.least(
        cap.cast("double"), F.col("weight") * F.max("level").over(full_window)
    )
    return with_level.withColumn("target", target).drop("weight", "level")


def pivot(
    sizes: np.ndarray, masses: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, int]:
    """Run pivotal sampling on masses in [0, size] until at most one lies strictly between its bounds.

    Returns the updated masses and the index of the last undecided one. The total mass and the expected value of each
    mass are preserved.
    """
    masses = masses.astype(float)
    undecided = np.arange(len(sizes))
    while len(undecided) > 1:
        n_pairs = len(undecided) // 2
        first = undecided[:n_pairs]
        second = undecided[n_pairs : 2 * n_pairs]
        unpaired = undecided[2 * n_pairs :]
        pair_mass = masses[first] + masses[second]
        upper = np.minimum(pair_mass, sizes[first])
        lower = np.maximum(pair_mass - sizes[second], 0)
        first_receives = rng.random(n_pairs) * (upper - lower) < masses[first] - lower
        receiver = np.where(first_receives, first, second)
        donor = np.where(first_receives, second, first)
        masses[receiver] = np.minimum(pair_mass, sizes[receiver])
        masses[donor] = pair_mass - masses[receiver]
        undecided = np.concatenate(
            [unpaired, np.where(pair_mass >= sizes[receiver], donor, receiver)]
        )
    return masses, int(undecided[0])


def _sample_tree_level(undecided: DataFrame, level: int) -> DataFrame:
    """Run pivotal sampling per tree node. ``ticket`` sets the row order and seed, so task retries are deterministic."""

    def sample_node(node: pa.Table) -> pa.Table:
        node = node.sort_by(
            [(name, "ascending") for name in ("ticket", "size", "mass")]
        )
        rng = np.random.default_rng([level, node["ticket"][0].as_py() % (1 << 64)])
        masses, undecided_idx = pivot(
            node["size"].to_numpy(), node["mass"].to_numpy(), rng
        )
        updates = {"mass": masses, "open": np.arange(len(masses)) == undecided_idx}
        return pa.table(
            {name: updates.get(name, node[name]) for name in node.column_names}
        )

    return materialize(
        undecided.groupBy("source", "node").applyInArrow(
            sample_node, undecided.schema.toNullable()
        )
    )


def _with_copies(
    docs: DataFrame, rate: Column, seed: int, max_nodes: int, fan_in: int
) -> DataFrame:
    """Add ``copies`` by rounding ``rate`` up or down in a per-source tree of at most ``max_nodes`` leaves."""
    rate = F.when(F.col("size") > 0, rate).otherwise(0.0)
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    undecided = docs.withColumns(
        {
            "whole_copies": F.floor(rate),
            "mass": (rate - F.floor(rate)) * F.col("size"),
            "ticket": doc_hash,
            "node": F.pmod(doc_hash, "leaves"),
            "open": F.lit(True),
        }
    )
    decided_by_level = []
    while True:
        sampled = _sample_tree_level(undecided, len(decided_by_level))
        if max_nodes == 1:
            break
        decided_by_level.append(sampled.filter(~F.col("open")))
        max_nodes = -(-max_nodes // fan_in)
        undecided = sampled.filter("open").withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
    copies = F.col("whole_copies") + (
        2 * F.col("mass") > F.greatest("size", F.lit(1))
    ).cast("int")
    return reduce(DataFrame.unionByName, decided_by_level, sampled).select(
        *docs.columns, copies.alias("copies")
    )


def _join_on_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    renamed_stats = source_stats.withColumnRenamed("source", "name")
    return df.join(
        materialize(renamed_stats), F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for every row.

    Sizes are word counts. ``weight`` is a per-source expression such as :func:`named_weights`; see
    :func:`with_source_targets`. ``copies`` is ``target / source_size`` rounded up or down, and ``taken`` is the
    resulting word count. Each source's total is within half a document of its target, or within half a short document
    when the short documents can absorb the rounding error of the long ones.

    Rounding runs bottom-up over a tree. Each node holds about ``fan_in`` documents of one source, assigned by hash,
    and passes one to its parent, so large sources do not cause skew. The result depends on the rows and ``seed``, not
    on partitioning.

    Null is treated as a regular source. Text that is null or has no words gets size 0 and no copies. Duplicate rows
    and rows with a null id each count as a document. Texts are never truncated, and a final fraction of exactly one
    half rounds down. Empty input returns no rows, and other columns are ignored.
    """
    with scratch_scope() as keep:
        word_count = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("bigint")
        doc_sizes = materialize(
            docs.select("doc_id", "source", word_count.alias("size"))
        )
        source_stats = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.avg("size").alias("mean_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        max_nodes = source_stats.agg(F.max("leaves")).first()[0] or 1
        with_targets = _join_on_source(
            doc_sizes, with_source_targets(source_stats, weight, share, max_copies)
        )
        rate = F.try_divide("target", "source_size")
        taken = F.col("copies") * F.col("size")

        long_sample = _with_copies(
            with_targets.filter("size > mean_size"), rate, seed, max_nodes, fan_in
        )
        long_totals = long_sample.groupBy("source").agg(
            F.sum("size").alias("long_size"), F.sum(taken).alias("long_taken")
        )
        short_docs = _join_on_source(
            with_targets.filter("size <= mean_size"), long_totals
        ).fillna(0, ["long_size", "long_taken"])
        short_rate = F.try_divide(
            F.col("target") - F.col("long_taken"),
            F.col("source_size") - F.col("long_size"),
        )
        short_sample = _with_copies(
            short_docs,
            F.least(F.greatest(short_rate, F.floor(rate)), F.ceil(rate)),
            seed,
            max_nodes,
            fan_in,
        )

        mixed = long_sample.unionByName(short_sample.select(long_sample.columns))
        return keep(
            mixed.select(
                *doc_sizes.columns,
                "source_size",
                "target",
                "copies",
                taken.alias("taken")
            )
        )
