"""Link all 64-bit fingerprints within a small Hamming distance by probing buckets and verifying candidate pairs."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import run_start_mask, runs, mix64
from tickertide.llm.pigeonhole import BITS, SearchPlan, flips, plan_search
from tickertide.session import materialize

# A fingerprint's role in a bucket: probe only, both probe and indexed member, or indexed member only.
_VISITS, _BOTH, _LIVES = 0, 1, 2
_ENTRIES_SCHEMA = "bucket bigint, role tinyint, fingerprint bigint"
_ROWS_PER_BATCH = 1 << 18


def _emit_bucket_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each bit partition, index every fingerprint in its own bucket and probe the buckets within its threshold."""

    def to_batch(
        partition: int, values: np.ndarray, roles: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        bucket = (mix64(values) + np.uint64(partition)).view(np.int64)
        return pa.record_batch(
            {
                "bucket": bucket,
                "role": roles.astype(np.int8),
                "fingerprint": fingerprints,
            }
        )

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for partition, (bits, thresholds) in enumerate(
            zip(plan.partitions, plan.thresholds(fingerprints))
        ):
            values = fingerprints.view(np.uint64) & np.uint64(
                sum(1 << bit for bit in bits)
            )
            yield to_batch(
                partition, values, np.where(thresholds < 0, _LIVES, _BOTH), fingerprints
            )
            for radius in np.unique(thresholds[thresholds > 0]):
                masks = flips(bits, radius)
                probe_idx = np.flatnonzero(thresholds == radius)
                for chunk in np.array_split(
                    probe_idx, len(probe_idx) * len(masks) // _ROWS_PER_BATCH + 1
                ):
                    probe_keys = (values[chunk, None] ^ masks).ravel()
                    probes = fingerprints[chunk].repeat(len(masks))
                    yield to_batch(
                        partition, probe_keys, np.full(len(probe_keys), _VISITS), probes
                    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _ROWS_PER_BATCH:
            table = pa.Table.from_batches(buffered)
            buckets = table["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield table.slice(0, last_bucket_start)
            buffered = table.slice(last_bucket_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parent[nodes]) != nodes).any():
        parent[nodes] = nodes = parent[parent_nodes]
    return nodes


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while left.size:
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of every candidate pair and reduce the matches to a spanning forest."""
    for table in _rebatch_by_bucket(batches):
        roles = table["role"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        starts, sizes = runs(run_start_mask(table["bucket"].to_numpy()))
        first_member = np.repeat(
            starts + np.add.reduceat(roles == _VISITS, starts), sizes
        )
        distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
        parent = np.arange(len(distinct))

        # All probes scan their buckets' members in lockstep. Each pair of members needs only one comparison.
        probe = np.flatnonzero(roles != _LIVES)
        member = np.maximum(probe + 1, first_member[probe])
        end = np.repeat(starts + sizes, sizes)[probe]
        while (active := member < end).any():
            probe = probe[active]
            member = member[active]
            end = end[active]
            is_match = (
                np.bitwise_count(fingerprints[probe] ^ fingerprints[member])
                <= max_distance
            )
            _union_sets(parent, node_ids[probe[is_match]], node_ids[member[is_match]])
            member += 1

        roots = _find_roots(parent, np.arange(len(distinct)))
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"a": distinct[non_roots], "b": distinct[roots[non_roots]]}
        )


def _round_robin_masks(varying_bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``n_masks`` masks."""
    all_bits = F.expr(f"transform(sequence(0, {BITS - 1}), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_idx)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split every bucket larger than ``bucket_size`` into smaller ones without losing any matching pair.

    The bits that vary within a bucket are distributed across ``max_distance + 1`` masks. By the pigeonhole principle,
    two matching fingerprints agree under at least one mask, so each mask defines sub-buckets with fewer varying bits.
    This repeats until no bucket is oversized.
    """
    completed = []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
            ((F.min("role") < _LIVES) & (F.max("role") > _VISITS)).alias(
                "has_candidates"
            ),
        )
        masks = F.when(
            F.col("has_candidates"),
            _round_robin_masks(F.col("varying"), max_distance + 1),
        )
        oversized = materialize(
            bucket_stats.filter(F.col("size") > bucket_size).select(
                "bucket", masks.alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(entries.join(oversized, "bucket", "left_anti"))
        masked = entries.join(oversized, "bucket").withColumn(
            "mask", F.explode("masks")
        )
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        entries = materialize(
            masked.select(sub_bucket.alias("bucket"), "role", "fingerprint")
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect distinct fingerprints within ``max_distance`` bits.

    The edges are spanning forests over the ``fingerprint`` values, with the same connected components as the full
    set of matching pairs, so a dense cluster yields about as many edges as it has members. ``partitions`` defaults
    to a value based on the number of fingerprints. Like ``bucket_size``, which caps the entries compared within one
    bucket, it affects only performance.
    """
    plan = plan_search(fingerprints, max_distance, partitions)
    entries = fingerprints.select("fingerprint").mapInArrow(
        partial(_emit_bucket_entries, plan), _ENTRIES_SCHEMA
    )
    # A bucket above this size has enough varying bits to give every mask at least one.
    bounded = _split_oversized_buckets(
        entries, max_distance, max(bucket_size, 2 << max_distance)
    )
    sorted_entries = bounded.repartition("bucket").sortWithinPartitions(
        "bucket", "role"
    )
    return sorted_entries.mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    ).distinct()
