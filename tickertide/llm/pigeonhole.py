"""Plan Hamming distance searches over 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds sum to d - m + 1, two
fingerprints within Hamming distance d are within the threshold in at least one partition. Any such allocation is
exact, so each fingerprint uses the one with the lowest estimated cost: a high threshold where its value is rare, and
-1 (skip the partition) where its value is frequent.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100.0
_BLOCK_BITS = 11


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def flips(bits: list[int], radius: int) -> np.ndarray:
    """Return every bitmask with between one and ``radius`` of the given bits set."""
    subsets = (
        subset for size in range(1, radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger corpora get fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budget = max_distance + 1
        probes = sum(
            _hamming_ball_size(width, (budget + i) // n_partitions - 1)
            for i in range(n_partitions)
        )
        return probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[list[int]]:
    """Greedily group correlated bits into evenly sized partitions, seeding each with the most correlated unused bit.

    ``cooccurrence`` counts, for each pair of bits, the fingerprints that have both set. Grouping redundant bits keeps
    the other partitions selective, and threshold allocation can then avoid the unselective one.
    """
    means = np.diag(cooccurrence) / max(total, 1)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(
        cooccurrence / max(total, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 0)

    unassigned, groups = list(range(BITS)), []
    for partition_idx in range(n_partitions):
        group: list[int] = []
        for _ in range((BITS + partition_idx) // n_partitions):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[partition, units, fingerprint]`` is the cost of the threshold ``units - 1``. The maximum units for a single
    partition is also the total budget that must be allocated across all partitions.
    """
    n_partitions, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            min_costs[budget::-1] + partition_costs[: budget + 1]
            for budget in range(n_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    units = np.empty((n_partitions, n_fingerprints), np.int64)
    units[0] = n_choices - 1
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = backpointers[partition - 1][
            units[0], np.arange(n_fingerprints)
        ]
        units[0] -= units[partition]
    return units - 1


def _split_bit_blocks(partition: list[int]) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _BLOCK_BITS))


def _block_values(bits: np.ndarray, block: np.ndarray) -> np.ndarray:
    return bits[:, block] @ (1 << np.arange(len(block)))


def _shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return, by ``[distance, value]``, the fraction of fingerprints whose block is at that distance from the value."""
    shares = np.zeros((max_distance + 1, len(histogram)))
    shares[0] = histogram / max(histogram.sum(), 1)
    for bit in range(_BLOCK_BITS):
        shares[1:] += shares[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return shares


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the histograms of their bit blocks. The plan's size is independent of the corpus size."""

    max_distance: int
    total: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    def estimated_candidates(self, bits: np.ndarray, partition: int) -> np.ndarray:
        """Estimate candidate counts by ``[threshold, fingerprint]``, assuming independent blocks in the partition."""
        counts = np.zeros((self.max_distance + 1, len(bits)))
        counts[0] = self.total
        for block, shares in zip(
            _split_bit_blocks(self.partitions[partition]), self.shares[partition]
        ):
            block_pmf = shares[:, _block_values(bits, block)]
            counts = np.array(
                [
                    (counts[dist::-1] * block_pmf[: dist + 1]).sum(axis=0)
                    for dist in range(len(counts))
                ]
            )
        return counts.cumsum(axis=0)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds, by ``[partition, fingerprint]``, that minimize probe and estimated candidate cost."""
        bits = bit_matrix(fingerprints)
        costs = np.zeros((len(self.partitions), self.max_distance + 2, len(bits)))
        for partition_idx, partition in enumerate(self.partitions):
            probes = np.array(
                [
                    [_hamming_ball_size(len(partition), radius)]
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs[partition_idx, 1:] = _PROBE_COST * probes + self.estimated_candidates(
                bits, partition_idx
            )
        return allocate_thresholds(costs)


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum counts over all fingerprints. ``count_fn`` maps a bit matrix to a fixed-size array of counts."""
    zero = count_fn(bit_matrix(np.empty(0, np.uint64)))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(bit_matrix(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            zero,
        ).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts),
                "count": counts[counts > 0].astype(np.int64),
            }
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        aggregate_batches, "cell bigint, count bigint"
    )
    cells, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    return np.bincount(cells, counts, zero.size).reshape(zero.shape)


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
) -> SearchPlan:
    """Build a search plan from statistics over all ``fingerprint`` values, which are expected to be distinct."""
    total = fingerprints.count()
    cooccurrence = _aggregate_counts(
        fingerprints, lambda bits: bits.T.astype(float) @ bits
    )
    groups = group_correlated_bits(
        cooccurrence, total, n_partitions or partition_count(total, max_distance)
    )
    all_blocks = [block for group in groups for block in _split_bit_blocks(group)]

    def count_values(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_block_values(bits, block), minlength=1 << _BLOCK_BITS)
                for block in all_blocks
            ]
        )

    histograms = iter(_aggregate_counts(fingerprints, count_values))
    shares = [
        [
            _shares_by_distance(next(histograms), max_distance)
            for _ in _split_bit_blocks(group)
        ]
        for group in groups
    ]
    return SearchPlan(max_distance, total, groups, shares)
