"""Build Burrows-Wheeler transforms (BWTs) of passage shards and merge them by interleave refinement.

A shard's BWT lists the symbol preceding each of its suffixes, in sorted suffix order. The merge (Holt and McMillan,
2014) never compares suffixes: it starts from the concatenated shards, and each pass stably sorts that interleave by
BWT symbols, extending the sorted prefix by that many symbols. Rows that are still tied form a block, whose suffixes
share a common prefix of all the symbols processed so far (Egidi and Manzini, 2017).

A symbol is a byte value plus one. UTF-8 never uses byte 255, which frees 0 for the terminator that ends each passage.
"""

import numpy as np

from tickertide.llm.buffers import (
    lengths_to_offsets,
    run_start_mask,
    runs,
    stable_argsort,
)

_INDEX_BITS = 19
MAX_SYMBOLS = 1 << _INDEX_BITS
_SYMBOLS_PER_WORD = 8


def _radix_argsort(words: np.ndarray, n_symbols: int = _SYMBOLS_PER_WORD) -> np.ndarray:
    """Return the stable argsort of words of ``n_symbols`` symbols, by LSD radix sort with two symbols per digit."""
    digits = (
        words.astype("<u8", copy=False).view("<u2").reshape(-1, _SYMBOLS_PER_WORD // 2)
    )
    order = np.argsort(digits[:, 0], kind="stable")
    for digit in range(1, -(-n_symbols // 2)):
        order = order.take(np.argsort(digits[:, digit].take(order), kind="stable"))
    return order


def _build_suffix_arrays(symbols: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
    """Build each shard's suffix array by prefix doubling. Terminators are ranked in passage order."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_WORD, np.uint8))
    prefixes = np.empty((size, _SYMBOLS_PER_WORD), np.uint8)
    in_passage = np.ones(size, bool)
    for step in range(_SYMBOLS_PER_WORD):
        prefixes[:, -1 - step] = padded[step : step + size] * in_passage
        in_passage &= padded[step : step + size] > 0
    words = prefixes.view("<u8").ravel()
    order = _radix_argsort(words)
    order = order.take(np.argsort(shard_ids.take(order), kind="stable"))

    slots = np.arange(size)
    suffixes = order
    depth = _SYMBOLS_PER_WORD
    is_start = run_start_mask(shard_ids, words.take(order)) | ~in_passage.take(order)
    rank = np.empty(size, np.int64)
    while slots.size:
        rank[suffixes] = np.maximum.accumulate(slots * is_start)
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        packed = np.sort(
            (rank.take(suffixes) << _INDEX_BITS | rank.take(suffixes + depth))
            << _INDEX_BITS
            | suffixes
        )
        order[slots] = suffixes = packed & (MAX_SYMBOLS - 1)
        is_start = run_start_mask(packed >> _INDEX_BITS)
        depth = 2 * depth
    return order


def transform(
    data: np.ndarray, offsets: np.ndarray, passage_shards: np.ndarray
) -> np.ndarray:
    """Return the concatenated BWTs of consecutive shards, limited to ``MAX_SYMBOLS`` in total including terminators."""
    symbols = np.insert(data + np.uint8(1), offsets[1:], 0)
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"{len(symbols)} symbols are too many to sort at once")
    shard_ids = np.repeat(
        passage_shards.astype(np.min_scalar_type(passage_shards[-1])),
        np.diff(offsets) + 1,
    )
    return symbols[_build_suffix_arrays(symbols, shard_ids) - 1]


class BwtShards:
    """The concatenated BWTs of several shards, with their shard sizes and passage lengths.

    A *position* is an index into the concatenation of all passages, each followed by its terminator.
    """

    def __init__(self, bwts: np.ndarray, shard_sizes: np.ndarray, lengths: np.ndarray):
        self._symbols = bwts
        self.passage_starts = lengths_to_offsets(lengths + 1)
        by_symbol = stable_argsort(
            np.repeat(np.arange(len(shard_sizes), dtype=np.uint32) << 8, shard_sizes)
            | bwts
        )
        # LF mapping: for each row, the row in the same shard whose suffix is one symbol longer.
        self._longer = np.empty(len(bwts), np.int32)
        self._longer[by_symbol] = np.arange(len(bwts), dtype=np.int32)
        self._positions = self._locate(np.flatnonzero(bwts[by_symbol] == 0), lengths)

    def _locate(self, terminator_rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each row's position by pointer jumping back from the terminators, doubling the step every round."""
        rows = terminator_rows
        row_positions = self.passage_starts[1:] - 1
        remaining = lengths
        jump, distance = self._longer, 1
        while (active := np.flatnonzero(remaining >= distance)).size:
            rows = np.concatenate([rows, jump.take(rows.take(active))], dtype=np.int32)
            row_positions = np.concatenate(
                [row_positions, row_positions.take(active) - distance], dtype=np.int32
            )
            remaining = np.concatenate(
                [remaining, remaining.take(active) - distance], dtype=np.int32
            )
            jump, distance = jump.take(jump), 2 * distance
        positions = np.empty(len(self._symbols), np.int32)
        positions[rows] = row_positions
        return positions

    def text(self) -> np.ndarray:
        """Invert the BWT and return the bytes indexed by position."""
        data = np.empty_like(self._symbols)
        data[self._positions - 1] = self._symbols - np.uint8(1)
        return data

    def _steps_back(self, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's ``steps`` preceding symbols packed into a word, and the row of the suffix they start.

        The word is 0 if fewer than ``steps`` symbols precede the suffix in its passage.
        """
        rows = np.arange(len(self._symbols), dtype=np.int32)
        words = np.zeros(len(rows), np.uint64)
        in_passage = np.ones(len(rows), bool)
        for step in range(steps):
            symbols = self._symbols.take(rows)
            rows = self._longer.take(rows)
            words |= symbols.astype(np.uint64) << 8 * step
            in_passage &= symbols > 0
        return words * in_passage, rows

    def repeated_intervals(
        self, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the intervals of the merged suffix array where two or more suffixes share a ``length``-byte prefix.

        Returns the positions of those suffixes in merged order, and each interval's start and size within them.
        Each pass sorts by one machine word of symbols. A suffix in a singleton block stays unique as it is extended,
        so it is dropped from later passes.
        """
        interleave = np.arange(len(self._symbols), dtype=np.int32)
        is_start = run_start_mask(np.zeros(len(interleave), np.uint8))
        for steps, passes in (
            (_SYMBOLS_PER_WORD, length // _SYMBOLS_PER_WORD),
            (length % _SYMBOLS_PER_WORD, 1),
        ):
            if not steps * passes:
                continue
            words, extended_rows = self._steps_back(steps)
            for _ in range(passes):
                sort_keys = words.take(interleave)
                order = _radix_argsort(sort_keys, steps)[
                    len(sort_keys) - np.count_nonzero(sort_keys) :
                ]
                is_start = run_start_mask(
                    sort_keys.take(order),
                    np.cumsum(is_start, dtype=np.int32).take(order),
                )
                is_shared = ~(is_start & np.roll(is_start, -1))
                interleave = extended_rows.take(interleave.take(order[is_shared]))
                is_start = is_start[is_shared]
        return self._positions[interleave], *runs(is_start)
