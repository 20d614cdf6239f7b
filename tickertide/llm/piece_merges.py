"""Vectorized byte-pair encoding (BPE) merges over many words, stored as flat arrays of symbol ids."""

from dataclasses import dataclass

import numpy as np

from tickertide.llm.buffers import lengths_to_offsets, run_start_mask, runs

GONE = -1

_NO_RANK = np.iinfo(np.int32).max
# Chunk size. A multiple of typical maximum piece lengths, so chunk boundaries in a long run tend to be valid.
_STRETCH = 240


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class MergeTable:
    """Lookup from sorted pair keys to merged pieces and ranks (lowest merges first). The last entry is a sentinel."""

    keys: np.ndarray
    pieces: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left, right, merged piece, rank) entries."""
        left, right, pieces, ranks = np.array(
            [*sorted(merges), (_NO_RANK, 0, GONE, _NO_RANK)]
        ).T
        return cls(pair_keys(left, right), pieces.astype(np.int32), ranks.copy())

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 if it is not found."""
        keys = pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self.find(left, right)]


def _due_merges(
    table: MergeTable,
    symbols: np.ndarray,
    heads: np.ndarray,
    pairs: np.ndarray,
    lowest: np.ndarray,
) -> np.ndarray:
    """Return the positions of each word's lowest-ranked pairs that sequential BPE would merge consecutively.

    Among overlapping pairs, every other one is selected from the left. Selection stops after the first merge that
    creates a pair of equal or lower rank, since that pair would be merged next.
    """
    starts, sizes = runs(run_start_mask(lowest - np.arange(len(lowest))))
    left = lowest[(lowest - np.repeat(lowest[starts], sizes)) % 2 == 0]
    first_in_word = run_start_mask(np.cumsum(heads)[left])
    new_pieces = table.pieces[pairs[left]]

    non_final = np.flatnonzero(~first_in_word[1:])
    pos = left[non_final]
    piece = new_pieces[non_final]
    prev = np.where(
        left[non_final - 1] == pos - 2, new_pieces[non_final - 1], symbols[pos - 1]
    )
    new_rank = np.minimum(
        np.where(heads[pos], _NO_RANK, table.rank(prev, piece)),
        table.rank(piece, symbols[pos + 2]),
    )
    preempted = np.zeros(len(left), np.intp)
    preempted[non_final + 1] = new_rank <= table.ranks[pairs[pos]]
    preempted_count = np.cumsum(preempted)
    return left[
        preempted_count == np.maximum.accumulate(preempted_count * first_in_word)
    ]


def _merge_in_rounds(
    table: MergeTable, symbols: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Repeatedly merge each word's lowest-ranked pairs, dropping finished words from the working arrays.

    ``heads`` marks the first symbol of each word. Each symbol is paired with its right neighbour, and only pairs
    adjacent to a merge are looked up again.
    """
    merged = symbols.copy()
    positions = np.arange(len(symbols))
    pairs = np.full(len(positions), -1)
    stale = np.ones(len(positions), bool)
    while positions.size:
        symbols = merged[positions]
        pairs[stale] = -1
        to_refresh = np.flatnonzero(stale[:-1] & ~heads[1:])
        pairs[to_refresh] = table.find(symbols[to_refresh], symbols[to_refresh + 1])

        (starts, lengths), ranks = runs(heads), table.ranks[pairs]
        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        active = min_ranks != _NO_RANK
        left = _due_merges(
            table, symbols, heads, pairs, np.flatnonzero(active & (ranks == min_ranks))
        )
        merged[positions[left]], merged[positions[left + 1]] = (
            table.pieces[pairs[left]],
            GONE,
        )

        stale[:] = False
        stale[left] = stale[left - 1] = True
        active[left + 1] = False
        active = np.flatnonzero(active)
        positions = positions[active]
        heads = heads[active]
        pairs = pairs[active]
        stale = stale[active]
    return merged


def _check_boundaries(
    table: MergeTable, symbols: np.ndarray, merged: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Check whether the two pieces at each chunk boundary stay separate when their symbols are merged as one word."""
    piece_offsets = np.flatnonzero(np.append(merged != GONE, True))
    right_idx = np.searchsorted(piece_offsets, boundaries)
    left_starts = piece_offsets[right_idx - 1]
    sizes = piece_offsets[right_idx + 1] - piece_offsets[right_idx - 1]
    starts = lengths_to_offsets(sizes)[:-1]
    local_offsets = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    remerged = _merge_in_rounds(
        table,
        symbols[np.repeat(left_starts, sizes) + local_offsets],
        local_offsets == 0,
    )
    return remerged[starts + boundaries - left_starts] != GONE


def merge_words(
    table: MergeTable, symbols: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Apply all BPE merges. Each piece replaces its first symbol, and its remaining symbols are set to ``GONE``.

    Words are split into chunks that are processed together, so very long words need few rounds. The first merge across
    a chunk boundary would also occur in the two adjacent pieces alone, so checking those shows whether the result
    matches merging the whole word. Where it does not, progressively more chunks are joined and merged again.
    """
    starts, lengths = runs(heads)
    is_chunk_start = (
        np.arange(len(heads)) - np.repeat(starts, lengths)
    ) % _STRETCH == 0
    merged = _merge_in_rounds(table, symbols, is_chunk_start)
    join_span = 1
    while True:
        boundaries = np.flatnonzero(is_chunk_start & ~heads)
        invalid_count = np.cumsum(
            ~_check_boundaries(table, symbols, merged, boundaries)
        )
        to_remove = boundaries[
            invalid_count
            > np.append(np.zeros(join_span), invalid_count)[: len(boundaries)]
        ]
        if not to_remove.size:
            return merged
        is_chunk_start[to_remove], join_span = False, 2 * join_span
        chunk_ids = np.cumsum(is_chunk_start)
        needs_remerge = np.isin(chunk_ids, chunk_ids[to_remove])
        merged[needs_remerge] = _merge_in_rounds(
            table, symbols[needs_remerge], is_chunk_start[needs_remerge]
        )
