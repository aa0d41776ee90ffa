"""A suffix array over one shard's words, with vectorized construction and search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from postsieve.functions.ragged import get_run_offsets


class Matches(NamedTuple):
    """A batch of matches: the pattern suffix at ``starts[i]`` has a longest common prefix of
    ``length`` symbols with each suffix in ``order[firsts[i]:ends[i]]``."""

    length: int
    starts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class SuffixArray:
    """A suffix array over ``symbols``, where ``order`` holds the offsets of the sorted suffixes.

    Symbols are integers starting at 0, and the final symbol must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def longest_matches(
        self, pattern: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[Matches]:
        """Binary-search for every suffix of ``pattern``, extending matches one symbol at a time.

        Negative symbols never match, and the pattern must end with one. Matches for the suffix at
        ``i`` are yielded if they have at least ``min_lengths[i]`` symbols. A suffix may be skipped
        if all its matches are suffixes of longer matches starting at the previous position.
        """
        starts, length = np.flatnonzero(pattern >= 0), 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while len(starts):
            targets = pattern[starts + length]
            first = self._bisect(low, high, length, targets)
            end = self._bisect(first, high, length, targets + 1)

            is_long_enough = length >= min_lengths[starts]
            is_redundant = np.zeros(len(starts), bool)
            is_redundant[1:] = (np.diff(starts) == 1) & (
                (end - first)[:-1] == (high - low)[1:]
            )
            is_redundant &= is_long_enough
            for firsts, ends in ((low, first), (end, high)):
                emit_mask = is_long_enough & ~is_redundant & (firsts < ends)
                if emit_mask.any():
                    yield Matches(
                        length, starts[emit_mask], firsts[emit_mask], ends[emit_mask]
                    )

            active = (first < end) & ~is_redundant
            starts = starts[active]
            low = first[active]
            high = end[active]
            length = length + 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """For each range of suffixes sharing a prefix of ``depth`` symbols, return the index of the
        first suffix whose next symbol is greater than or equal to the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    depth = 1
    while len(positions):
        sort_indices = np.argsort(keys)
        order[positions] = suffixes = suffixes[sort_indices]
        run_offsets = get_run_offsets(keys[sort_indices])
        run_lengths = np.diff(run_offsets)
        rank[suffixes] = np.repeat(positions[run_offsets[:-1]], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order
