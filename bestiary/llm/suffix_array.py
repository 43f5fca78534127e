"""Find maximal repeats in short byte strings using an enhanced suffix array (Abouelhoda et al., 2004)."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from bestiary.llm.arrays import (
    counts_to_offsets,
    to_bytes_and_offsets,
    parent_indices,
    ranges,
)


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per occurrence, grouped by repeat."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


class IntervalTree:
    """An LCP interval tree of the maximal repeats of at least `min_length` bytes.

    A repeat is maximal if it cannot be extended without losing an occurrence. `string` and `offset` locate the
    sorted suffixes that start with one. `repeats` has one (first, stop, length) row per repeat, giving the suffix
    interval of its occurrences; a repeat is listed before any of its prefixes.
    Every string must be at least `min_length` bytes long. Memory use is O(number of suffixes * longest string).
    """

    def __init__(self, strings: pa.Array, min_length: int) -> None:
        data, string_offsets = to_bytes_and_offsets(strings)
        sizes = np.diff(string_offsets)
        string = parent_indices(sizes - min_length + 1)
        offset = ranges(np.zeros_like(sizes), sizes - min_length + 1)
        order, lcp = _build_enhanced_suffix_array(
            data, string_offsets[string] + offset, sizes[string] - offset
        )
        string, offset = string[order], offset[order]
        lcp[lcp < min_length] = 0
        # The byte preceding each suffix, or a unique sentinel at the start of a string.
        prev_byte = np.where(
            offset > 0, data[string_offsets[string] + offset - 1], -1 - string
        )
        prev_byte_differs = np.append(False, prev_byte[1:] != prev_byte[:-1])

        # Skip blocks whose suffixes all have the same preceding byte, since they contain no maximal repeat.
        block_ids = np.cumsum(lcp == 0)
        candidates = np.flatnonzero(
            np.bincount(block_ids, prev_byte_differs & (lcp > 0))[block_ids]
        )
        intervals = np.array(
            list(iter_lcp_intervals(lcp[candidates].tolist())), np.int64
        ).reshape(-1, 3)
        cumulative_changes = counts_to_offsets(prev_byte_differs[candidates])
        self.string = string[candidates]
        self.offset = offset[candidates]
        self.repeats = intervals[
            cumulative_changes[intervals[:, 1]]
            > cumulative_changes[intervals[:, 0] + 1]
        ]

    def later_lengths(self, ranks: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeat each suffix shares with a lower-ranked suffix, or 0 if there is none.

        Runs in linear time, because each interval propagates only its earliest occurrence to its parent.
        """
        get_rank = ranks.tolist().__getitem__
        lengths = [0] * len(ranks)
        pending = []
        n_visited = 0
        for first, stop, length in self.repeats.tolist():
            pending += range(n_visited, stop)
            n_visited = stop
            interval_start = bisect_left(pending, first)
            earliest = min(pending[interval_start:], key=get_rank)
            for suffix in pending[interval_start:]:
                lengths[suffix] = length
            lengths[earliest], pending[interval_start:] = 0, [earliest]
        return np.array(lengths, np.int64)


def maximal_repeats(strings: pa.Array, min_length: int) -> Occurrences:
    """Return all occurrences of every maximal repeat in the strings' `IntervalTree`."""
    tree = IntervalTree(strings, min_length)
    first, stop, length = tree.repeats.T
    suffix_indices = ranges(first, stop - first)
    repeat_ids = parent_indices(stop - first)
    return Occurrences(
        repeat_ids,
        tree.string[suffix_indices],
        tree.offset[suffix_indices],
        length[repeat_ids],
    )


def iter_lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the interval tree's internal nodes as (first, stop, depth) in post-order, using one stack-based pass."""
    stack = [(0, 0)]
    for index, depth in enumerate([*lcp, 0]):
        first = index - 1
        while depth < stack[-1][0]:
            interval_depth, first = stack.pop()
            yield first, index, interval_depth
        if depth > stack[-1][0]:
            stack.append((depth, first))


def _build_enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes and their longest common prefix (LCP) array."""
    width = sizes.max()
    rows = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    rows *= np.arange(width + 4) < sizes[:, None]
    # Append the size as a tiebreaker, so that a suffix sorts before the same suffix with trailing zero bytes.
    rows[:, width:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = rows.view(f"S{width + 4}").ravel().argsort()
    rows, sizes = rows[order], sizes[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, width] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(1), np.minimum(sizes[1:], sizes[:-1]))
    )
