"""Per-task steps of substring deduplication: bucketing suffixes and sorting each bucket.

Suffixes are compared on their first `depth` bytes only, and shorter suffixes are skipped.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO,
    sizes_to_offsets,
    mark_group_starts,
    sliding_uint64,
    ragged_indices,
    mix64,
)

_POSITION_MASK = np.uint64((1 << 24) - 1)


class Runs(NamedTuple):
    """Runs of consecutive suffixes that share an `anchor`, from `start` to `end` within a `piece`."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchored_runs(pieces: Sequence[bytes], depth: int, anchor_bytes: int) -> Runs:
    """Group consecutive suffixes into runs by anchor (minimizer).

    A suffix's anchor is its substring of length `anchor_bytes` with the smallest hash. Equal
    suffixes have equal anchors, and adjacent ones usually do (Roberts et al., "Reducing storage
    requirements for biological sequence comparison", 2004). In periodic text, a run spans several
    `occurrences` of its anchor. Each piece must be at least `depth` bytes long, and their total
    size must be under 16 MiB.
    """
    window_size = depth - anchor_bytes + 1
    initial_bytes = min(anchor_bytes, 8)
    hashes = (
        sliding_uint64(b"".join(pieces)) & BYTE_MASKS[initial_bytes]
    ) * GOLDEN_RATIO
    hashes ^= hashes >> 32
    hashes = _widen_windows(hashes, initial_bytes, anchor_bytes, _combine_hashes)
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(
        sort_keys, 1, window_size, lambda left, right, _: np.minimum(left, right)
    )

    offsets = sizes_to_offsets([len(piece) for piece in pieces])
    limits = offsets[1:] - depth + 1
    starts = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets[:-1]
    )
    piece = np.searchsorted(offsets[1:-1], starts, "right")
    in_bounds = starts < limits[piece]
    starts, piece = starts[in_bounds], piece[in_bounds]
    anchors = hashes[minimizers[starts] & _POSITION_MASK]

    run_indices = np.flatnonzero(
        mark_group_starts(
            piece, anchors, (starts - offsets[piece]) // (4 * window_size)
        )
    )
    occurrences = np.diff(run_indices, append=len(starts))
    starts, piece, anchors = (
        starts[run_indices],
        piece[run_indices],
        mix64(anchors[run_indices]).view(np.int64),
    )
    ends = np.minimum(np.append(starts[1:], limits[-1]), limits[piece])
    return Runs(
        piece, starts - offsets[piece], ends - offsets[piece], anchors, occurrences
    )


class SuffixArray:
    """A suffix array (`order`) and its longest common prefix (LCP) array (`shared`).

    Suffixes are identified by position, numbered consecutively across the segments in input order.
    """

    def __init__(self, segments: Sequence[bytes], depth: int):
        lengths = np.array([len(segment) for segment in segments])
        self.segment, self.offset = ragged_indices(lengths - depth + 1)
        content = np.frombuffer(b"".join(segments), np.uint8)
        starts = sizes_to_offsets(lengths)[self.segment] + self.offset
        suffixes = sliding_window_view(content, depth)[starts]
        self.order = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
        suffixes = suffixes[self.order]
        mismatches = suffixes[1:] != suffixes[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        self.shared = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )

    def longest_previous_factors(self) -> np.ndarray:
        """Return, for each position, the length of the longest match at an earlier position.

        That match is at the previous or next smaller position in suffix order (Crochemore and
        Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
        """
        return self._longest_factors(self.order)

    def longest_next_factors(self) -> np.ndarray:
        """Return, for each position, the length of the longest match at a later position."""
        return self._longest_factors(-self.order)

    def _longest_factors(self, positions: np.ndarray) -> np.ndarray:
        previous_lcp = _lcp_with_previous_smaller(positions, self.shared)
        next_lcp = _lcp_with_previous_smaller(positions[::-1], self.shared[::-1])[::-1]
        factors = np.empty_like(self.order)
        factors[self.order] = np.maximum(previous_lcp, next_lcp)
        return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position, using pointer jumping."""
    pointers = np.arange(-1, len(lcp))
    min_lcp = np.concatenate([[0], lcp])
    active = np.arange(len(positions))
    while len(active):
        should_jump = (min_lcp[active] > 0) & (
            positions[pointers[active]] > positions[active]
        )
        active = active[should_jump]
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return min_lcp


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return left * (GOLDEN_RATIO + np.uint64(2 * span)) + right


def _widen_windows(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `span` to `target_span` elements by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values
