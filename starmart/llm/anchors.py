"""Split texts into segments so that identical byte windows get the same partition key.

A window's anchor is the minimum hash of its substrings of a given length (winnowing: Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually
share it. A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    lengths_to_offsets,
    owners,
    run_start_mask,
    sliding_uint64,
)

_BLOCK_BYTES = 1 << 15
# The odd integer nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset in that text, window count and anchor.

    A segment can contain duplicate windows only if its anchor repeats, as flagged by ``recurs``.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Assign every window of every text to one segment of at most ``window_bytes`` windows."""
    anchor_starts, anchors, repeat_positions = _find_anchor_runs(
        data, window_bytes, anchor_bytes
    )
    starts = np.sort(np.concatenate([anchor_starts, offsets[:-1]]))
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[rows + 1] - window_bytes + 1
    )

    segment_counts = np.maximum(-((starts - ends) // window_bytes), 0)
    run_ids = owners(segment_counts)
    first = starts[run_ids] + window_bytes * (
        np.arange(len(run_ids)) - lengths_to_offsets(segment_counts)[run_ids]
    )
    last = np.minimum(ends[run_ids], first + window_bytes) - 1
    return Segments(
        row=rows[run_ids],
        start=first - offsets[rows[run_ids]],
        windows=last - first + 1,
        anchor=anchors[np.searchsorted(anchor_starts, first, "right") - 1].view(
            np.int64
        ),
        recurs=np.searchsorted(repeat_positions, first)
        < np.searchsorted(repeat_positions, last),
    )


def _find_anchor_runs(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return run starts, their anchors, and positions where an anchor moves to another occurrence.

    Data is processed in blocks that fit in the CPU cache and overlap by one window.
    """
    anchor_starts, anchors, repeat_positions = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    seed_bytes = min(anchor_bytes, 8)
    for start in range(0, len(data) - window_bytes + 1, _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + window_bytes]
        seeds = sliding_uint64(block)[: len(block) - seed_bytes + 1] << np.uint64(
            64 - 8 * seed_bytes
        )
        hashes = _expand_rolling_window(
            _combine_hashes(seeds, np.uint64(anchor_bytes)),
            seed_bytes,
            anchor_bytes,
            _combine_hashes,
        )
        min_hashes = _expand_rolling_window(
            hashes, 1, window_bytes - anchor_bytes + 1, np.minimum
        )
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        anchor_starts.append(start + run_starts)
        anchors.append(min_hashes[run_starts])
        evictions = np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[:-1])
        repeat_positions.append(
            start + evictions[min_hashes[evictions + 1] == min_hashes[evictions]]
        )
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)
    is_run_start = run_start_mask(anchors)
    return (
        anchor_starts[is_run_start],
        anchors[is_run_start],
        np.concatenate(repeat_positions),
    )


def _expand_rolling_window(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Expand rolling aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width += shift
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first >> np.uint64(31)
    mixed ^= first
    mixed *= _MULTIPLIER
    mixed += second
    return mixed
