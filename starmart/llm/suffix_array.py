"""Suffix array and longest common prefix (LCP) construction for one shard of a corpus.

Suffix arrays are built with SA-IS (Nong, Zhang and Chan, 2009). LCP values use the permuted LCP
array of Kärkkäinen, Manzini and Puglisi (2009). Both algorithms are vectorised over blocks of
suffixes so that they run efficiently in numpy.
"""

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, run_start_mask, sliding_uint64

_PENDING = -1
_LOOK_AHEAD = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``symbols``, which must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    order = lms_indices[_induced_sort(symbols, is_s_type, lms_positions)]
    order = order[order >= 0]
    reduced_symbols = _rank_lms_substrings(symbols, lms_positions, order)
    if reduced_symbols[order[-1]] < len(reduced_symbols) - 1:
        order = _sort_suffixes(reduced_symbols)
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, those smaller than the next suffix.

    All positions in a run of equal symbols have the same type as the run's last position.
    """
    starts = np.flatnonzero(run_start_mask(symbols))
    runs = symbols[starts]
    return np.repeat(
        np.append(runs[:-1] < runs[1:], True), np.diff(starts, append=len(symbols))
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the LMS (leftmost S-type) substrings, given their sorted order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    is_new_rank = run_start_mask(lengths)
    unresolved = np.flatnonzero(~is_new_rank)
    offset = 0
    while len(unresolved):
        is_equal = (
            symbols[starts[unresolved] + offset]
            == symbols[starts[unresolved - 1] + offset]
        )
        is_new_rank[unresolved[~is_equal]] = True
        unresolved = unresolved[is_equal & (lengths[unresolved] > offset)]
        offset += 1
    ranks = np.cumsum(is_new_rank) - 1
    # Prefer int16 because numpy uses radix sort for 16-bit keys.
    reduced_symbols = np.empty(
        len(order), np.int16 if ranks[-1] < 1 << 15 else np.int32
    )
    reduced_symbols[order] = ranks
    return reduced_symbols


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes, then S-type suffixes from the L-type ones.

    The second pass runs from right to left, so it operates on a reversed view of the array.
    """
    size = len(symbols)
    sub_buckets = 2 * symbols.astype(np.intp) + is_s_type
    counts = np.bincount(sub_buckets, minlength=2 * int(symbols.max()) + 2)
    bounds = lengths_to_offsets(counts)[::2]
    heads = bounds[:-1]
    reversed_tails = size - bounds[1:]
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    prev_buckets = np.roll(symbols, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    suffixes = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(
        suffixes[::-1],
        reversed_tails.copy(),
        lms_positions[::-1],
        symbols[lms_positions[::-1]],
    )
    _induce_pass(suffixes, heads.copy(), prev_buckets * ~prev_is_s_type)
    suffixes[1:][is_s_slot[1:]] = _PENDING
    _induce_pass(suffixes[::-1], reversed_tails, prev_buckets * prev_is_s_type)
    return suffixes


def _induce_pass(
    suffixes: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan the array and append each suffix's predecessor to its bucket, skipping bucket zero.

    All entries before the first pending slot are final, so they are processed as one block.
    """
    position, look_ahead = 0, _LOOK_AHEAD
    while position < len(suffixes):
        block = suffixes[position : position + look_ahead]
        block = block[: (block == _PENDING).argmax() or len(block)]
        position += len(block)
        look_ahead = 2 * len(block) + _LOOK_AHEAD
        buckets = prev_buckets.take(block)
        to_induce = (buckets != 0).nonzero()[0]
        _append_to_buckets(
            suffixes, heads, block.take(to_induce) - 1, buckets.take(to_induce)
        )


def _append_to_buckets(
    suffixes: np.ndarray,
    heads: np.ndarray,
    new_suffixes: np.ndarray,
    buckets: np.ndarray,
) -> None:
    """Write suffixes at their bucket heads in input order, then advance the head pointers."""
    order = buckets.argsort(kind="stable")
    buckets = buckets.take(order)
    edges = np.append(run_start_mask(buckets).nonzero()[0], len(buckets))
    used_buckets = buckets.take(edges[:-1])
    counts = edges[1:] - edges[:-1]
    suffixes[
        (heads.take(used_buckets) - edges[:-1]).repeat(counts)
        + np.arange(len(new_suffixes))
    ] = new_suffixes.take(order)
    heads[used_buckets] += counts


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by text position.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(size)
    prev_bytes = np.append(-1, data)
    active = np.flatnonzero(
        run_start_mask(predecessors - positions)
        | (prev_bytes[:-1] != prev_bytes[predecessors])
    )

    words = sliding_uint64(data)
    match_end = positions.copy()
    suffix_pos = active
    pred_pos = predecessors[active]
    while len(active):
        diff_bits = words[suffix_pos] ^ words[pred_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        step = np.minimum(equal_bytes, size - np.maximum(suffix_pos, pred_pos))
        match_end[active] = suffix_pos + step
        full_match = step == 8
        active = active[full_match]
        suffix_pos = suffix_pos[full_match] + 8
        pred_pos = pred_pos[full_match] + 8
    return np.maximum.accumulate(match_end) - positions
