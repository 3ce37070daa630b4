"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
4,096 codewords, whose index is the word's hash. Two words at distance 2 have a common one-bit
neighbour, so also hashing each word's one-bit neighbours (at most six distinct indices) guarantees
that they share an index.
"""

from functools import cache
from itertools import combinations

import numpy as np

from starmart.llm.arrays import run_start_mask

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all masks that flip up to ``max_flips`` of ``width`` bits, fewest bits first."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Return the 12 message bits of the codeword nearest to each 23-bit word."""
    check_bits, error_patterns = _build_decoding_tables()
    syndromes = check_bits[words >> _CHECK_BITS] ^ (words & (1 << _CHECK_BITS) - 1)
    return (words ^ error_patterns[syndromes]) >> _CHECK_BITS


@cache
def _build_decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from message to check bits and from syndrome to error pattern."""
    patterns = np.array(bit_flip_masks(_WORD_BITS, 3))
    messages = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    return (
        _polynomial_remainders(messages),
        patterns[np.argsort(_polynomial_remainders(patterns))],
    )


def _polynomial_remainders(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that fingerprints within ``max_distance`` bits share a key.

    Each of the three segments is held out in turn while the other two are decoded. By the
    pigeonhole principle, one choice leaves at most two of up to four errors in the decoded pair.
    With two errors or fewer, some segment has none, so the held-out segment is included in the key
    unchanged. Each fingerprint gets up to 33 keys of 45 bits.
    """
    segments = [
        fingerprints[:, None] >> offset & (1 << width) - 1
        for offset, width in _SEGMENTS
    ]
    neighbour_hashes = [
        codeword_index(segment ^ np.array(bit_flip_masks(width, 1)))
        for segment, (_, width) in zip(segments, _SEGMENTS)
    ]
    keys = []
    for held_out, segment in enumerate(segments):
        first, second = neighbour_hashes[:held_out] + neighbour_hashes[held_out + 1 :]
        exact_bits = segment if max_distance < len(_SEGMENTS) else 0
        prefix = (held_out << _WORD_BITS | exact_bits) << 2 * _INDEX_BITS
        keys.append(prefix | first << _INDEX_BITS | second[:, :1])
        keys.append(prefix | first[:, :1] << _INDEX_BITS | second)
    keys = np.sort(np.hstack(keys))
    distinct_mask = run_start_mask(keys)
    return np.nonzero(distinct_mask)[0], keys[distinct_mask]
