"""Vectorised byte-pair encoding (BPE) merges over a batch of words."""

import heapq
from array import array
from collections.abc import Mapping
from functools import cached_property

import numpy as np

from starmart.llm.arrays import lengths_to_offsets

# The vectorised path applies one merge per word per round, so it is quadratic in word length.
MAX_VECTORISED_LENGTH = 256

_REMOVED = -1
_NO_RULE = -1


class MergeRules:
    """BPE merge rules: two pieces merge if their concatenation is also in the vocabulary.

    The merge that produces the highest-scoring piece is applied first; ties go to the leftmost.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        rules = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], ids[piece], -scores[piece])
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        # The last entry is a sentinel for pairs with no merge rule.
        pairs, merged_ids, costs = zip(
            *rules, (np.iinfo(np.int64).max, _REMOVED, np.inf)
        )
        self._pairs = np.array(pairs)
        self._merged = np.array(merged_ids)
        self._ranks = np.unique(costs, return_inverse=True)[1]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and offsets after merging within each word. Words must be non-empty."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_VECTORISED_LENGTH
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        rule_idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[rule_idx] == pairs, rule_idx, _NO_RULE)

    def _merge_in_rounds(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge each word's best pair per round, in place. Finished words leave the active set."""
        rules = self._rules(symbols[active], symbols[np.roll(active, -1)])
        rules[np.cumsum(lengths) - 1] = _NO_RULE
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_pos = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(active)), offsets[:-1]
            )
            best_pos &= 0xFFFFFFFF
            can_merge = rules[best_pos] != _NO_RULE
            pos = best_pos[can_merge]
            symbols[active[pos]] = self._merged[rules[pos]]
            symbols[active[pos + 1]] = _REMOVED

            rules[pos] = _NO_RULE
            with_prev = pos[pos > offsets[:-1][can_merge]]
            with_next = pos[pos + 2 < offsets[1:][can_merge]]
            rules[with_prev - 1] = self._rules(
                symbols[active[with_prev - 1]], symbols[active[with_prev]]
            )
            rules[with_next] = self._rules(
                symbols[active[with_next]], symbols[active[with_next + 2]]
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            rules = rules[keep_mask]
            lengths = lengths[can_merge] - 1

    @cached_property
    def _rule_of_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair to its rank and merged id, for scalar lookups."""
        pairs = (divmod(pair, 1 << 32) for pair in self._pairs[:-1].tolist())
        return dict(zip(pairs, zip(self._ranks.tolist(), self._merged.tolist())))

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Merge one long word in place in O(n log n), in the same order as the vectorised path."""
        # The symbols form a circular linked list, closed by a sentinel that never merges.
        symbols = array("i", [*word.tolist(), _REMOVED])
        rules = self._rule_of_pair
        prev_pos = array("i", range(-1, len(word)))
        next_pos = array("i", range(1, len(symbols)))
        next_pos.append(0)
        # Each entry packs a rank and a position into one integer. It is stale once the rank at
        # that position changes.
        heap = []

        def push_candidate(pos: int) -> None:
            if rule := rules.get((symbols[pos], symbols[next_pos[pos]])):
                heapq.heappush(heap, rule[0] << 32 | pos)

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            right_pos = next_pos[pos]
            rule = rules.get((symbols[pos], symbols[right_pos]))
            if rule and rule[0] == rank:
                symbols[pos], symbols[right_pos] = rule[1], _REMOVED
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        word[:] = symbols[:-1]
