"""Word-level caching for tokenizers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    flatten_strings,
    list_offsets,
    build_list_array,
    build_string_array,
)


class WordCache:
    """Bounded cache of token ids per word, so that only uncached words are tokenized.

    ``boundary_table[a, b]`` marks a word boundary between bytes ``a`` and ``b``. When the cache is
    full, the most recently added half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        boundary_table: np.ndarray,
        capacity: int = 600_000,
    ):
        self._encode_words = encode_words
        self._separates = boundary_table.ravel()
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_string_array(data, boundaries).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return build_list_array(
            token_ids.flatten(),
            list_offsets(token_ids)[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._capacity:
            half = self._capacity // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        if len(uncached_words):
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)
