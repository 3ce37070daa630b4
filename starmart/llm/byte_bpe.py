"""Byte-level BPE using the tokenizers library, cached so each distinct word is encoded once."""

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    flatten_strings,
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)
from starmart.llm.word_cache import WordCache

_WORDS_PER_CALL = 64
_CLOSING_PUNCTUATION = b".,;:!?)\n"


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer and validate that it is byte-level and does not alter its input."""
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    is_byte_level = expected.items() <= (config["pre_tokenizer"] or {}).items()
    if config["normalizer"] or strips_whitespace or not is_byte_level:
        raise ValueError(f"{path} is not a lossless byte-level tokenizer")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class ByteBpe:
    """Produces the same token ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Each of the ``control_strings`` is appended to the vocabulary as a special token.
    """

    def __init__(self, path: str, control_strings: Sequence[str] = ()):
        self._tokenizer = _load_byte_level_tokenizer(path)
        self._tokenizer.add_special_tokens(list(control_strings))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special_tokens = [token.content for token in added_tokens.values()]

        char_to_byte = _build_char_to_byte_map()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(vocab_size)
        )
        surface_forms = [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(char_to_byte).encode("latin-1")
            )
            for token_id, token in enumerate(tokens)
        ]
        self._surfaces = pa.array(surface_forms, pa.binary())
        self._token_bytes = np.diff(flatten_strings(self._surfaces)[1])

        split_table = _build_split_table()
        for token in self.special_tokens:
            content = np.frombuffer(token.encode(), np.uint8)
            split_table[content[:-1], content[1:]] = False
        self._cache = WordCache(self._encode_words, split_table)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return self._cache.encode(texts)

    def encode_with_offsets(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token ids and the byte offsets of token boundaries in the concatenated texts."""
        ids = self.encode(texts)
        return ids, lengths_to_offsets(self._token_bytes[ids.flatten().to_numpy()])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, including special tokens."""
        data, offsets = flatten_strings(self._surfaces.take(ids.flatten()))
        texts = build_string_array(data, offsets[list_offsets(ids)], pa.binary())
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using byte offsets to map the tokens back to each word."""
        word_list = words.to_pylist()
        batches = (
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_list), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return build_list_array(
            ids, np.searchsorted(token_offsets, flatten_strings(words)[1])
        )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (U+0100 onwards) to unprintable bytes."""
    printable = set(map(ord, ByteLevel.alphabet()))
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=0x100)
    )


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the pre-tokenizer regex always splits.

    It always splits before a space that follows non-whitespace, and between a letter and closing
    punctuation.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, ord(" ")] = True
    whitespace_last_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    split_table[whitespace_last_bytes, ord(" ")] = False
    letters = [byte for byte in range(256) if bytes([byte]).isalpha()]
    split_table[np.ix_(letters, list(_CLOSING_PUNCTUATION))] = True
    return split_table
