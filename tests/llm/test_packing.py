"""Tests that sequence packing is lossless, limits padding and matches the reference token IDs."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import packing, queries
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.packing import DocumentChunk
from starmart.llm.vocabularies import vocabulary_path
from starmart.llm.word_cache import WordCache
from tests.llm.corpora import make_edge_case_rows
from tests.llm.packed import assert_valid_packing
from tests.support import to_multiset

FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85'.,!s1à漢🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def cached(byte_bpe):
    return ByteBpe(byte_bpe)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(library, cached, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_is_correct_after_cache_eviction():
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[ord(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_code_points, np.ones((256, 256), bool), capacity=4)
    for text in ("abab", "abcde", "edcba"):
        assert cache.encode(pa.array([text])).to_pylist() == [list(text.encode())]
    assert "".join(cache_misses) == "abcdeedc"


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="lossless"):
        ByteBpe(vocabulary_path("word_bpe_49k.json"))


def test_fills_gaps_from_shorter_tiers_before_splitting_chunks():
    windows = packing.pack_lengths([22, 10, 8, 3, 3], tiers=(4, 8, 16))
    assert [(window.tier, window.pieces) for window in windows] == [
        (16, [DocumentChunk(16, 0, 0)]),
        (16, [DocumentChunk(10, 1, 0), DocumentChunk(6, 0, 16)]),
        (8, [DocumentChunk(8, 2, 0)]),
        (4, [DocumentChunk(3, 4, 0), DocumentChunk(1, 3, 0)]),
        (4, [DocumentChunk(2, 3, 1)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100)), st.sets(st.integers(1, 40), min_size=1))
def test_only_last_window_needs_padding(lengths, tiers):
    windows = packing.pack_lengths(lengths, tiers)
    pad_lengths = [
        window.tier - sum(chunk.length for chunk in window.pieces) for window in windows
    ]
    assert not any(pad_lengths[:-1]) and min(pad_lengths, default=0) >= 0
    chunks = [chunk for window in windows for chunk in window.pieces]
    packed_positions = sorted(
        (doc, start + i) for length, doc, start in chunks for i in range(length)
    )
    assert packed_positions == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]


def test_steps_group_windows_by_tier_and_similar_attention_cost():
    windows = packing.pack_lengths([16, 9, 7, 16, 9, 7, 8, 8, 8, 8], tiers=(8, 16))
    steps = packing.build_balanced_steps(windows[::2] + windows[1::2], step_tokens=32)
    costs = [[window.attention_cost for window in step] for step in steps]
    assert costs == [[256, 256], [130, 130], [64, 64, 64, 64]]


def test_edge_case_rows_round_trip_through_packed_sequences(awkward, byte_bpe, library):
    packed_df = packing.pack_documents(awkward, byte_bpe, end_id=9, pool_tokens=2000)
    sequences = packed_df.collect()
    actual = Counter()
    tiers_by_step = defaultdict(set)
    for sequence in sequences:
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        assert (
            len(tokens)
            == sum(chunk.length for chunk in sequence.pieces)
            <= sequence.tier
        )
        tiers_by_step[sequence.step_id].add(sequence.tier)
        for doc_id, start, length, offset, doc_length in sequence.pieces:
            actual.update(
                (doc_id, doc_length, start + i, tokens[offset + i])
                for i in range(length)
            )

    expected = [
        (doc_id, [*library.encode(text or "").ids, 9])
        for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (d, len(ids), *pair) for d, ids in expected for pair in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert all(len(step_tiers) == 1 for step_tiers in tiers_by_step.values())


def test_corpus_packing_is_dense_and_deterministic(spark, corpus_dir, corpus, library):
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    assert_valid_packing(chunks, corpus, library)
    assert to_multiset(queries.packed_pieces(spark, corpus_dir)) == to_multiset(chunks)


def test_empty_input_returns_no_rows(no_documents, byte_bpe):
    assert packing.pack_documents(no_documents, byte_bpe, end_id=0).collect() == []
