"""Compare suffix arrays with naive sorting, and deduplication with brute-force window counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.anchors import split_into_segments
from starmart.llm.arrays import flatten_strings
from starmart.llm.substring_dedup import remove_duplicate_substrings
from starmart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    sha256,
)
from tests.support import to_multiset

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"aab" * 5, b"\xff"])
).map(b"".join)


def reference_substring_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + window_size]
        for _, t in texts
        for i in range(len(t) - window_size + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_dedup_results(result_df):
    rows = result_df.select("doc_id", "removed", "kept").collect()
    return to_multiset(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(REPETITIVE_BYTES | st.binary())
@example(generate_text(400, seed=0).encode() * 2)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected_order
    pairs = zip([len(text), *expected_order], expected_order)
    expected_lcp = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_recursion_handles_alphabet_exceeding_16_bits():
    text = random.Random(0).randbytes(150_000)
    text += text[:30]
    expected = sorted(range(len(text)), key=lambda i: text[i : i + 40])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1), st.integers(1, 30), st.integers(0, 29))
@example([generate_text(9000, seed=0).encode()] * 2, 10, 20)
def test_each_window_maps_to_one_segment_with_content_defined_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size = anchor_bytes + extra_bytes
    anchor_by_window, covered = {}, []
    segments = split_into_segments(
        *flatten_strings(pa.array(texts)), window_size, anchor_bytes
    )
    for row, start, count, anchor, may_repeat in zip(*segments):
        windows = {texts[row][i : i + window_size] for i in range(start, start + count)}
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(windows) == count
        covered += [(row, i) for i in range(start, start + count)]
    assert covered == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window_size + 1)
    ]


def test_removes_all_occurrences_of_duplicates_of_at_least_min_bytes(spark):
    rows = list(
        enumerate(["<abcde>", "[abcde]", "abcd", "e xyxyxyx!", "12345", "1234"], 1)
    )
    assert collect_dedup_results(
        remove_duplicate_substrings(create_documents_df(spark, rows), min_bytes=5)
    ) == to_multiset(
        [
            (1, ((1, 6),), b"<>"),
            (2, ((1, 6),), b"[]"),
            (3, (), b"abcd"),
            (4, ((2, 9),), b"e !"),
            (5, (), b"12345"),
            (6, (), b"1234"),
        ]
    )


def test_handles_edge_case_rows(awkward):
    result_df = remove_duplicate_substrings(awkward)
    assert collect_dedup_results(result_df) == to_multiset(
        reference_substring_dedup(make_edge_case_rows(), 200)
    )
    assert preserves_conflicting_columns(result_df, "removed", "kept")


@pytest.mark.parametrize("size", [1, 60])
def test_deduplicates_passage_whose_segments_exceed_shard_size(spark, size):
    passage = generate_text(16, seed=0)
    line = generate_text(8, seed=1)
    rows = [
        (
            n,
            f"{generate_text(12, n)} {passage} {generate_text(12, 50 + n)} {line} {generate_text(9, 99 + n)}",
        )
        for n in range(2, 40)
    ]
    rows.append((40, "!? !"))
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), size, shard_segments=3
    )
    assert collect_dedup_results(result_df) == to_multiset(
        reference_substring_dedup(rows, size)
    )


def test_corpus_repeated_passages_match_reference(spark, corpus_dir, corpus):
    sizes = {doc_id: len(text.encode()) for doc_id, text in corpus}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(corpus, 200)
    ]
    assert to_multiset(queries.repeated_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_substrings(no_documents).isEmpty()
