"""Compare SimHash fingerprints, Golay keys and near-duplicate groups with brute-force results."""

import random
import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import golay, queries, simhash
from tests.llm.corpora import (
    make_edge_case_rows,
    preserves_conflicting_columns,
    measure_peak_bytes,
    generate_text,
)
from tests.support import to_multiset

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any((fingerprint ^ other).bit_count() <= max_distance for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            frozenset({fingerprint}).union(*adjacent)
        ]
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for component in reference_components([value for _, value in fingerprints], 2):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_doc_id) for doc_id, value in members)


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_shingles_span_block_boundaries(monkeypatch, size):
    monkeypatch.setattr(simhash, "_BLOCK", re.compile(rb"(?s).{1,3}\S*"))
    rng = random.Random(size)
    for length in range(200):
        text = "".join(rng.choices("aBé\x1c\u00a0  \t\n\v", k=length // 4))
        assert simhash.fingerprint(
            text.encode(), size
        ) % 2**64 == reference_fingerprint(text, size)


def test_peak_memory_is_below_input_size_for_long_text():
    text = f"{generate_text(1000, seed=0)} ".encode() * 600
    assert measure_peak_bytes(simhash.fingerprint, text) < len(text)


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.codeword_index(np.arange(1 << 23)))) == {2048}


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    masks = golay.bit_flip_masks(64, min(distance, 2))
    masks += [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(2000)
    ]
    for base_fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        row_indices, keys = golay.compute_fuzzy_keys(
            to_signed_int64([base_fingerprint ^ mask for mask in masks]), distance
        )
        assert set(row_indices[np.isin(keys, keys[row_indices == 0])]) == set(
            range(len(masks))
        )


def test_unrelated_fingerprints_share_no_key():
    rng = random.Random(0)
    _, keys = golay.compute_fuzzy_keys(
        to_signed_int64([rng.getrandbits(64) for _ in range(20_000)]), 2
    )
    assert len(set(keys)) == len(keys) <= 33 * 20_000


@pytest.mark.parametrize(
    "distance, max_bucket", [(2, 1), (2, 4), (2, 1000), (1, 4), (3, 60)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, monkeypatch, distance, max_bucket
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 300)
    rng = random.Random(1)
    fingerprints = []
    for bit_width in (9, 64, 64):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(70):
            bits = rng.sample(range(bit_width), rng.choice([1, 2, 2, 2, 3, 4]))
            fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in bits))
    fingerprints_df = spark.createDataFrame(
        list(zip(to_signed_int64(fingerprints).tolist())), "fingerprint long"
    )

    actual = {}
    for value, component in simhash.find_fingerprint_components(
        fingerprints_df, distance, max_bucket
    ).collect():
        actual.setdefault(component, set()).add(value % 2**64)
    expected = {
        component
        for component in reference_components(fingerprints, distance)
        if len(component) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_handles_edge_case_rows(awkward):
    groups = simhash.find_near_duplicate_groups(awkward).collect()
    assert to_multiset(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups
    ) == to_multiset(reference_duplicate_groups(make_edge_case_rows()))


def test_deduplication_keeps_one_complete_row_per_group(awkward):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    expected_ids = [1, None, 4, 6, 7, 8, 8, -9, 10, 11, 2**62, 100]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip(expected_ids)
    )
    assert deduplicated_df.dtypes == awkward.dtypes and preserves_conflicting_columns(
        deduplicated_df
    )


def test_corpus_near_duplicates_match_reference(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in reference_duplicate_groups(corpus)
    ]
    assert to_multiset(queries.near_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).isEmpty()
