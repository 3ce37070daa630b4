"""Tests for license notice detection against brute-force word search and edit distance."""

import random
import re
import string

import pytest

from starmart.llm import licenses, queries
from starmart.llm.licenses import Notice, NoticeFinder
from tests.llm.corpora import (
    make_edge_case_rows,
    preserves_conflicting_columns,
    measure_peak_bytes,
    generate_text,
)
from tests.support import to_multiset, plan_of

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def found(text):
    findings = NoticeFinder(licenses.NOTICES).scan(text)[1]
    return [(f.label, f.word, text[f.start : f.end], f.edits) for f in findings]


def test_matches_use_code_point_offsets_and_ignore_case_and_punctuation():
    assert found("🙂 é: ALL rights,\n\treserved! (CC-BY-NC)") == [
        ("reserved", 2, "ALL rights,\n\treserved", 0),
        ("cc-by", 5, "CC-BY", 0),
        ("cc-by-nc", 5, "CC-BY-NC", 0),
    ]


def test_finds_all_exact_matches_on_word_boundaries_only():
    assert [match[1] for match in found("cc by cc by acc by cc byte écc by cc by")] == [
        0,
        2,
        10,
    ]
    assert [match[1] for match in found("all rights reserved " * 3)] == [0, 3, 6]


def test_finds_misspelled_notices_within_max_edit_distance():
    # The misspellings are intentional, synthetic test data.
    assert found("the Genera1 Pub1ic Licen5e, a bit license") == []
    assert found("the Genera1 Pub1ic License") == [
        ("gpl", 1, "Genera1 Pub1ic License", 2)
    ]
    assert found("the General Public Licence.") == [
        ("gpl", 1, "General Public Licence", 1)
    ]
    assert found("x allrights reserved") == [("reserved", 1, "allrights reserved", 1)]
    misspelled_notice = "Permision is herby granted, free of chargé"
    assert found(misspelled_notice) == [("mit", 0, misspelled_notice, 3)]


@pytest.mark.parametrize("allowed", [0, 1, 2, 3])
def test_seed_based_search_matches_brute_force(allowed):
    phrase = "free to share and adapt"
    rng = random.Random(allowed)
    finder = NoticeFinder([Notice("open", phrase, allowed)])
    for trial in range(250):
        # The notice is deliberately corrupted by random edits.
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "e", " ", "é"])
        words = f"{generate_text(1, trial)} {''.join(chars)} {generate_text(1, trial + 1)}".split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            edit_distance(phrase, ngram) for ngram in ngrams if len(ngram) > 15
        )
        edits = [finding.edits for finding in finder.scan(" ".join(words))[1]]
        assert edits == ([min_distance] if min_distance <= allowed else [])


def test_scans_edge_case_rows(awkward):
    result_df = licenses.scan_licenses(awkward)
    expected = [
        (doc_id, len(split_words(text)), 0) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        result_df.selectExpr("doc_id", "n_words", "size(notices)")
    ) == to_multiset(expected)
    assert preserves_conflicting_columns(result_df, "n_words", "notices")


def test_finds_notice_at_end_of_long_text():
    assert found(generate_text(100_000, seed=0) + " MIT License") == [
        ("mit", 100_000, "MIT License", 0)
    ]


def test_peak_memory_is_bounded_for_long_text():
    text = f"{generate_text(1000, seed=0)} MIT License. " * 200
    assert measure_peak_bytes(found, text) < 10 * len(text.encode())


def test_corpus_is_scanned_once_without_shuffle(spark, corpus_dir, corpus):
    report_df = queries.license_report(spark, corpus_dir)
    assert plan_of(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(report_df)
    report_by_doc = {row.doc_id: row for row in report_df.collect()}
    assert len(report_by_doc) == len(corpus)
    for doc_id, text in corpus:
        words, row = split_words(text), report_by_doc[doc_id]
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        )
        matches = {
            pos: BASE_LICENSE_PHRASES[ngram]
            for pos, ngram in ngrams
            if ngram in BASE_LICENSE_PHRASES
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert ("apache" in row.labels) == ("apache" in words)
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_empty_input_returns_no_rows(no_documents):
    assert licenses.scan_licenses(no_documents).collect() == []
