"""Detect short licence notices with fuzzy matching that tolerates typos and OCR errors.

A notice allowing k edits is split into k + 1 seeds, at least one of which must match exactly. A
single Aho-Corasick pass finds all seeds in a text, and bounded edit distance matching verifies only
a small window around each hit. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from starmart.llm import documents
from starmart.llm.arrays import run_start_mask, find_true_runs
from starmart.llm.tasks import make_row_udf

# Each notice allows as many edits as keep its seeds at least this long, capped at MAX_EDITS.
SEED_CHARACTERS = 6
MAX_EDITS = 3

# Common phrases that indicate each licence, or the absence of one.
LICENSE_PHRASES = {
    "agpl": ["affero general public license", "gnu agpl"],
    "apache": [
        "under the apache license",
        "apache license version",
        "apache org licenses",
    ],
    "bsd": [
        "redistribution and use in source and binary forms",
        "bsd 2 clause",
        "bsd 3 clause",
        "bsd license",
    ],
    "cc-by": [
        "cc by",
        "creative commons attribution",
        "creativecommons org licenses by",
    ],
    "cc-by-nc": ["cc by nc", "attribution noncommercial"],
    "cc-by-nd": ["cc by nd", "attribution noderivatives"],
    "cc-by-sa": ["cc by sa", "attribution sharealike"],
    "cc0": ["cc0 1 0", "creative commons zero"],
    "epl": ["eclipse public license"],
    "gfdl": ["free documentation license"],
    "gpl": ["general public license", "gnu gpl"],
    "lgpl": ["lesser general public license", "gnu lgpl"],
    "mit": [
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ],
    "mpl": ["mozilla public license"],
    "proprietary": [
        "proprietary and confidential",
        "unauthorized copying of this file",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
    ],
    "reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
        "tous droits réservés",
    ],
}

_SPACE = ord(" ")
# Word characters are ASCII letters and digits, plus all non-ASCII characters.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SCAN_SCHEMA = (
    "struct<n_words: long, notices: array<struct<"
    "word: long, start: long, end: long, label: string, phrase: string, edits: int>>>"
)


class Notice(NamedTuple):
    """A licence phrase and the maximum edit distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int


class NoticeMatch(NamedTuple):
    """A notice found in a text, with the index of its first word and its span in code points."""

    word: int
    start: int
    end: int
    label: str
    phrase: str
    edits: int


NOTICES = tuple(
    Notice(label, phrase, min(max(len(phrase) // SEED_CHARACTERS - 1, 0), MAX_EDITS))
    for label, phrases in LICENSE_PHRASES.items()
    for phrase in phrases
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices``, an ordered array of every ``NoticeMatch`` in the text.

    Existing columns with those names are replaced and all others pass through. Matches align with
    word boundaries. Differences in ASCII case, punctuation and whitespace do not count as edits.
    All exact matches are reported; overlapping fuzzy matches are resolved by fewest edits, then
    earliest position. Null or empty text has no words or notices. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    scan = make_row_udf(docs.sparkSession, NoticeFinder(notices).scan, _SCAN_SCHEMA)(
        documents.text()
    )
    return docs.withColumns({"n_words": scan["n_words"], "notices": scan["notices"]})


def fold(text: str) -> str:
    """Normalise text to words separated by single spaces, with ASCII letters lowercased."""
    data = np.frombuffer(text.encode().translate(_NORMALISATION_TABLE), np.uint8)
    return data[(data != _SPACE) | run_start_mask(data)].tobytes().strip().decode()


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    lead_bytes = text.encode().translate(
        _NORMALISATION_TABLE, delete=_CONTINUATION_BYTES
    )
    return find_true_runs(np.frombuffer(lead_bytes, np.uint8) != _SPACE)


class NoticeFinder:
    """Finds notices using a single Aho-Corasick automaton built from their seeds."""

    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        for notice in notices:
            notice = notice._replace(phrase=fold(notice.phrase))
            if not 0 <= notice.max_edits < len(notice.phrase):
                raise ValueError(f"{notice} must have more characters than edits")
            padded, n_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = padded[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, end - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[NoticeMatch]]:
        """Return the word count and the notices found in the text."""
        normalised = fold(text)
        padded = f" {normalised} "
        matches = sorted(self._matches(padded))
        starts, ends = _word_spans(text) if matches else ((), ())
        results, first_word, prev_start = [], -1, 0
        for start, end, notice, edits in matches:
            first_word = first_word + padded.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + padded.count(" ", start, end)
            span = int(starts[first_word]), int(ends[last_word])
            results.append(
                NoticeMatch(first_word, *span, notice.label, notice.phrase, edits)
            )
        return normalised.count(" ") + bool(normalised), results

    def _matches(self, padded: str) -> Iterator[tuple[int, int, Notice, int]]:
        hits = self._seeds.iter(padded) if len(self._seeds) else ()
        candidates = {
            (notice, hit_end - seed_end)
            for hit_end, entries in hits
            for notice, seed_end in entries
        }
        verified = set()
        for notice, candidate_start in candidates:
            window_start = max(candidate_start - notice.max_edits, 0)
            window = padded[
                window_start : candidate_start
                + len(notice.phrase)
                + 2
                + notice.max_edits
            ]
            if match := _find_closest_match(notice, window):
                edits, start, end = match
                verified.add((edits, window_start + start, window_start + end, notice))

        covered = defaultdict(lambda: np.zeros(len(padded), bool))
        for edits, start, end, notice in sorted(verified):
            if not edits or not covered[notice][start:end].any():
                covered[notice][start:end] = True
                yield start, end, notice, edits


@lru_cache(maxsize=4096)
def _find_closest_match(notice: Notice, window: str) -> tuple[int, int, int] | None:
    """Return the edit distance and span of the closest whole-word match, or None if not found."""
    best_match, max_edits = None, notice.max_edits
    while max_edits >= 0 and (
        match := _compile_fuzzy_pattern(notice.phrase, max_edits).search(window)
    ):
        best_match = (sum(match.fuzzy_counts), *match.span())
        max_edits = best_match[0] - 1
    return best_match


@lru_cache(maxsize=4096)
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(rf"(?<= )(?:{regex.escape(phrase)}){{e<={edits}}}(?= )")
