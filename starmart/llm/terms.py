"""Tokenisation, prefix stemming and lexicon learning from labelled examples.

A term is a lowercase word or a stem such as ``idiot*``, which matches any longer word with that
prefix. Stems let a lexicon generalise to inflections not seen in the examples.

Some terms are predictive wherever they occur. Others appear in any long text and are predictive
only when *dense*: repeated, and making up a minimum fraction of the words.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.dtypes import StringDType
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    flatten_strings,
    build_list_array,
    run_start_mask,
    build_string_array,
)
from starmart.llm.tasks import map_batches, make_batch_udf

STEM_LENGTHS = (3, 4, 5, 6, 7)
DENSE_HITS, DENSE_SHARE = 2, 1 / 400
MIN_PRECISION = 0.8
# Approximate number of terms tested per example, used to correct for multiple comparisons.
TERMS_PER_EXAMPLE = 300
MAX_CANDIDATES = 20_000
MAX_LEXICON_TERMS = 200

_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class Lexicon(NamedTuple):
    """Terms that flag a text on any match or, if ``dense``, when their combined hits are dense."""

    terms: tuple[str, ...]
    dense: bool = False


class TokenisedBatch:
    """A batch's tokens as parallel arrays of text indices (``text``) and word ids (``word``)."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_strings(texts)
        tokens = pc.ascii_split_whitespace(
            build_string_array(_replace_punctuation(data), offsets)
        )
        words = tokens.flatten().dictionary_encode()
        self.text = tokens.value_parent_indices().to_numpy()
        self.word = words.indices.to_numpy()
        self._sizes = np.bincount(self.text, minlength=len(texts))
        self._distinct = pc.utf8_lower(words.dictionary)

    def forms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length, with nulls for words too short."""
        lengths = pc.utf8_length(self._distinct)
        yield pc.if_else(pc.greater(lengths, 0), self._distinct, None)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, length)
            wildcard_stems = pc.binary_join_element_wise(stems, "*", "")
            yield pc.if_else(pc.greater(lengths, length), wildcard_stems, None)

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token position and term index of every match, as parallel arrays."""
        vocab_matches = np.stack(
            [pc.index_in(form, terms).fill_null(-1) for form in self.forms()]
        )
        positions = np.flatnonzero((vocab_matches >= 0).any(axis=0)[self.word])
        term_ids = vocab_matches[:, self.word[positions]]
        return positions[np.nonzero(term_ids >= 0)[1]], term_ids[term_ids >= 0]

    def tally(
        self, positions: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (text, group) pairs for these tokens and whether each is dense."""
        text_ids, group_ids, hits = count_pairs(self.text[positions], group_ids)
        return (
            text_ids,
            group_ids,
            hits >= np.maximum(DENSE_HITS, DENSE_SHARE * self._sizes[text_ids]),
        )


def _replace_punctuation(data: np.ndarray) -> np.ndarray:
    """Replace punctuation with spaces and lowercase ASCII letters.

    Covers non-alphanumeric ASCII, U+0080 to U+00BF and U+2000 to U+203F.
    """
    normalised = np.frombuffer(
        bytearray(data).translate(_NORMALISATION_TABLE), np.uint8
    )
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    normalised[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = ord(" ")
    return normalised


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted distinct pairs and their counts from two arrays of small non-negative ints."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts].astype(np.int32),
        np.diff(starts, append=len(pairs)),
    )


def collect_sets_by_text(
    num_texts: int, texts: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    """Group ``values`` by text index into one sorted, deduplicated list per text."""
    texts, values, _ = count_pairs(texts, values)
    return build_list_array(values, np.searchsorted(texts, np.arange(num_texts + 1)))


def learn_lexicons(examples: DataFrame, max_lexicons: int) -> list[Lexicon]:
    """Learn up to ``max_lexicons`` lexicons of each type (any-match and dense).

    ``examples`` must be a bounded DataFrame with ``text`` and ``label`` columns.

    Each lexicon is a greedy set cover of the positive rows: a term is selected on its marginal gain
    over the terms already chosen. This excludes the many rare words that merely co-occur in the
    same documents. No word matches two lexicons of the same type.
    """
    num_examples, positive_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if not num_examples or not 0 < positive_rate < 1:
        return []
    min_log_odds = float(np.log(num_examples * TERMS_PER_EXAMPLE))
    candidates = _select_candidate_terms(examples, positive_rate, min_log_odds)
    if not candidates:
        return []
    match_udf = make_batch_udf(
        examples.sparkSession, partial(_match_candidates, candidates), "array<int>"
    )
    table = examples.select(match_udf("text").alias("held"), "label").toArrow()
    matches = table["held"].combine_chunks()
    example_ids = matches.value_parent_indices().to_numpy()
    candidate_ids = matches.flatten().to_numpy()
    is_positive = table["label"].to_numpy()[example_ids] == 1

    lexicons = []
    prefixes = np.array([row.term.rstrip("*") for row in candidates], StringDType())
    for dense in (False, True):
        is_available = np.array([row.dense == dense for row in candidates])
        for _ in range(max_lexicons):
            eligible = is_available[candidate_ids]
            if selected := _greedy_cover(
                example_ids[eligible],
                candidate_ids[eligible],
                is_positive[eligible],
                positive_rate,
                min_log_odds,
            ):
                lexicons.append(
                    Lexicon(tuple(candidates[i].term for i in selected), dense)
                )
            for prefix in prefixes[selected]:
                is_available &= ~np.strings.startswith(
                    prefixes, prefix
                ) & ~np.strings.startswith(prefix, prefixes)
    return lexicons


def _log_odds(positives, negatives, positive_rate: float):
    """Return the log-likelihood ratio of a term predicting positives versus being uninformative."""
    precision = 1 - (1 - positive_rate) / 20
    positive_weight = np.log(precision / positive_rate)
    negative_weight = np.log((1 - precision) / (1 - positive_rate))
    return positives * float(positive_weight) + negatives * float(negative_weight)


def _select_candidate_terms(
    examples: DataFrame, positive_rate: float, min_log_odds: float
) -> list[Row]:
    """Return (``term``, ``dense``) rows with enough precision and evidence, strongest first."""
    schema = "term string, dense boolean, positives long, negatives long"
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        map_batches(examples, _count_terms, schema)
        .groupBy("term", "dense")
        .agg(
            _log_odds(positives, negatives, positive_rate).alias("evidence"),
            (positives / (positives + negatives)).alias("precision"),
        )
        .where(
            (F.col("evidence") >= min_log_odds) & (F.col("precision") >= MIN_PRECISION)
        )
        .orderBy(F.desc("evidence"), F.desc("term"), "dense")
        .take(MAX_CANDIDATES)
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = TokenisedBatch(batch["text"])
    labels = batch["label"].to_numpy()
    count_batches = []
    for form in tokens.forms():
        form = form.dictionary_encode()
        token_term_ids = form.indices.fill_null(-1).to_numpy()[tokens.word]
        positions = np.flatnonzero(token_term_ids >= 0)
        text_ids, term_ids, is_dense = tokens.tally(
            positions, token_term_ids[positions]
        )
        for dense, selector in ((False, slice(None)), (True, is_dense)):
            doc_freq = np.bincount(term_ids[selector])
            seen_ids = np.flatnonzero(doc_freq)
            positives = np.bincount(term_ids[selector], labels[text_ids[selector]])[
                seen_ids
            ].astype(np.int64)
            columns = {
                "term": form.dictionary.take(seen_ids),
                "dense": np.full(len(seen_ids), dense),
                "positives": positives,
                "negatives": doc_freq[seen_ids] - positives,
            }
            count_batches.append(pa.record_batch(columns))
    return pa.concat_batches(count_batches)


def _match_candidates(candidates: list[Row], texts: pa.Array) -> pa.ListArray:
    terms = pa.array([row.term for row in candidates]).dictionary_encode()
    candidate_lookup = np.full((2, len(terms.dictionary)), -1)
    candidate_lookup[[int(row.dense) for row in candidates], terms.indices] = np.arange(
        len(candidates)
    )

    tokens = TokenisedBatch(texts)
    text_ids, match_ids, is_dense = tokens.tally(*tokens.find(terms.dictionary))
    text_ids = np.concatenate([text_ids, text_ids[is_dense]])
    match_ids = np.concatenate(
        [candidate_lookup[0, match_ids], candidate_lookup[1, match_ids[is_dense]]]
    )
    return collect_sets_by_text(
        len(texts), text_ids[match_ids >= 0], match_ids[match_ids >= 0]
    )


def _greedy_cover(
    example_ids: np.ndarray,
    term_ids: np.ndarray,
    is_positive: np.ndarray,
    positive_rate: float,
    min_log_odds: float,
) -> list[int]:
    selected = []
    while len(term_ids) and len(selected) < MAX_LEXICON_TERMS:
        gains = _log_odds(
            np.bincount(term_ids, is_positive),
            np.bincount(term_ids, ~is_positive),
            positive_rate,
        )
        if gains.max() < min_log_odds:
            break
        selected.append(int(gains.argmax()))
        remaining = ~(
            is_positive & np.isin(example_ids, example_ids[term_ids == selected[-1]])
        )
        example_ids = example_ids[remaining]
        term_ids = term_ids[remaining]
        is_positive = is_positive[remaining]
    return selected
