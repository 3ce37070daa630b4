"""Compare encoding and decoding with the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm import queries, sentence_pieces
from tests.llm.corpora import (
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_text,
    sha256,
)
from tests.support import to_multiset, plan_of

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "-",
    "1",
    "é",
    "漢",
    "🧬",
    "</s>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library(piece_bpe):
    return SentencePieceProcessor(model_file=piece_bpe)


@pytest.fixture(scope="module")
def model(piece_bpe):
    return sentence_pieces.SentencePieceModel(piece_bpe)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1), st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(library, model, texts, add_bos, add_eos):
    expected = [
        library.encode(text, add_bos=add_bos, add_eos=add_eos) for text in texts
    ]
    assert model.encode(pa.array(texts), add_bos, add_eos).to_pylist() == expected


def test_encode_handles_tied_scores_and_long_words(library, model):
    texts = [
        char * count + "x"
        for char in " =a"
        for count in (*range(40), 255, 256, 257, 5001)
    ]
    texts.append(
        generate_text(3000, seed=0).replace(" ", "").replace("é", "").replace("ñ", "")
    )
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece(library, model):
    rng = random.Random(0)
    byte_token_ids = [
        library.piece_to_id(f"<0x{byte:02X}>") for byte in "▁é A".encode()
    ]
    candidate_ids = [
        0,
        1,
        2,
        *byte_token_ids,
        *library.encode("a   big, b c"),
        library.piece_to_id("▁"),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in sequences]


def test_decode_handles_null_arrays_and_unknown_ids(spark, piece_bpe, library):
    ids_df = spark.createDataFrame([(None,), ([None, -5, 10**6],)], "ids array<int>")
    decoded_df = sentence_pieces.decode(ids_df, piece_bpe).select("decoded")
    assert to_multiset(decoded_df) == to_multiset([("",), (library.decode([0, 0, 0]),)])


def test_edge_case_rows_round_trip(awkward, piece_bpe, library):
    result_df = sentence_pieces.decode(
        sentence_pieces.encode(awkward, piece_bpe), piece_bpe
    )
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result_df.collect()
    ) == to_multiset(
        (doc_id, tuple(library.encode(text or "", add_eos=True)), text or "")
        for doc_id, text in make_edge_case_rows()
    )
    assert preserves_conflicting_columns(result_df, "ids", "decoded")


def test_corpus_round_trip_matches_sentencepiece_without_shuffle(
    spark, corpus_dir, corpus, library
):
    encoded = [(doc_id, library.encode(text, add_eos=True)) for doc_id, text in corpus]
    result_df = queries.piece_round_trip(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )
    assert "Exchange" not in plan_of(result_df)


def test_empty_input_returns_no_rows(no_documents, piece_bpe):
    assert sentence_pieces.encode(no_documents, piece_bpe).collect() == []
