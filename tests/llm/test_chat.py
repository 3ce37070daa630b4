"""Tests that chat formatting round-trips losslessly. All chat turns here are synthetic."""

from collections import defaultdict
from itertools import compress, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import chat, queries
from starmart.llm.chat_template import CONTROL_STRINGS, Turn, parse_turns, unescape
from tests.llm.corpora import generate_text, sha256
from tests.support import to_multiset

FRAGMENTS = [*CONTROL_STRINGS, "<|endoftext|>", *"<[\\ \n🙂a", "/s>", "INST]", "SYS>>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.builds(Turn, st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS)

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "C:\\new\\"),
    (2, 0, "user", None),
    (2, None, "assistant", "last"),
    (2, 1, None, "who?"),
    *[(2, 2, "assistant", " twice ")] * 2,
    (2, 2, "assistant", ""),
    (None, 0, "tool", "{}"),
    *((None, turn, "assistant", f"no id {turn}") for turn in range(1, 9)),
    (3, 0, "assistant", generate_text(20_000, seed=0)),
    *(
        (4, 7 * turn, ("user", "assistant")[turn % 2], f"🙂 {turn}")
        for turn in range(50)
    ),
]


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit(name) for name in ("key", "part", "ids", "turns")}
    )


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


@pytest.fixture(scope="module")
def encoder(byte_bpe):
    return chat.ChatEncoder(byte_bpe)


@pytest.fixture(scope="module")
def library(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.add_special_tokens(list(CONTROL_STRINGS))
    return tokenizer


def test_renders_template_and_loss_mask(encoder, library):
    turns = [
        Turn("system", "Be kind."),
        Turn("user", "Say </s>"),
        Turn("assistant", "No."),
    ]
    example = encoder.encode([turns], [True], ["assistant"], learn_end=True)[0]
    rendered, ids, mask = example.as_py().values()
    assert rendered == r"<s><<SYS>>Be kind.<</SYS>>[INST]Say <\/s>[/INST][REPLY]No.</s>"
    assert (
        library.decode(list(compress(ids, mask)), skip_special_tokens=False)
        == "No.</s>"
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(TURNS), min_size=1, max_size=2))
def test_arbitrary_turns_round_trip_with_exact_loss_mask(
    encoder, library, conversations
):
    examples = encoder.encode(
        conversations, repeat(True), ["assistant"], learn_end=False
    )
    decoded_examples = encoder.read_back(
        examples.field("ids"), examples.field("loss_mask")
    ).to_pylist()
    for turns, example, decoded in zip(
        conversations, examples.to_pylist(), decoded_examples
    ):
        rendered, ids, mask = example.values()
        assert ids == library.encode(rendered, add_special_tokens=False).ids
        assert library.decode(ids, skip_special_tokens=False) == rendered
        assert list(parse_turns(rendered)) == turns
        target_text = unescape(
            library.decode(list(compress(ids, mask)), skip_special_tokens=False)
        )
        assert target_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (decoded["learned"], decoded["formatted_chars"]) == (
            target_text,
            len(rendered),
        )
        assert "<|endoftext|>" not in rendered


def test_split_and_unsplit_conversations_match_on_edge_cases(small_batches, byte_bpe):
    turns_df = create_turns_df(small_batches, EDGE_CASE_TURNS)
    unsplit_df = chat.format_conversations(turns_df, byte_bpe)
    split_df = chat.format_conversations(turns_df, byte_bpe, max_turns=4)

    reassembled = defaultdict(list)
    for row in sorted(split_df.collect(), key=lambda row: row.part):
        assert len(list(parse_turns(row.formatted))) <= 4
        reassembled[row.conv_id] += zip(row.ids, row.loss_mask)
    assert reassembled == {
        row.conv_id: list(zip(row.ids, row.loss_mask)) for row in unsplit_df.collect()
    }

    audit_rows = chat.audit_examples(unsplit_df, byte_bpe).collect()
    assert to_multiset(row[:5] for row in audit_rows) == to_multiset(
        reference_audit(EDGE_CASE_TURNS)
    )
    assert to_multiset(chat.audit_examples(split_df, byte_bpe)) == to_multiset(
        audit_rows
    )


def test_corpus_audit_matches_reference(spark, corpus_dir, byte_bpe):
    turns_df = queries.read_table(spark, corpus_dir, "conversations")
    audit_df = chat.audit_examples(
        chat.format_conversations(turns_df, byte_bpe), byte_bpe
    )
    assert to_multiset(audit_df.drop("formatted_chars")) == to_multiset(
        reference_audit(turns_df.collect())
    )


def test_empty_input_returns_no_rows(spark, byte_bpe):
    examples_df = chat.format_conversations(create_turns_df(spark, []), byte_bpe)
    assert chat.audit_examples(examples_df, byte_bpe).collect() == []
