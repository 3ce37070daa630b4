"""Tokenize conversations and build their loss masks.

Each conversation is rendered in full and encoded once, with offsets. Token spans are then matched
by binary search against the sorted spans of the turns to train on. Control strings are separate
tokens, so no token crosses a turn boundary and the mask is exact at the character level.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm import documents
from starmart.llm.arrays import (
    flatten_strings,
    list_offsets,
    build_list_array,
    lengths_to_offsets,
)
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTemplate,
    Turn,
    parse_turns,
    unescape,
)
from starmart.llm.tasks import map_partitions, make_batch_udf, store
from starmart.operators.joins import skew_join, keep_unmatched
from starmart.operators.ordering import SortedRows, row_number_scan

MAX_TURNS = 2048

_EXAMPLE_SCHEMA = (
    "struct<formatted: string, ids: array<int>, loss_mask: array<boolean>>"
)
_AUDIT_SCHEMA = (
    "struct<n_turns: long, transcript: string, learned: string, formatted_chars: long>"
)
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


class ChatEncoder:
    """A byte-level tokenizer with the template's control strings appended to its vocabulary."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer = ByteBpe(tokenizer_path, CONTROL_STRINGS)
        self._template = ChatTemplate(self._tokenizer.special_tokens)

    def encode(
        self,
        conversations: Iterable[list[Turn]],
        start_token_flags: Iterable[bool],
        roles: Collection[str],
        learn_end: bool,
    ) -> pa.StructArray:
        """Return the ``formatted`` text, token ``ids`` and ``loss_mask`` for each conversation."""
        texts, spans = zip(
            *map(self._template.render, conversations, start_token_flags)
        )
        formatted = pa.array(texts, pa.string())
        ids, offsets = self._tokenizer.encode_with_offsets(formatted)

        loss_spans = [
            (
                text_offset + span.start,
                text_offset + (span.closed if learn_end else span.end),
            )
            for text_offset, turn_spans in zip(
                flatten_strings(formatted)[1].tolist(), spans
            )
            for span in turn_spans
            if span.role in roles
        ]
        starts, ends = np.array([(0, 0), *loss_spans]).T
        mask = offsets[1:] <= ends[np.searchsorted(starts, offsets[:-1], "right") - 1]
        columns = [formatted, ids, build_list_array(mask, list_offsets(ids))]
        return pa.StructArray.from_arrays(columns, ["formatted", "ids", "loss_mask"])

    def read_back(self, ids: pa.ListArray, masks: pa.ListArray) -> pa.StructArray:
        """Decode each row into a newline-delimited transcript and the text its mask selects."""
        flat_mask = masks.flatten().to_numpy(zero_copy_only=False)
        loss_ids = build_list_array(
            ids.flatten().filter(flat_mask),
            lengths_to_offsets(flat_mask)[list_offsets(ids)],
        )
        rendered = self._tokenizer.decode(ids)
        turns = [
            [f"{role}\n{text}\n" for role, text in parse_turns(conv)]
            for conv in rendered
        ]
        columns = {
            "n_turns": list(map(len, turns)),
            "transcript": list(map("".join, turns)),
            "learned": list(map(unescape, self._tokenizer.decode(loss_ids))),
            "formatted_chars": list(map(len, rendered)),
        }
        return pa.record_batch(columns).to_struct_array()


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``ids`` and ``loss_mask``. The mask
    selects the text of ``roles``, plus their closing markers if ``learn_end`` is set. Each
    conversation produces one row unless it exceeds ``max_turns``, in which case it is split across
    several parts and tasks. Concatenating the parts gives exactly the unsplit result.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    encoder = turns.sparkSession.sparkContext.broadcast(ChatEncoder(tokenizer_path))

    def encode(rows: pa.ListArray, part_indices: pa.Array) -> pa.StructArray:
        conversations = (
            [Turn(row["role"], row["text"]) for row in conv]
            for conv in rows.to_pylist()
        )
        return encoder.value.encode(
            conversations, part_indices.to_numpy() == 0, roles, learn_end
        )

    parts = (
        _assign_parts(turns, max_turns)
        .groupBy("key", "part", "n_parts")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    example_col = make_batch_udf(turns.sparkSession, encode, _EXAMPLE_SCHEMA)(
        "turns", "part"
    )
    examples = parts.withColumn("example", example_col)
    return examples.select("key.conv_id", "part", "n_parts", "example.*")


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``part``, using a range-partitioned sort for long conversations."""
    rows = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        documents.text().alias("text"),
    )
    part_counts = rows.groupBy("key").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    long_convs = store(part_counts.where(F.col("n_parts") > 1), "long-conversations")
    single_part_cols = {"n_parts": F.lit(1).cast("long"), "part": F.lit(0).cast("long")}
    if long_convs.isEmpty():
        return rows.withColumns(single_part_cols)
    ordered = SortedRows.of(skew_join(rows, long_convs, "key"), _TURN_ORDER, "key")
    numbered = ordered.scan(part=row_number_scan()).rows()
    multi_part = numbered.withColumn("part", F.floor((F.col("part") - 1) / max_turns))
    return (
        keep_unmatched(rows, long_convs, "key")
        .withColumns(single_part_cols)
        .unionByName(multi_part)
    )


def audit_examples(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode conversations from only their token ids and masks, to validate against the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over the newline-terminated roles and
    texts; ``loss_chars`` and ``loss_sha256``, over the unescaped text selected by the mask; and
    ``formatted_chars``. Hashing is sequential, so the parts of a long conversation are decoded in
    parallel and then hashed one at a time, in order.
    """
    encoder = examples.sparkSession.sparkContext.broadcast(ChatEncoder(tokenizer_path))

    def decode(ids: pa.ListArray, masks: pa.ListArray) -> pa.StructArray:
        return encoder.value.read_back(ids, masks)

    decoded_col = make_batch_udf(examples.sparkSession, decode, _AUDIT_SCHEMA)(
        "ids", "loss_mask"
    )
    parts = examples.withColumn("read", decoded_col).select(
        "conv_id", "part", "n_parts", "read.*"
    )
    single_part = parts.where(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = single_part.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_compute_digests(conv_parts)}], arrow_schema
            )

    multi_part = parts.where(F.col("n_parts") > 1).repartition("conv_id")
    return single_part.union(
        map_partitions(
            multi_part.sortWithinPartitions("conv_id", "part"), hash_partition, schema
        )
    )


def _compute_digests(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["learned"].encode())
        totals["n_turns"] += part["n_turns"]
        totals["loss_chars"] += len(part["learned"])
        totals["formatted_chars"] += part["formatted_chars"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
