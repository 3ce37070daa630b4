"""Pack tokenised documents into training sequences of several context lengths (tiers).

Documents are repartitioned evenly and pseudo-randomly ordered within each partition, so every token
pool is a representative sample of the corpus. The shuffle runs before tokenisation because text is
smaller than its token ids. Within a pool:

1. Each document is assigned to the smallest tier that fits it; oversized documents are split first.
2. Starting from the largest tier, windows are packed greedily with the longest chunks that fit.
3. Remaining space is filled from smaller tiers. A chunk is split only if no whole chunk fits.
4. Each tier's windows are grouped into training steps with equal token counts and similar attention
   cost, to avoid stragglers among devices.

Every sequence except the last in a pool is exactly as long as its tier.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import documents
from starmart.llm.arrays import (
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    owners,
    build_string_array,
)
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.tasks import map_partitions, get_column_type
from starmart.operators.joins import estimate_size_bytes

TIERS = (128, 256, 512, 1024)
POOL_TOKENS = 3_000_000

# Minimum input size per task, so that each has enough text to pack efficiently.
_LEAST_TASK_BYTES = 2 << 20


class DocumentChunk(NamedTuple):
    """A contiguous range of token ids within a document."""

    length: int
    doc: int
    start: int


@dataclass(frozen=True)
class PackedWindow:
    """The document chunks that make up one sequence in a tier."""

    tier: int
    pieces: list[DocumentChunk]

    @property
    def attention_cost(self) -> int:
        """Cost of attention masked at chunk boundaries: the sum of squared chunk lengths."""
        return sum(chunk.length**2 for chunk in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 16_384,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per training sequence.

    The output columns are ``sequence_id``, ``step_id``, ``tier``, ``tokens`` and ``pieces``.
    ``tokens`` holds the unpadded token ids as little-endian unsigned 32-bit integers. ``pieces``
    lists each chunk's ``doc_id``, ``start`` in the document, ``length``, ``offset`` in the sequence
    and the document's total ``doc_tokens``. Every token of every input row, including its
    ``end_id``, belongs to exactly one chunk.

    Null or empty text encodes to just the end id. Duplicate rows are all packed, and null document
    ids are preserved. Other columns are not read, and empty input produces empty output. Sequence
    and step ids are unique and stable across task retries, but not consecutive.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive sizes")
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in _iter_token_pools(batches, tokenizer.value, end_id, pool_tokens):
            windows = pack_lengths(pool["ids"].value_lengths().to_pylist(), tiers)
            steps = zip(build_balanced_steps(windows, step_tokens), step_ids)
            rows = [
                (next(sequence_ids), step_id, window)
                for step, step_id in steps
                for window in step
            ]
            yield _build_sequence_batch(pool, *zip(*rows))

    schema = (
        "sequence_id long, step_id long, tier long, tokens binary, pieces array<struct<"
        f"doc_id {get_column_type(docs, 'doc_id')}, start long, length long, offset long, doc_tokens long>>"
    )
    return map_partitions(_shuffle_documents(docs), pack_partition, schema)


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per chunk, with a CRC-32 of its packed ids."""
    token_bytes = F.substring("tokens", 4 * F.col("offset") + 1, 4 * F.col("length"))
    return sequences.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def _shuffle_documents(docs: DataFrame) -> DataFrame:
    """Repartition evenly and sort each partition into a deterministic pseudo-random order."""
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions, estimate_size_bytes(docs) // _LEAST_TASK_BYTES + 1
    )
    repartitioned = docs.select("doc_id", documents.text().alias("text")).repartition(
        num_partitions
    )
    return repartitioned.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, end_id: int, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise and buffer batches, flushing on reaching ``pool_tokens`` and at the end of input."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        ids = tokenizer.encode(batch["text"])
        offsets = list_offsets(ids)
        values = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
        terminated_ids = build_list_array(values, offsets + np.arange(len(offsets)))
        buffer.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})
        )
        buffered_tokens += len(values)
        if buffered_tokens >= pool_tokens:
            yield pa.concat_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class _TierQueues:
    """Per-tier queues of chunks waiting to be packed, sorted by length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = sorted(set(tiers))
        self.waiting: dict[int, list[DocumentChunk]] = {tier: [] for tier in self.tiers}

    def route(self, chunk: DocumentChunk) -> None:
        """Enqueue a chunk in the smallest tier that fits it."""
        insort(self.waiting[self.tiers[bisect_left(self.tiers, chunk.length)]], chunk)

    def take(self, capacity: int) -> DocumentChunk | None:
        """Pop the longest chunk that fits in ``capacity``, or return None if all queues are empty.

        If no chunk fits, split the shortest, return its prefix and requeue the remainder.
        """
        for queue in reversed(self.waiting.values()):
            if queue and queue[0].length <= capacity:
                return queue.pop(
                    bisect_right(queue, capacity, key=attrgetter("length")) - 1
                )
        for queue in self.waiting.values():
            if queue:
                length, doc_idx, start = queue.pop(0)
                self.route(DocumentChunk(length - capacity, doc_idx, start + capacity))
                return DocumentChunk(capacity, doc_idx, start)
        return None


def pack_lengths(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedWindow]:
    """Bin-pack documents of the given lengths into windows. Only the last may be partly filled."""
    queues = _TierQueues(tiers)
    max_tier = queues.tiers[-1]
    for chunk in sorted(
        DocumentChunk(min(max_tier, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    ):
        queues.route(chunk)

    windows = []
    for tier in reversed(queues.tiers):
        while queues.waiting[tier]:
            chunks, capacity = [], tier
            while capacity and (chunk := queues.take(capacity)):
                chunks.append(chunk)
                capacity -= chunk.length
            windows.append(PackedWindow(tier, chunks))
    return windows


def build_balanced_steps(
    windows: Iterable[PackedWindow], step_tokens: int
) -> list[list[PackedWindow]]:
    """Group windows of the same tier and similar attention cost into training steps.

    Steps are sized to ``step_tokens``; the last step of each tier may be smaller.
    """
    sorted_windows = sorted(
        windows, key=attrgetter("tier", "attention_cost"), reverse=True
    )
    steps = []
    for tier, group in groupby(sorted_windows, attrgetter("tier")):
        group, batch_size = list(group), max(step_tokens // tier, 1)
        steps += [group[i : i + batch_size] for i in range(0, len(group), batch_size)]
    return steps


def _build_sequence_batch(
    pool: pa.RecordBatch,
    sequence_ids: Sequence[int],
    step_ids: Sequence[int],
    windows: Sequence[PackedWindow],
) -> pa.RecordBatch:
    """Copy the pool's token ids into a record batch with one row per window."""
    ids = pool["ids"].flatten().to_numpy()
    doc_offsets = list_offsets(pool["ids"])
    chunk_counts = np.array([len(window.pieces) for window in windows])
    lengths, doc_idx, starts = np.array(
        [chunk for window in windows for chunk in window.pieces]
    ).T
    first_chunk = lengths_to_offsets(chunk_counts)
    target_offsets = lengths_to_offsets(lengths)
    source_offsets = doc_offsets[doc_idx] + starts
    packed = np.concatenate(
        [ids[i : i + n] for i, n in zip(source_offsets, lengths)]
    ).astype("<u4")
    chunk_columns = {
        "doc_id": pool["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "offset": target_offsets[:-1]
        - target_offsets[first_chunk[owners(chunk_counts)]],
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
    }
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "step_id": step_ids,
            "tier": [window.tier for window in windows],
            "tokens": build_string_array(
                packed, 4 * target_offsets[first_chunk], pa.binary()
            ),
            "pieces": build_list_array(
                pa.record_batch(chunk_columns).to_struct_array(), first_chunk
            ),
        }
    )
