"""Assertions that validate packed chunks against their source documents."""

import zlib
from collections import Counter

import numpy as np


def assert_valid_packing(chunks, rows, tokenizer) -> None:
    """Assert that the chunks cover each document's tokens and each sequence contiguously.

    Chunks must not overlap, and at most one sequence may need padding.
    """
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 1024
    assert (
        sum(length not in (128, 256, 512, 1024) for length in sequence_lengths.values())
        <= 1
    )
