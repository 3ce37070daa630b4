"""Tests for exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_dedup
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    preserves_conflicting_columns,
    sha256,
)
from tests.support import to_multiset


def reference_duplicate_groups(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(text)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_partitions(awkward, keep, pick):
    groups_df = exact_dedup.find_duplicate_groups(awkward, keep=keep)
    assert to_multiset(groups_df) == to_multiset(
        reference_duplicate_groups(make_edge_case_rows(), pick)
    )


def test_keeps_one_complete_row_per_group(awkward):
    deduped_df = exact_dedup.drop_duplicates(awkward)
    expected = [
        (row[0], row[4])
        for row in reference_duplicate_groups(make_edge_case_rows(), min)
        if row[3]
    ]
    assert to_multiset(
        (row.doc_id, sha256(row.text or "")) for row in deduped_df.collect()
    ) == to_multiset(expected)
    assert deduped_df.dtypes == awkward.dtypes and preserves_conflicting_columns(
        deduped_df
    )


def test_deduplicates_on_normalized_text_and_preserves_original(spark):
    rows = [(2, "Café  au lait"), (3, "café\u00a0AU lait\n"), (1, "cafe au lait")]
    deduped_df = exact_dedup.drop_duplicates(
        create_documents_df(spark, rows), exact_dedup.fold_case_and_space
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "cafe au lait"), (2, "Café  au lait")]
    )


def test_skewed_duplicate_group_is_split_across_partitions(cluster_like):
    text = F.when(F.col("id") % 4 > 0, "copy").otherwise(F.col("id").cast("string"))
    docs_df = cluster_like.range(4000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    sorted_df = exact_dedup._sort_by_content(docs_df, exact_dedup.unchanged, "smallest")
    partition_sizes = to_multiset((row.position >> 33,) for row in sorted_df.collect())
    assert max(partition_sizes.values()) < 1500


def test_empty_input_returns_no_rows(no_documents):
    assert exact_dedup.find_duplicate_groups(no_documents).isEmpty()
    assert exact_dedup.drop_duplicates(no_documents).isEmpty()
