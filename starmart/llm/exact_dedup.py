"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes duplicates
adjacent, and each text is compared in full with its neighbour. The partition key combines the
text's prefix, digest and id, which keeps the sample small regardless of text length and lets a
large duplicate group span partitions. Runs split by a boundary are merged by comparing one full
text from each. The corpus is shuffled once.
"""

from collections.abc import Callable
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import map_batches, store, get_column_type
from starmart.operators.joins import skew_join

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 32
_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts count as duplicates."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_duplicate_groups(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Exactly one row per group is marked ``kept``, even if that row is repeated: the one with the
    smallest or largest id, according to ``keep``. A null id is kept only if the group has no other
    id. Null and empty texts form one group. Other columns are ignored, and empty input produces
    empty output.
    """
    sorted_docs = _sort_by_content(docs.select("doc_id", "text"), normalise, keep)
    sorted_docs = sorted_docs.select("row.doc_id", "digest", "position", "content")
    id_type = get_column_type(docs, "doc_id")
    schema = (
        f"doc_id {id_type}, digest binary, position long, keep_id {id_type}, keep_position long, "
        "group_size long, at_edge boolean, content binary"
    )
    runs = store(map_batches(sorted_docs, _annotate_runs, schema), "runs")

    boundary_rows = runs.where("at_edge")
    merged_runs = (
        boundary_rows.where(F.col("content").isNotNull())
        .groupBy("digest", "content")
        .agg(
            F.min_by("keep_id", "position").alias("keep_id"),
            F.min("position").alias("keep_position"),
            F.sum("group_size").alias("group_size"),
        )
    )
    group_totals = store(merged_runs.drop("content"), "joined-runs")
    merged_rows = skew_join(
        boundary_rows.select("doc_id", "digest", "position"), group_totals, "digest"
    )
    return merged_rows.unionByName(
        runs.where(~F.col("at_edge")).select(*merged_rows.columns)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("position") == F.col("keep_position")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all columns unchanged."""
    sorted_docs = _sort_by_content(docs, normalise, keep).drop("digest")
    schema = sorted_docs.select("row", "position", F.lit(True).alias("at_edge")).schema
    first_rows = store(map_batches(sorted_docs, _keep_first_per_run, schema), "leaders")
    merged_rows = (
        first_rows.where("at_edge")
        .groupBy(_normalised_bytes(normalise))
        .agg(F.min_by("row", "position").alias("row"))
    )
    return (
        first_rows.where(~F.col("at_edge"))
        .select("row.*")
        .union(merged_rows.select("row.*"))
    )


def _normalised_bytes(normalise: Normaliser) -> Column:
    return normalise(F.coalesce("row.text", F.lit(""))).cast("binary")


def _sort_by_content(
    docs: DataFrame, normalise: Normaliser, keep: KeepPolicy
) -> DataFrame:
    """Nest each document in ``row`` and sort by content, with each group's row to keep first."""
    if keep not in _ID_ORDER:
        raise ValueError(f"keep must be one of {tuple(_ID_ORDER)}, not {keep!r}")
    id_order = _ID_ORDER[keep]("row.doc_id")
    content = _normalised_bytes(normalise)
    position = F.monotonically_increasing_id()
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("head", F.substring(content, 1, _SPLITTER_BYTES))
        .withColumn("digest", F.unhex(F.sha2(content, 256)))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange("head", "digest", id_order, "origin")
        .sortWithinPartitions("head", "digest", content, id_order, "row.text", "origin")
        .select("row", "digest", position.alias("position"), content.alias("content"))
    )


class _DuplicateRuns(NamedTuple):
    """Runs of equal texts in a batch. The first and last may continue in adjacent batches."""

    starts: np.ndarray
    sizes: np.ndarray
    at_edge: np.ndarray


def _find_duplicate_runs(content: pa.Array) -> _DuplicateRuns:
    is_new_run = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, is_new_run))
    at_edge = (starts == 0) | (starts == starts[-1])
    return _DuplicateRuns(starts, np.diff(starts, append=len(content)), at_edge)


def _keep_first_per_run(batch: pa.RecordBatch) -> pa.RecordBatch:
    runs = _find_duplicate_runs(batch["content"])
    first_rows = batch.drop_columns("content").take(runs.starts)
    return first_rows.append_column("at_edge", pa.array(runs.at_edge))


def _annotate_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tag rows with their run's first row and size, keeping text only at boundary run starts."""
    runs = _find_duplicate_runs(batch["content"])
    run_start, group_size, at_edge = (np.repeat(field, runs.sizes) for field in runs)
    keep_content = at_edge & (run_start == np.arange(len(batch)))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "position": batch["position"],
            "keep_id": batch["doc_id"].take(run_start),
            "keep_position": batch["position"].take(run_start),
            "group_size": group_size,
            "at_edge": at_edge,
            "content": batch["content"].take(pa.array(run_start, mask=~keep_content)),
        }
    )
