"""Exact substring deduplication of a corpus using sharded suffix arrays.

No corpus-wide suffix array is needed, because partitioning by anchor sends all occurrences of a
window to the same shard:

1. Split texts into anchored segments. Those with a repeated anchor are candidates (``suspects``).
2. Extract the candidates' bytes and deduplicate identical segments, keeping a count of copies.
3. Re-split hot anchors (too many distinct segments) using longer anchors until each fits a shard.
4. Use each shard's suffix array and longest common prefix (LCP) array to find the false positives
   (``cleared``): candidate windows that occur only once.
5. Remove the bytes covered by the remaining windows.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import documents
from starmart.llm.anchors import split_into_segments
from starmart.llm.arrays import (
    flatten_strings,
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    owners,
    run_start_mask,
    build_string_array,
    find_true_runs,
)
from starmart.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from starmart.llm.tasks import (
    map_batches,
    map_partitions,
    make_batch_udf,
    store,
    get_column_type,
)
from starmart.operators.joins import keep_matched, keep_unmatched

SHARD_SEGMENTS = 4096

# ``doc`` and ``start`` locate a segment. They are only meaningful when ``copies`` is 1.
_SEGMENT_SCHEMA = "anchor long, bytes binary, copies long, doc long, start long"
_REMOVAL_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Adds ``removed``, the maximal removed spans as end-exclusive byte offsets, and ``kept``, the
    remaining bytes, which may end mid-character. Existing columns with those names are replaced and
    all others pass through. All occurrences are removed, including overlapping ones and repeats
    within a document. A duplicate row counts as a second occurrence. Matches never cross document
    boundaries. Null text is treated as empty, ids may be null or non-unique, and empty input
    produces empty output.

    ``shard_segments`` bounds the memory used by each suffix array and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    initial_length, *resplit_lengths = _anchor_lengths(min_bytes)
    texts = docs.select(
        documents.document_key().alias("key"), documents.text_bytes().alias("bytes")
    )
    candidates = _find_candidate_segments(texts, min_bytes, initial_length)
    candidate_texts = texts.join(candidates.hint("shuffle_hash"), "key").drop("key")
    segments = _merged(
        map_batches(
            candidate_texts,
            partial(_extract_candidate_segments, min_bytes),
            _SEGMENT_SCHEMA,
        )
    )
    segments = _split_hot_anchors(segments, min_bytes, resplit_lengths, shard_segments)
    false_positives = _find_false_positives(segments, min_bytes, shard_segments)
    match_results = store(candidates.join(false_positives, "doc", "left"), "verdicts")

    remove_spans_udf = make_batch_udf(
        docs.sparkSession, partial(_remove_duplicate_spans, min_bytes), _REMOVAL_SCHEMA
    )
    joined = documents.wrap_with_key(docs).join(
        match_results.hint("shuffle_hash"), "key", "left"
    )
    removal = remove_spans_udf(F.col("row.text").cast("binary"), "suspects", "cleared")
    row = (
        F.col("row")
        .withField("removed", removal["removed"])
        .withField("kept", removal["kept"])
    )
    return joined.select(row.alias("row")).select("row.*")


def _anchor_lengths(min_bytes: int) -> Iterator[int]:
    """Yield increasing anchor lengths, from a third of a window to the full window.

    Longer anchors are more selective but produce more segments.
    """
    slack = 2 * min_bytes // 3
    while slack:
        yield min_bytes - slack
        slack //= 6
    yield min_bytes


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Collect segments with a repeated anchor per document ``key``, and assign a ``doc`` id.

    Only the first segment per anchor in each batch is shuffled by anchor, so hot anchors do not
    cause skew.
    """

    def extract_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        segments = split_into_segments(
            *flatten_strings(batch["bytes"]), min_bytes, anchor_bytes
        )
        _, first_indices, group_ids, counts = np.unique_all(segments.anchor)
        return pa.record_batch(
            {
                "key": batch["key"].take(segments.row),
                "start": segments.start,
                "windows": segments.windows,
                "anchor": segments.anchor,
                "leads": first_indices[group_ids] == np.arange(len(group_ids)),
                "shared": (counts[group_ids] > 1) | segments.recurs,
            }
        )

    base_schema = (
        f"key {get_column_type(texts, 'key')}, start long, windows long, anchor long"
    )
    anchors = map_batches(
        texts, extract_anchors, f"{base_schema}, leads boolean, shared boolean"
    )
    anchors = store(anchors, "anchors")
    cross_batch_matches = (
        anchors.where("leads")
        .withColumn("batches", F.count("*").over(Window.partitionBy("anchor")))
        .where((F.col("batches") > 1) & ~F.col("shared"))
        .drop("batches")
    )
    candidates = (
        anchors.where("shared")
        .union(cross_batch_matches)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("suspects"))
    )
    return store(
        candidates.withColumn("doc", F.monotonically_increasing_id()), "suspects"
    )


def _extract_candidate_segments(
    min_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Explode a batch of documents into one row per candidate segment, including its bytes."""
    data, offsets = flatten_strings(batch["bytes"])
    rows = batch["suspects"].value_parent_indices().to_numpy()
    start, windows, anchor = (
        field.to_numpy() for field in batch["suspects"].flatten().flatten()
    )
    return pa.record_batch(
        {
            "anchor": anchor,
            "bytes": _slice_bytes(data, offsets[rows] + start, windows + min_bytes - 1),
            "copies": np.ones(len(rows), np.int64),
            "doc": batch["doc"].take(rows),
            "start": start,
        }
    )


def _resplit_segments(
    min_bytes: int, anchor_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Split segments into shorter ones using longer anchors."""
    data, offsets = flatten_strings(batch["bytes"])
    segments = split_into_segments(data, offsets, min_bytes, anchor_bytes)
    return pa.record_batch(
        {
            "anchor": segments.anchor,
            "bytes": _slice_bytes(
                data,
                offsets[segments.row] + segments.start,
                segments.windows + min_bytes - 1,
            ),
            "copies": batch["copies"].take(segments.row),
            "doc": batch["doc"].take(segments.row),
            "start": batch["start"].to_numpy()[segments.row] + segments.start,
        }
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([content[start:end] for start, end in bounds], pa.binary())


def _merged(segments: DataFrame) -> DataFrame:
    totals = segments.groupBy("anchor", "bytes").agg(
        F.sum("copies"), F.min("doc"), F.min("start")
    )
    return store(totals.toDF(*segments.columns), "segments")


def _split_hot_anchors(
    segments: DataFrame, min_bytes: int, anchor_lengths: list[int], max_segments: int
) -> DataFrame:
    """Re-split segments until no anchor has more than ``max_segments``, preserving all windows.

    The limit is always met once the anchor spans the full window, since identical segments merge.
    """
    finished_dfs = []
    for anchor_bytes in anchor_lengths:
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = store(
            anchor_counts.where(F.col("count") > max_segments), "crowded"
        )
        if hot_anchors.isEmpty():
            break
        finished_dfs.append(keep_unmatched(segments, hot_anchors, "anchor"))
        resplit = partial(_resplit_segments, min_bytes, anchor_bytes)
        segments = _merged(
            map_batches(
                keep_matched(segments, hot_anchors, "anchor"), resplit, _SEGMENT_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, finished_dfs, segments)


def _find_false_positives(
    segments: DataFrame, min_bytes: int, shard_segments: int
) -> DataFrame:
    """Return the runs of candidate windows that occur only once, grouped by ``doc``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_unique_windows(shard, min_bytes)
            for shard in _iter_shards(batches, shard_segments)
        )

    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    unique_runs = map_partitions(
        sorted_segments, search_partition, "doc long, start long, windows long"
    )
    return unique_runs.groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows")).alias("cleared")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield shards of ``shard_size`` sorted segments, extended so no anchor spans two shards."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > shard_size:
            anchors = pending["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[shard_size - 1], "right")
            if end == len(pending):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending is not None:
        yield pending


def _find_unique_windows(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Use the shard's suffix array to find runs of windows that occur exactly once.

    Anchors whose segments all have multiple copies cannot contain a unique window and are skipped.
    """
    anchors = shard["anchor"].to_numpy()
    shard = shard.filter(np.isin(anchors, anchors[shard["copies"].to_numpy() == 1]))
    data, offsets = flatten_strings(shard["bytes"])
    suffixes = build_suffix_array(data)
    plcp = compute_permuted_lcp(data, suffixes)

    segment_ids = owners(np.diff(offsets))
    is_window = np.arange(len(data)) + min_bytes <= offsets[1:][segment_ids]
    copies = shard["copies"].to_numpy()[segment_ids] * is_window
    group_ids = np.cumsum(plcp[suffixes] < min_bytes)
    is_unique = np.zeros(len(data), bool)
    is_unique[suffixes] = (np.bincount(group_ids, copies[suffixes]) == 1)[group_ids]
    is_unique &= is_window

    starts = np.flatnonzero(
        is_unique & (run_start_mask(is_unique) | run_start_mask(segment_ids))
    )
    rows = segment_ids[starts]
    return pa.record_batch(
        {
            "doc": shard["doc"].take(rows),
            "start": shard["start"].to_numpy()[rows] + starts - offsets[rows],
            "windows": np.add.reduceat(is_unique, starts, dtype=np.int64),
        }
    )


def _remove_duplicate_spans(
    min_bytes: int, texts: pa.Array, suspects: pa.Array, cleared: pa.Array
) -> pa.Array:
    """Return each text's duplicate spans and the bytes left after removing them.

    A window is a duplicate if it is in ``suspects`` but not in ``cleared``.
    """
    data, offsets = flatten_strings(texts.fill_null(b""))
    # Pad each text by one position so that runs from adjacent texts do not merge.
    padded_offsets = offsets + np.arange(len(offsets))

    def build_window_mask(runs: pa.ListArray) -> np.ndarray:
        flat_runs = runs.flatten()
        starts = (
            padded_offsets[owners(np.diff(list_offsets(runs)))]
            + flat_runs.field("start").to_numpy()
        )
        return _coverage_mask(
            padded_offsets[-1], starts, starts + flat_runs.field("windows").to_numpy()
        )

    starts, ends = find_true_runs(
        build_window_mask(suspects) & ~build_window_mask(cleared)
    )
    starts, ends = find_true_runs(
        _coverage_mask(padded_offsets[-1], starts, ends + min_bytes - 1)
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = owners(np.diff(span_offsets))

    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    kept_bytes = data[~_coverage_mask(len(data), starts - rows, ends - rows)]
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.StructArray.from_arrays(
        [
            build_list_array(spans, span_offsets),
            build_string_array(kept_bytes, kept_offsets, pa.binary()),
        ],
        ["removed", "kept"],
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    edges = np.concatenate([starts, ends])
    order = np.argsort(edges)
    depth = lengths_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(depth > 0, np.diff(edges[order], prepend=0, append=size))
