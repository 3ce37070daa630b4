"""Near-duplicate detection using SimHash fingerprints and connected components.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Candidate pairs
come from a self-join on Golay keys and are verified by exact Hamming distance. Buckets too large to
self-join use an exact multi-probe search instead, which preserves connectivity.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm import documents, golay
from starmart.llm.tasks import map_batches, map_partitions, make_row_udf, store
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join, lookup

SEED = 42
LINKS_PER_TASK = 500_000

# Up to 64 KiB, extended to the end of a word. Long texts are split into words one block at a time.
_BLOCK = re.compile(rb"(?s).{1,65536}\S*")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BYTE_LANES = 256 * np.arange(8)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and A-Z are lower-cased. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words has fingerprint zero.
    """
    num_shingles = 0
    byte_counts = np.zeros(8 * 256, np.int64)
    for shingles in _shingles_by_block(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_LANES
        byte_counts += np.bincount(bins.ravel(), minlength=len(byte_counts))
        num_shingles += len(hashes)
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _shingles_by_block(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one block at a time, carrying trailing words over to the next block."""
    words, is_short = [], True
    for block in _BLOCK.finditer(text):
        words += block[0].lower().split()
        if len(words) >= size:
            yield map(
                b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
            )
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum document id in the connected component, and is null only if all
    its ids are null. ``max_bucket_size`` affects the search strategy, never the result.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, other columns are not read, and empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labelled = lookup(members, component_ids, "component", "component_id")
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Keep the full row with the minimum id in each group from ``find_near_duplicate_groups``."""
    members = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    groups = members.groupBy("component").agg(
        F.min_by("key", nulls_last).alias("leader"), F.count("*").alias("size")
    )
    duplicate_groups = store(groups.where(F.col("size") > 1), "groups")
    decisions = (
        skew_join(members, duplicate_groups, "component")
        .groupBy("key", (F.col("key") == F.col("leader")).alias("kept"))
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    return documents.apply_dedup_decisions(docs, store(decisions, "verdicts"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component`` of each row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = docs.select(
        documents.document_key().alias("key"),
        simhash_udf(documents.text_bytes()).alias("fingerprint"),
    )
    fingerprints = store(fingerprints, "fingerprints")
    components = find_fingerprint_components(
        fingerprints, max_distance, max_bucket_size
    )
    members = lookup(fingerprints, components, "fingerprint", "component")
    return store(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )


def find_fingerprint_components(
    rows: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Map each ``fingerprint`` with a neighbour to the minimum fingerprint in its ``component``."""
    # Set the partition count explicitly, or Spark would coalesce the small partitions before fan-out.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = (
        rows.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.hash("fingerprint"))
    )
    buckets = _find_candidate_buckets(fingerprints, max_distance)
    is_oversized = F.col("size") > max_bucket_size
    edges = _find_pairwise_edges(buckets.where(~is_oversized), max_distance).union(
        _find_multiprobe_edges(
            buckets.where(is_oversized).select("fingerprint").distinct(), max_distance
        )
    )
    edges = store(edges.distinct(), "links")
    partitioned_edges = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    star_edges = map_partitions(partitioned_edges, _contract_edges, "a long, b long")
    return connected_components(star_edges).withColumnRenamed("node", "fingerprint")


def _find_candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the members and ``size`` of each Golay ``bucket`` with more than one fingerprint."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")

    def add_bucket_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, keys = golay.compute_fuzzy_keys(
            batch["fingerprint"].to_numpy(), max_distance
        )
        return batch.take(row_idx).append_column("bucket", pa.array(keys))

    bucketed = map_batches(
        fingerprints, add_bucket_keys, "fingerprint long, bucket long"
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"))
    candidate_buckets = store(bucket_sizes.where(F.col("size") > 1), "bucket-sizes")
    return store(bucketed.join(candidate_buckets, "bucket"), "buckets")


def _find_pairwise_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        buckets.select("bucket", F.col("fingerprint").alias(side)) for side in "ab"
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    is_match = (F.col("a") > F.col("b")) & (distance <= max_distance)
    return left.join(right, "bucket").where(is_match).select("a", "b")


def _find_multiprobe_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints through shared probe keys, avoiding pairwise comparison.

    Two nearby fingerprints share a probe key: a bit pattern halfway between them. All fingerprints
    that share a key are linked to the minimum of those within ``max_distance // 2`` bits of it. At
    distance two, each fingerprint has 65 keys and each key has at most 65 fingerprints.
    """
    masks = np.array(golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"), F.explode(F.lit(masks)).alias("flips")
    )
    probe_window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flips")))
    hub = F.min(F.when(F.bit_count("flips") <= max_distance // 2, F.col("a"))).over(
        probe_window
    )
    return probes.select("a", hub.alias("b")).where(F.col("a") != F.col("b"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract one partition's edges into star graphs with the same connected components."""
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.vstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"a": nodes, "b": nodes[parent]})
