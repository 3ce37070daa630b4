"""Skew-resistant equi-joins, for tables where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides come straight from a shuffle.
A master table has usually just been deduplicated on the join key, which rules that out, so hot keys
are salted here instead. Broadcast joins are never forced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.scratch import materialize

SAMPLE_FRACTION = 0.01
# Split a hot key until each salt bucket is at most a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4
# Sorting or aggregating this many rows takes a few hundred MB.
ROWS_PER_TASK = 1_000_000

_SALT = "_salt"
_ORPHAN = "_orphan"
_STORED = "_stored"
_KEPT = "_kept"
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys (including null), to an unskewed ``right``.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise hot
    keys are detected in a sample of ``left`` and salted, and only their matching rows in ``right``
    are replicated. The sample affects partitioning, never the result.

    Sampling evaluates ``left``. If that is expensive, pass a ``sample`` taken further upstream.
    Spark doesn't push filters below the salt column, so filter ``left`` before joining.
    """
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    # Salting by input partition id spreads even identical rows, and is stable across task retries.
    left, right, keys = _salt_hot_keys(
        left, right, keys, F.spark_partition_id(), sample
    )
    return left.join(right, keys, how).drop(_SALT)


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_expr: Column,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys by ``salt_expr`` if needed, and return both sides with their join keys."""
    if is_broadcastable(right) or is_broadcastable(left):
        return left, right, keys
    num_buckets = _pieces_per_key(
        sample_for_skew(left.select(*keys)) if sample is None else sample, keys
    )
    if num_buckets is None:
        return left, right, keys
    salted_left = left.withColumn(_SALT, F.pmod(salt_expr, num_buckets))
    replicated_right = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_left, replicated_right, [*keys, _SALT]


def estimate_task_count(df: DataFrame) -> int | None:
    """Return a task count giving at most ``ROWS_PER_TASK`` rows per task, or None if one is enough.

    Spark sizes tasks by compressed bytes, which are a poor predictor of memory use.
    """
    min_tasks = 1 if is_broadcastable(df) else -(-df.count() // ROWS_PER_TASK)
    return (
        max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which for stored files is their actual size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, as Spark's join estimate multiplies input sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def _pieces_per_key(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count (a power of two) as a column, or None if no key is hot."""
    total_splits = SPLITS_PER_PARTITION * int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = F.xxhash64(*keys)
    # Fewer than `total_splits` keys can exceed one split's share, so the limit drops no hot key.
    key_counts = dict(
        sample.select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(total_splits + 1)
        .collect()
    )
    sample_count = key_counts.pop(None, 0)
    hashes_by_bucket_count: dict[int, list[int]] = {}
    for hash_value, row_count in key_counts.items():
        min_buckets = -(-row_count * total_splits // sample_count)
        if min_buckets > 1:
            hashes_by_bucket_count.setdefault(
                1 << (min_buckets - 1).bit_length(), []
            ).append(hash_value)
    if not hashes_by_bucket_count:
        return None
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_bucket_count.items()
        ),
        F.lit(1),
    )


def lookup(rows: DataFrame, master: DataFrame, key: str, *columns: str) -> DataFrame:
    """Left-join columns from a table with one row per key. Unmatched or null keys get nulls."""
    return skew_join(rows, master.select(key, *columns), key, "left")


def lookup_distinct(
    rows: DataFrame,
    master: DataFrame,
    key: str,
    *columns: str,
    identity: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` on the distinct rows whose ``identity`` is not in ``stored``, in one shuffle.

    Rows with the same identity must have the same ``key``. Hot keys are salted by identity, so the
    join co-locates duplicates and its tasks can deduplicate them.
    """
    combined_df, master = rows.withColumn(_STORED, F.lit(False)), master.select(
        key, *columns
    )
    if stored is not None:
        stored_ids = stored.select(identity, key, F.lit(True).alias(_STORED)).dropna(
            subset=identity
        )
        combined_df = combined_df.unionByName(stored_ids, allowMissingColumns=True)
    num_tasks = estimate_task_count(combined_df)
    is_broadcast = is_broadcastable(master)
    combined_df, master, keys = _salt_hot_keys(
        combined_df, master, [key], F.hash(identity)
    )
    if num_tasks and is_broadcast:
        combined_df = combined_df.repartition(num_tasks, key, identity)
    elif num_tasks:
        combined_df, master = (
            side.repartition(num_tasks, *keys) for side in (combined_df, master)
        )

    dedup_window = (
        Window.partitionBy(*keys, identity)
        .orderBy(F.desc(_STORED), *rows.drop(key, identity).columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first = F.rank().over(dedup_window) == F.row_number().over(dedup_window)
    return (
        combined_df.join(master, keys, "left")
        .withColumn(_KEPT, is_first & ~F.first(_STORED).over(dedup_window))
        .where(F.col(_KEPT))
        .select(*rows.columns, *columns)
    )


def keep_matched(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``master``. Duplicate keys in ``master`` cause no fan-out."""
    matched_df = skew_join(rows, master.select(key).distinct(), key, "left_semi")
    return matched_df.select(*rows.columns)


def drop_orphans(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Filter like ``keep_matched``, optimised for a large table with few orphan keys.

    Only the distinct keys are checked against a large ``master``. The orphan keys are materialized,
    and as long as they can be broadcast, the rows themselves are never shuffled.
    """
    if is_broadcastable(master.select(key)):
        return keep_matched(rows, master, key)
    non_null_df = rows.where(F.col(key).isNotNull())
    orphan_keys = _find_orphan_keys(non_null_df, master, key)
    return skew_join(non_null_df, orphan_keys, key, "left_anti").select(*rows.columns)


def keep_orphans(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``drop_orphans`` removes, using the same join strategy."""
    if is_broadcastable(master.select(key)) or is_broadcastable(rows):
        return keep_unmatched(rows, master, key)
    orphan_keys = _find_orphan_keys(rows, master, key).withColumn(_ORPHAN, F.lit(True))
    flagged_df = lookup(rows, orphan_keys, key, _ORPHAN)
    return flagged_df.where(F.col(_ORPHAN) | F.col(key).isNull()).select(*rows.columns)


def _find_orphan_keys(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    return materialize(
        rows.select(key).distinct().join(master, key, "left_anti"), "orphans"
    )


def keep_unmatched(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or not in ``master``."""
    unmatched_df = skew_join(rows, master.select(key).distinct(), key, "left_anti")
    return unmatched_df.select(*rows.columns)


def keep_new_rows(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose key is not in ``stored``, a table with unique keys.

    An anti-join can't broadcast its left side, so a large stored table is first semi-joined to a
    small batch's keys. This avoids shuffling the stored table.
    """
    stored = stored.select(key)
    batch_keys = rows.select(key)
    if not is_broadcastable(stored) and is_broadcastable(batch_keys):
        stored = stored.join(batch_keys, key, "left_semi")
    return rows.distinct().join(stored, key, "left_anti").select(*rows.columns)


def flag_matched(rows: DataFrame, master: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether each row's key is in ``master``."""
    master_keys = master.select(key).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, master_keys, key, flag).select(
        *rows.columns, F.col(flag).isNotNull().alias(flag)
    )
