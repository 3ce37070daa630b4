"""Merge-on-read upserts that write only the changed keys.

The customers changed by a typical load are spread across all of a table's files, so copy-on-write
would rewrite the whole table. Instead, changes are stored in a separate layer that overrides base
rows with the same key, and are compacted into the base once enough have accumulated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import (
    skew_join,
    estimate_size_bytes,
    keep_matched,
    keep_unmatched,
)
from starmart.schemas import Columns
from starmart.sources.stored import PartitionSpec, PartitionedTable

# Changes are compacted into the base once they exceed this fraction of its size.
FOLD_SHARE = 0.5

_BASE, _CHANGES = "base", "changes"
_CHANGED_IN_LOAD = "changed_in_load"
_LAYER_PARTITIONING = PartitionSpec(
    "layer", f"if({_CHANGED_IN_LOAD} IS NULL, '{_BASE}', '{_CHANGES}')", mixed=False
)


class KeyedTable:
    """A stored table where a load replaces all rows for its keys. ``key`` must be non-null."""

    def __init__(self, spark: SparkSession, path: str, columns: Columns, key: str):
        self.key = key
        self.layers = PartitionedTable(
            spark, path, {**columns, _CHANGED_IN_LOAD: "bigint"}, _LAYER_PARTITIONING
        )

    def has_load(self, load_no: int) -> bool:
        """Return whether this load, or a later one, has been committed."""
        return self.layers.has_load(load_no)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``keys_of``."""
        existing_layers = self.layers.folders()

        def read_layer(name: str) -> DataFrame:
            df = self.layers.read([name])
            should_filter = keys_of is not None and name in existing_layers
            return keep_matched(df, keys_of, self.key) if should_filter else df

        df = read_layer(_BASE)
        if _CHANGES in existing_layers:
            changes = read_layer(_CHANGES)
            latest_loads = changes.groupBy(self.key).agg(
                F.max(_CHANGED_IN_LOAD).alias(_CHANGED_IN_LOAD)
            )
            latest_changes = skew_join(
                changes, latest_loads, [self.key, _CHANGED_IN_LOAD], "left_semi"
            )
            df = keep_unmatched(df, latest_loads, self.key).unionByName(latest_changes)
        return df.drop(_CHANGED_IN_LOAD)

    def highest(self, column: str) -> int:
        """Return the maximum value of ``column``, or 0 if the table is empty.

        Superseded rows are included, so use this only for columns whose values are never removed.
        """
        if not self.layers.folders():
            return 0
        return self.layers.read().agg(F.max(column)).first()[0]

    def upsert(self, df: DataFrame, load_no: int) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        is_initial_load = not self.layers.folders()
        changed_in_load = F.lit(None if is_initial_load else load_no)
        self.layers.append(df.withColumn(_CHANGED_IN_LOAD, changed_in_load), load_no)
        changes_bytes, base_bytes = (
            estimate_size_bytes(self.layers.read([name])) for name in (_CHANGES, _BASE)
        )
        if changes_bytes > FOLD_SHARE * base_bytes:
            self.fold()

    def fold(self) -> None:
        """Compact the changes into the base, which then holds the full table as plain Parquet."""
        if _CHANGES in self.layers.folders():
            df = self.read().withColumn(_CHANGED_IN_LOAD, F.lit(None))
            self.layers.replace(df, None, [_BASE, _CHANGES])
