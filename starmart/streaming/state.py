"""Persistent state tables used by several streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import (
    POSTED_AT,
    RAW_TABLES,
    Columns,
    conform_to_schema,
    subset_schema,
)
from starmart.scratch import materialize
from starmart.sources.stored import PartitionSpec, PartitionedTable, partition_by_month


class RunningTotals:
    """Running totals of additive measures per key. Each batch is applied exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Columns,
        measures: Columns,
        partitioning: PartitionSpec,
    ):
        self.keys = keys
        self.measures = measures
        self.table = PartitionedTable(spark, path, {**keys, **measures}, partitioning)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add the increments to the totals, overwriting only the affected partitions."""
        if self.table.has_load(batch_id):
            return
        increments_df = materialize(
            conform_to_schema(increments_df, self.table.columns), "increments"
        )
        affected_partitions = self.table.partitioning.of(increments_df)
        by_key = (
            self.table.read(affected_partitions)
            .unionByName(increments_df)
            .groupBy(*self.keys)
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.measures]
        self.table.replace(by_key.agg(*sum_exprs), batch_id, affected_partitions)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()


class SeenTransactions:
    """Transaction deduplication state that detects duplicates however late they arrive.

    A duplicate keeps its original posting time, so each batch is checked only against the
    partitions for its own posting months.
    """

    def __init__(self, spark: SparkSession, path: str, *extra_columns: str):
        columns = subset_schema(
            RAW_TABLES["raw_transactions"], "transaction_id", POSTED_AT, *extra_columns
        )
        self.table = PartitionedTable(
            spark, path, columns, partition_by_month(POSTED_AT)
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return the batch's previously unseen transactions, deduplicated.

        The result is read back from the table, so replaying a batch returns the same rows.
        """
        self.table.insert_new(
            batch_df.select(*self.table.columns), "transaction_id", batch_id
        )
        return self.table.read_last_load()
