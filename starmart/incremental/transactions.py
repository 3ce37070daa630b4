"""Exactly-once loading of the transaction fact table and its quarantine."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import start_of
from starmart.functions.measures import total
from starmart.incremental.loads import QUARTER_STARTS, build_load_windows
from starmart.operators.dedup import first_per_key
from starmart.operators.joins import (
    keep_new_rows,
    lookup,
    lookup_distinct,
    estimate_task_count,
)
from starmart.operators.tables import count_rows
from starmart.plans import entities
from starmart.quality.checks import reconcile_row_counts
from starmart.schemas import POSTED_AT, RAW_TABLES
from starmart.scratch import materialize, scratch_path
from starmart.session import run_concurrently
from starmart.sources import files
from starmart.sources.raw import RawSources
from starmart.sources.stored import PartitionSpec, PartitionedTable, partition_by_month

EXTRACT_OVERLAP_DAYS = 7

_ID_COLUMN = "transaction_id"
_MONTH_PARTITIONING = partition_by_month("txn_date")
_QUARANTINE = "quarantine"


class TransactionStore:
    """Booked transactions partitioned by month, plus a quarantine partition for unknown accounts.

    Both are updated in one commit, so a transaction is always in exactly one. ``load_no`` is the
    first load it appeared in. A redelivered row keeps its date, so deduplication scans only the
    months in the extract, and a month's files are never rewritten.
    """

    COLUMNS = {
        **RAW_TABLES["raw_transactions"],
        "customer_id": "string",
        "booked": "boolean",
        "load_no": "int",
        "released_load": "int",
    }

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = (
            f"if(booked, string({_MONTH_PARTITIONING.expression}), '{_QUARANTINE}')"
        )
        path = files.join(folder, "fact_transactions")
        self.table = PartitionedTable(
            spark, path, self.COLUMNS, PartitionSpec("shelf", partition_expr)
        )

    def merge(
        self,
        extract_df: DataFrame,
        owners_df: DataFrame,
        load_no: int,
        retry: bool = False,
        untried: DataFrame | None = None,
    ) -> None:
        """Book or quarantine new transactions. With ``retry``, also reprocess the quarantine.

        ``owners_df`` has one row per known ``account_id``, with its ``customer_id``. ``untried``
        limits the retry to a subset of them; use it only if quarantined rows can match no others.
        """
        if self.table.has_load(load_no):
            return
        known_accounts_df = owners_df.withColumn("known", F.lit(True))
        lookup_columns = "account_id", "customer_id", "known"
        incoming_df = extract_df.withColumn("load_no", F.lit(load_no))
        existing_df = self.received_near(extract_df)
        df = lookup_distinct(
            incoming_df,
            known_accounts_df,
            *lookup_columns,
            identity=_ID_COLUMN,
            stored=existing_df,
        )
        if retry:
            retry_accounts_df = (
                known_accounts_df
                if untried is None
                else untried.withColumn("known", F.lit(True))
            )
            df = df.unionByName(
                lookup(
                    self.held().select(*incoming_df.columns),
                    retry_accounts_df,
                    *lookup_columns,
                )
            )
        is_booked = F.col("known").isNotNull()
        released_load = F.when(is_booked & (F.col("load_no") < load_no), load_no)
        df = df.withColumns({"booked": is_booked, "released_load": released_load})
        self.table.replace(df, load_no, [_QUARANTINE] if retry else [], shuffled=True)

    def received_near(self, extract_df: DataFrame) -> DataFrame:
        """Return stored rows that the extract may duplicate, pruned by month and posting time."""
        if not self.table.folders():
            return self.table.read()
        min_posted_date = F.min(POSTED_AT).cast("date")
        min_posted_by_month = dict(
            extract_df.groupBy(_MONTH_PARTITIONING.value.cast("string"))
            .agg(min_posted_date)
            .collect()
        )
        lower_bound = start_of(min(min_posted_by_month.values(), default=date.max))
        return self.table.read([*min_posted_by_month, _QUARANTINE]).where(
            F.col(POSTED_AT) >= lower_bound
        )

    def booked(self) -> DataFrame:
        """Return the fact rows, excluding the quarantine partition."""
        return self.table.read(self.table.folders().keys() - {_QUARANTINE})

    def held(self) -> DataFrame:
        """Return the currently quarantined transactions."""
        return self.table.read([_QUARANTINE])


class QuarantineReplay:
    """Loads accounts and transactions together, retrying quarantined rows on every load.

    Each step reads only data that earlier steps have committed or later steps have not yet
    modified, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        accounts_schema = {"account_id": "string", "customer_id": "string"}
        self.accounts = PartitionedTable(
            spark, files.join(folder, "accounts"), accounts_schema
        )
        receipts_schema = {"load_no": "int", "rows": "bigint"}
        self.receipts = PartitionedTable(
            spark, files.join(folder, "receipts"), receipts_schema
        )
        self.store = TransactionStore(spark, folder)

    def load(self, accounts_df: DataFrame, extract_df: DataFrame, load_no: int) -> None:
        """Insert new accounts, then book new and quarantined transactions with a known account.

        Only a new account can release a transaction, so the quarantine is retried against all
        accounts only if a load was interrupted between the account insert and the merge.
        """
        in_sync = self.accounts.last_load() == self.store.table.last_load()
        owners_df = first_per_key(accounts_df, ["account_id"], [POSTED_AT])
        self.accounts.insert_new(
            owners_df.select(*self.accounts.columns), "account_id", load_no
        )
        self._store_receipt(extract_df, load_no)
        new_accounts_df = self.accounts.read_last_load() if in_sync else None
        self.store.merge(
            extract_df,
            self.accounts.read(),
            load_no,
            retry=True,
            untried=new_accounts_df,
        )

    def _store_receipt(self, extract_df: DataFrame, load_no: int) -> None:
        """Record the new transaction count independently of the merge, for ``reconcile`` to check.

        IDs are nearly unique and compress well, so they are first repartitioned based on row count.
        Partitions that Spark sizes by bytes would each hold many millions of IDs and spill.
        """
        if self.receipts.has_load(load_no):
            return
        ids_df = extract_df.select(_ID_COLUMN)
        if num_partitions := estimate_task_count(ids_df):
            ids_df = ids_df.repartition(num_partitions, _ID_COLUMN)
        new_ids_df = keep_new_rows(
            ids_df, self.store.received_near(extract_df), _ID_COLUMN
        )
        row_count_df = count_rows(new_ids_df, "rows").withColumn(
            "load_no", F.lit(load_no)
        )
        self.receipts.append(row_count_df, load_no)

    def reconcile(self) -> None:
        """Raise unless the booked and quarantined row counts add up to the received count."""
        receipts_df = self.receipts.read().where(
            F.col("load_no") <= self.store.table.last_load()
        )
        count_tasks = {
            "received": lambda: receipts_df.agg(F.sum("rows")).first()[0] or 0,
            "booked": self.store.booked().count,
            "held": self.store.held().count,
        }
        reconcile_row_counts(
            "transactions", **run_concurrently(self.spark, count_tasks)
        )

    def history(self) -> DataFrame:
        """Return every transaction ever quarantined, with its quarantine and release loads."""
        released_df = self.store.booked().where(F.col("released_load").isNotNull())
        quarantined_load = F.col("load_no").alias("quarantined_load")
        return released_df.unionByName(self.store.held()).select(
            _ID_COLUMN,
            "account_id",
            "txn_date",
            "amount",
            quarantined_load,
            "released_load",
        )


def fact_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
    overlap_days: int = EXTRACT_OVERLAP_DAYS,
) -> DataFrame:
    """Merge overlapping extracts into the fact table and return totals by month and load."""
    raw = RawSources.from_parquet(spark, source_dir)
    owners_df = materialize(
        entities.accounts(raw).select("account_id", "customer_id"), "owners"
    )
    store = TransactionStore(spark, target_dir or scratch_path(spark, "transactions"))
    for load in build_load_windows(cutoffs, overlap_days):
        store.merge(load.of(raw.transactions), owners_df, load.number)
    return (
        store.booked()
        .groupBy(
            F.year("txn_date").alias("year"),
            F.month("txn_date").alias("month"),
            "load_no",
        )
        .agg(F.count("*").alias("txn_count"), total("amount").alias("total_amount"))
    )


def quarantine_replay(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Retry quarantined transactions on each load and return the quarantine and release history."""
    raw = RawSources.from_parquet(spark, source_dir)
    replay = QuarantineReplay(spark, target_dir or scratch_path(spark, "transactions"))
    for load in build_load_windows(cutoffs):
        replay.load(load.of(raw.accounts), load.of(raw.transactions), load.number)
        replay.reconcile()
    return replay.history()
