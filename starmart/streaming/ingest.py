"""Continuous ingestion of transactions and customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.incremental.transactions import TransactionStore
from starmart.plans import entities
from starmart.schemas import CUSTOMER, POSTED_AT, RAW_TABLES
from starmart.scratch import materialize, scratch_path
from starmart.sources.keyed import KeyedTable
from starmart.sources.raw import RawSources
from starmart.streaming.job import StreamJob


class TransactionIngest(StreamJob):
    """Books each transaction to its customer once, quarantining those with unmatched accounts."""

    SOURCES = {"raw_transactions": RAW_TABLES["raw_transactions"]}

    def __init__(self, spark: SparkSession, folder: str, master_data: RawSources):
        super().__init__(spark, folder)
        self.owners = materialize(entities.get_account_owners(master_data), "owners")
        self.store = TransactionStore(spark, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch, self.owners, batch_id)

    def result(self) -> DataFrame:
        outcome = (
            F.when(F.col("booked"), "booked").otherwise("quarantined").alias("outcome")
        )
        date_id = date_key("txn_date").alias("date_id")
        return self.store.table.read().select(
            "transaction_id", outcome, "account_id", "customer_id", date_id, "amount"
        )


class CurrentCustomers(StreamJob):
    """Upserts each customer's current record, ignoring backdated and redelivered records."""

    SOURCES = {"raw_customers": RAW_TABLES["raw_customers"]}
    COLUMNS = {**CUSTOMER, "record_date": "date", POSTED_AT: "timestamp_ntz"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, self.path("current_customers"), self.COLUMNS, "customer_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.table.read(keys_of=batch)
        incoming = entities.standardise_customers(
            entities.get_current_records(batch)
        ).select(*self.COLUMNS)
        current = entities.get_current_records(existing.unionByName(incoming))
        self.table.upsert(current, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *CUSTOMER, F.col("record_date").alias("effective_date")
        )


def stream_ingest_transactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the transaction stream exactly once and return each transaction's outcome."""
    raw = RawSources.from_parquet(spark, source_dir)
    job = TransactionIngest(spark, target_dir or scratch_path(spark, "ingest"), raw)
    job.backfill(source_dir)
    return job.result()


def stream_current_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current customers from a stream of possibly out-of-order records."""
    job = CurrentCustomers(
        spark, target_dir or scratch_path(spark, "current-customers")
    )
    job.backfill(source_dir)
    return job.result()
