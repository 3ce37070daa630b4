"""Incrementally loaded dimension tables with stable surrogate keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.loads import QUARTER_STARTS, build_load_windows
from starmart.operators.history import build_scd2_versions
from starmart.operators.ordering import SortedRows, add_row_number
from starmart.operators.tables import union_all
from starmart.plans import entities
from starmart.schemas import ACCOUNT, CUSTOMER, POSTED_AT, VALIDITY
from starmart.scratch import scratch_path
from starmart.sources.keyed import KeyedTable
from starmart.sources.raw import RawSources


class CustomerDimension:
    """SCD Type 2 customer dimension. A merge rebuilds history only for customers in the load."""

    COLUMNS = {
        "customer_sk": "bigint",
        "customer_id": "string",
        "version_no": "int",
        **CUSTOMER,
        **VALIDITY,
        "load_no": "int",
        POSTED_AT: "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.COLUMNS, "customer_id")

    def merge(self, source_df: DataFrame, load_no: int) -> None:
        """Merge new records into the history, placing backdated ones in effective date order."""
        if self.table.has_load(load_no):
            return
        record_columns = [*CUSTOMER, "effective_date", POSTED_AT]
        existing_df = self.table.read(keys_of=source_df)
        new_df = (
            entities.standardise_customers(source_df.distinct())
            .withColumnRenamed("record_date", "effective_date")
            .join(existing_df, ["customer_id", POSTED_AT], "left_anti")
            .select(*record_columns, F.lit(load_no).alias("load_no"))
        )
        combined_df = union_all(
            [existing_df.select(*record_columns, "load_no", "customer_sk"), new_df],
            fill_columns=True,
        )
        history = SortedRows.of(
            combined_df, ["effective_date", POSTED_AT], key="customer_id"
        )
        new_key = F.col("place") + self.table.highest("customer_sk")
        versions_df = build_scd2_versions(history, "effective_date", number_as="place")
        keyed_df = versions_df.withColumn(
            "customer_sk", F.coalesce("customer_sk", new_key)
        )
        self.table.upsert(keyed_df, load_no)

    def read(self) -> DataFrame:
        """Return all customer versions, each with the number of the load that inserted it."""
        return self.table.read().drop(POSTED_AT)


class AccountDimension:
    """SCD Type 1 account dimension, with surrogate keys assigned in arrival order."""

    COLUMNS = {
        "account_sk": "bigint",
        **ACCOUNT,
        "first_load": "int",
        "last_load": "int",
        POSTED_AT: "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.COLUMNS, "account_id")

    def merge(self, source_df: DataFrame, load_no: int) -> None:
        """Upsert each account's latest values, assigning surrogate keys to new accounts."""
        if self.table.has_load(load_no):
            return
        _, *attributes = [*ACCOUNT, POSTED_AT]
        existing_df = self.table.read(keys_of=source_df)
        merged_df = (
            union_all(
                [existing_df, source_df.withColumn("first_load", F.lit(load_no))],
                fill_columns=True,
            )
            .groupBy("account_id")
            .agg(
                F.max("account_sk").alias("account_sk"),
                F.min("first_load").alias("first_load"),
                F.min(POSTED_AT).alias("arrived"),
                *(F.max_by(name, POSTED_AT).alias(name) for name in attributes),
            )
        )
        # Null keys sort first, so new accounts get row numbers starting at 1.
        numbered_df = add_row_number(
            merged_df, ["account_sk", "arrived", "account_id"], "place"
        )
        new_key = F.col("place") + self.table.highest("account_sk")
        keyed_df = numbered_df.withColumns(
            {
                "account_sk": F.coalesce("account_sk", new_key),
                "last_load": F.lit(load_no),
            }
        )
        self.table.upsert(keyed_df, load_no)

    def read(self) -> DataFrame:
        """Return all accounts, each with the first and last load it appeared in."""
        return self.table.read().drop(POSTED_AT)


def scd2_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Incrementally merge customer records into an SCD Type 2 dimension with stable keys."""
    customers_df = RawSources.from_parquet(spark, source_dir).customers
    dimension = CustomerDimension(
        spark, target_dir or scratch_path(spark, "dim_customer")
    )
    for load in build_load_windows(cutoffs):
        dimension.merge(load.of(customers_df), load.number)
    return dimension.read()


def dim_account_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Incrementally upsert account records into a dimension with stable keys."""
    accounts_df = RawSources.from_parquet(spark, source_dir).accounts
    dimension = AccountDimension(
        spark, target_dir or scratch_path(spark, "dim_account")
    )
    for load in build_load_windows(cutoffs):
        dimension.merge(load.of(accounts_df), load.number)
    return dimension.read()
