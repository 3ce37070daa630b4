"""Incremental loading of the full star schema."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, year_month_from_key
from starmart.functions.measures import zero_if_null, total
from starmart.incremental.dimensions import CustomerDimension
from starmart.incremental.loads import QUARTER_STARTS, build_load_windows
from starmart.incremental.repointing import CustomerFact
from starmart.operators.calendar import calendar, get_date_range
from starmart.operators.joins import keep_new_rows, keep_orphans
from starmart.operators.ordering import add_row_number
from starmart.operators.tables import count_rows, union_with_label
from starmart.plans import entities, facts
from starmart.plans.star import AMOUNT_COLUMNS, Star
from starmart.quality.checks import reconcile_row_counts
from starmart.schemas import (
    DIMENSIONS,
    FACTS,
    MONEY_TOTAL,
    TRANSACTION,
    conform_to_schema,
)
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently, run_concurrently
from starmart.sources import files, status
from starmart.sources.raw import RawSources
from starmart.sources.stored import PartitionedTable

_TRANSACTIONS, _LOANS = FACTS
_QUARANTINE = "quarantine_transactions"
_FACT_DATE_COLUMNS = {_TRANSACTIONS: "txn_date", _LOANS: "app_date"}
_CONTROL_TOTALS_SCHEMA = {
    "load_no": "int",
    "table_name": "string",
    "year_month": "int",
    "segment": "string",
    "row_count": "bigint",
    "total_amount": MONEY_TOTAL,
}


class IncrementalWarehouse:
    """A star schema that gives the same results as a full rebuild, but with stable surrogate keys.

    Loads must arrive in posting order, and a branch or product no later than its first use. Each
    step commits under the load number, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        table_path = partial(files.join, folder)
        self.customers = CustomerDimension(spark, table_path("dim_customer"))
        self.dimensions = {
            name: PartitionedTable(spark, table_path(name), columns)
            for name, columns in DIMENSIONS.items()
            if name != "dim_customer"
        }
        self.facts = {
            name: CustomerFact(
                spark,
                table_path(name),
                {**FACTS[name], date_column: "date"},
                date_column,
            )
            for name, date_column in _FACT_DATE_COLUMNS.items()
        }
        self.quarantine = PartitionedTable(spark, table_path(_QUARANTINE), TRANSACTION)
        self.receipts = PartitionedTable(
            spark, table_path("receipts"), {"rows": "bigint"}
        )

    def load(self, batch: RawSources, load_no: int) -> None:
        """Apply one incremental load. Reads are rejected until all tables are updated."""
        if self.receipts.has_load(load_no + 1):
            return
        with status.rewriting(
            self.spark, self.folder, [*DIMENSIONS, *FACTS, _QUARANTINE]
        ):
            row_count_df = count_rows(batch.transactions, "rows")
            steps = {
                "receipt": partial(self.receipts.append, row_count_df),
                "customers": partial(self.customers.merge, batch.customers),
                "accounts": partial(
                    self._add_members, "account", entities.accounts(batch)
                ),
                "branches": partial(self._add_members, "branch", batch.branches),
                "products": partial(self._add_members, "product", batch.products),
                "calendar": partial(self._extend_calendar, batch),
            }
            run_concurrently(
                self.spark,
                {name: partial(step, load_no) for name, step in steps.items()},
            )
            self._add_facts(batch, load_no)
            self._reconcile()

    def read(self) -> tuple[Star, DataFrame]:
        """Return a snapshot of the star schema and quarantine, unaffected by later loads."""
        with status.reading(self.spark, self.folder):
            stored_tables = {
                "dim_customer": self.customers,
                **self.dimensions,
                **self.facts,
            }
            schemas = {**DIMENSIONS, **FACTS}
            tables = {
                name: conform_to_schema(table.read(), schemas[name])
                for name, table in stored_tables.items()
            }
            return Star(**tables), self.quarantine.read()

    def _add_members(self, entity: str, source_df: DataFrame, load_no: int) -> None:
        """Insert dimension rows with new natural keys, assigning the next surrogate keys."""
        table = self.dimensions[f"dim_{entity}"]
        surrogate_key = f"{entity}_sk"
        natural_key = f"{entity}_id"
        if not table.has_load(load_no) and not source_df.isEmpty():
            new_df = add_row_number(
                keep_new_rows(source_df, table.read(), natural_key),
                [natural_key],
                surrogate_key,
            )
            max_key = zero_if_null(table.read().agg(F.max(surrogate_key)).scalar())
            table.append(
                new_df.withColumn(surrogate_key, F.col(surrogate_key) + max_key),
                load_no,
            )

    def _extend_calendar(self, batch: RawSources, load_no: int) -> None:
        table = self.dimensions["dim_date"]
        date_dfs = batch.transactions.select("txn_date"), batch.loans.select("app_date")
        date_range = get_date_range(table.read().select("full_date"), *date_dfs)
        table.insert_new(calendar(date_range), "date_id", load_no)

    def _add_facts(self, batch: RawSources, load_no: int) -> None:
        """Update existing customer keys, then append new rows and rows released from quarantine."""
        if self.quarantine.has_load(load_no):
            return
        dimensions = {name: table.read() for name, table in self.dimensions.items()}
        pending_df = batch.transactions.select(*TRANSACTION).union(
            self.quarantine.read()
        )
        accounts_df = dimensions["dim_account"].select(
            "account_id", "account_sk", "customer_id"
        )
        current_versions_df = self.customers.read().where("is_current")
        current_versions_df = materialize(
            current_versions_df.select("customer_id", "customer_sk", "load_no"),
            "current",
        )
        # Materialize separately for an accurate size estimate, which usually allows a broadcast.
        new_versions_df = materialize(
            current_versions_df.where(F.col("load_no") == load_no), "new-versions"
        )
        source_dfs = {_TRANSACTIONS: pending_df, _LOANS: batch.loans}

        def load_fact(name: str) -> None:
            fact = self.facts[name]
            fact.repoint(new_versions_df, load_no)
            keyed_df = facts.add_shared_dimension_keys(
                source_dfs[name], dimensions, _FACT_DATE_COLUMNS[name]
            )
            if name == _TRANSACTIONS:
                fact.append_booked(keyed_df, accounts_df, current_versions_df, load_no)
            else:
                fact.append(keyed_df, current_versions_df, load_no)

        map_concurrently(self.spark, load_fact, source_dfs)
        orphans_df = keep_orphans(pending_df, accounts_df, "account_id")
        self.quarantine.replace(orphans_df, load_no, self.quarantine.folders())

    def _reconcile(self) -> None:
        count_tasks = {
            "received": lambda: self.receipts.read().agg(F.sum("rows")).first()[0],
            "booked": self.facts[_TRANSACTIONS].table.read().count,
            "held": self.quarantine.read().count,
        }
        reconcile_row_counts(
            "transactions", **run_concurrently(self.spark, count_tasks)
        )


def control_totals(star: Star, quarantine_df: DataFrame) -> DataFrame:
    """Count rows and sum amounts in both facts and the quarantine by month and customer segment."""
    null_customer_sk = F.lit(None).cast("bigint")
    amounts_by_table = {
        name: star.tables()[name].select(
            "date_id", "customer_sk", F.col(amount_column).alias("amount")
        )
        for name, amount_column in AMOUNT_COLUMNS.items()
    }
    quarantine_amounts_df = quarantine_df.select(
        date_key("txn_date"), null_customer_sk, "amount"
    )
    amounts_by_table[_QUARANTINE] = quarantine_amounts_df.toDF(
        "date_id", "customer_sk", "amount"
    )
    return (
        union_with_label(amounts_by_table, "table_name")
        .groupBy(
            "table_name",
            year_month_from_key("date_id").alias("year_month"),
            "customer_sk",
        )
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
        .join(star.dim_customer, "customer_sk", "left")
        .groupBy("table_name", "year_month", "segment")
        .agg(F.sum("rows").alias("row_count"), total("amount").alias("total_amount"))
    )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Incrementally refresh the star schema and return its control totals as of each load."""
    raw = RawSources.from_parquet(spark, source_dir)
    warehouse = IncrementalWarehouse(
        spark, target_dir or scratch_path(spark, "warehouse")
    )
    totals_table = PartitionedTable(
        spark, files.join(warehouse.folder, "control_totals"), _CONTROL_TOTALS_SCHEMA
    )
    for load in build_load_windows(cutoffs):
        if not totals_table.has_load(load.number):
            warehouse.load(load.sources(raw), load.number)
            totals_df = control_totals(*warehouse.read())
            totals_table.append(
                totals_df.withColumn("load_no", F.lit(load.number)), load.number
            )
    return totals_table.read()
