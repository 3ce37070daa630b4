"""The star schema that reports query, either as stored tables or as a view over the raw sources."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, year_month_from_key
from starmart.functions.measures import total
from starmart.operators.joins import estimate_source_bytes
from starmart.operators.tables import union_with_label
from starmart.plans import entities, facts
from starmart.schemas import FACTS, WAREHOUSE_TABLES, Columns, to_ddl
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources import files, status
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources

# Partition column of the stored fact tables, an integer in yyyyMM format.
MONTH = "year_month"
AMOUNT_COLUMNS = {
    "fact_transactions": "amount",
    "fact_loan_applications": "loan_amount",
}

_BYTES_PER_LANE, _MAX_LANES = 1 << 30, 1 << 20


@dataclass(frozen=True)
class Star:
    """The seven warehouse tables, joined by surrogate keys."""

    dim_customer: DataFrame
    dim_branch: DataFrame
    dim_product: DataFrame
    dim_account: DataFrame
    dim_date: DataFrame
    fact_transactions: DataFrame
    fact_loan_applications: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, raw: RawSources) -> Star:
        """Build the tables from the raw sources."""
        tables = facts.build_tables(spark, raw)
        return cls(**{name: tables[name] for name in WAREHOUSE_TABLES})

    @classmethod
    def read(cls, spark: SparkSession, warehouse_dir: str) -> Star:
        """Read a completed run's tables, listing their files eagerly for a consistent snapshot."""
        return cls(**read_tables(spark, warehouse_dir, WAREHOUSE_TABLES))

    def store(self, target_dir: str) -> Star:
        """Write the tables as Parquet, overwriting any earlier run, and return them as stored."""
        prepared = {
            name: apply_storage_layout(name, df) for name, df in self.tables().items()
        }
        return Star(**prepared).export(target_dir)

    def export(self, target_dir: str) -> Star:
        """Write tables that already have their storage layout, without sorting them again."""
        return Star(
            **write_tables(self.dim_date.sparkSession, self.tables(), target_dir)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @property
    def current_customers(self) -> DataFrame:
        """The current customer versions, which the fact tables reference."""
        return self.dim_customer.where("is_current")

    @property
    def customer_activity(self) -> DataFrame:
        """Transaction totals per ``customer_sk``, including one row for the null key."""
        return self.fact_transactions.groupBy("customer_sk").agg(
            *_activity(F.max("date_id"))
        )

    def between(self, start_date: date, end_date: date) -> Star:
        """Filter both fact tables to an inclusive date range, pruning any stored partitions."""
        filtered = {
            name: filter_fact_by_date(getattr(self, name), start_date, end_date)
            for name in FACTS
        }
        return replace(self, **filtered)


class SummarisedStarSchema(Star):
    """A star schema that materializes ``customer_activity`` once for reuse across reports."""

    def __init__(self, **tables: DataFrame):
        super().__init__(**tables)
        self._storing = threading.Lock()
        self._activity: DataFrame | None = None

    @property
    def customer_activity(self) -> DataFrame:
        with self._storing:
            if self._activity is None:
                self._activity = materialize(super().customer_activity, "activity")
            return self._activity


class VirtualStarSchema:
    """A ``Star``-like view over the raw sources, for reporting without a warehouse build.

    Reports only compare surrogate keys for equality, so natural keys can replace them with no
    sorting or key generation. Like a null key, an unknown ID matches no dimension row.
    """

    def __init__(self, raw: RawSources):
        self._raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str) -> VirtualStarSchema:
        """Create a view over the raw Parquet tables in ``source_dir``."""
        return cls(RawSources.from_parquet(spark, source_dir))

    @property
    def dim_branch(self) -> DataFrame:
        return _alias_natural_keys(self._raw.branches.distinct(), "branch")

    @property
    def dim_product(self) -> DataFrame:
        return _alias_natural_keys(self._raw.products.distinct(), "product")

    @property
    def dim_account(self) -> DataFrame:
        return _alias_natural_keys(entities.accounts(self._raw), "account")

    @property
    def current_customers(self) -> DataFrame:
        return _alias_natural_keys(
            entities.get_current_records(self._raw.customers), "customer"
        )

    @cached_property
    def fact_transactions(self) -> DataFrame:
        """The booked transactions. Customers are resolved separately in ``customer_activity``."""
        df = _alias_natural_keys(
            entities.booked(self._raw), "account", "branch", "product"
        )
        return df.withColumn("date_id", date_key("txn_date"))

    @property
    def fact_loan_applications(self) -> DataFrame:
        df = _alias_natural_keys(self._raw.loans, "customer", "branch", "product")
        return df.withColumn("date_id", date_key("app_date"))

    @property
    def customer_activity(self) -> DataFrame:
        """Transaction totals per customer, pre-aggregated so the join has one row per account."""
        account_totals = self._raw.transactions.groupBy("account_id").agg(
            *_activity(date_key(F.max("txn_date")))
        )
        return (
            account_totals.join(self.dim_account, "account_id")
            .groupBy(F.col("customer_id").alias("customer_sk"))
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("txn_count", "amounts", "net_amount")
                ),
                F.max("last_date_id").alias("last_date_id"),
            )
        )

    def between(self, start_date: date, end_date: date) -> VirtualStarSchema:
        """Filter both fact tables to an inclusive date range, with predicate pushdown."""
        raw = self._raw
        transactions = raw.transactions.where(
            F.col("txn_date").between(start_date, end_date)
        )
        loans = raw.loans.where(F.col("app_date").between(start_date, end_date))
        return VirtualStarSchema(
            raw.replacing(raw_transactions=transactions, raw_loan_applications=loans)
        )


AnyStarSchema = Star | VirtualStarSchema
Reports = Mapping[str, Callable[[Star], DataFrame]]


def filter_by_year(star: AnyStarSchema, year: int) -> AnyStarSchema:
    """Filter the star schema's fact tables to one calendar year."""
    return star.between(date(year, 1, 1), date(year, 12, 31))


def _alias_natural_keys(df: DataFrame, *entity_names: str) -> DataFrame:
    return df.withColumns(
        {f"{entity}_sk": F.col(f"{entity}_id") for entity in entity_names}
    )


def _activity(last_date_id: Column) -> list[Column]:
    return [
        F.count("*").alias("txn_count"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("net_amount"),
        last_date_id.alias("last_date_id"),
    ]


def stored_columns(name: str) -> Columns:
    """Return a warehouse table's columns, followed by its partition column if it has one."""
    return {**WAREHOUSE_TABLES[name], **({MONTH: "int"} if name in FACTS else {})}


def apply_storage_layout(name: str, df: DataFrame) -> DataFrame:
    """Prepare a table for writing. Fact partitions are sorted by month, branch and date.

    Date filters can then prune month partitions, and branch filters can skip data within a month
    using file statistics. Large fact tables are also split by branch into shuffle buckets (lanes).
    Spark splits any bucket too large for one task, so unlike a range sort this needs no sampling
    pass.
    """
    df = df.select(*WAREHOUSE_TABLES[name])
    if name not in FACTS:
        return df
    num_buckets = min(estimate_source_bytes(df) // _BYTES_PER_LANE + 1, _MAX_LANES)
    return (
        df.withColumns(
            {
                MONTH: year_month_from_key("date_id"),
                "lane": F.col("branch_sk") % num_buckets,
            }
        )
        .hint("rebalance", MONTH, *(["lane"] if num_buckets > 1 else []))
        .drop("lane")
        .sortWithinPartitions(MONTH, "branch_sk", "date_id")
    )


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target_dir: str,
    reports: Reports | None = None,
) -> dict[str, DataFrame]:
    """Write prepared tables, then any reports on them, as one run. Return the stored tables."""
    reports = reports or {}

    def write_table(name: str) -> DataFrame:
        partition_by = MONTH if name in FACTS else None
        return write_parquet(tables[name], files.join(target_dir, name), partition_by)

    def write_report(name: str) -> None:
        write_parquet(reports[name](star), files.join(target_dir, name))

    with status.rewriting(spark, target_dir, [*tables, *reports]):
        stored_tables = map_concurrently(spark, write_table, tables)
        if reports:
            star = SummarisedStarSchema(**stored_tables)
            map_concurrently(spark, write_report, reports)
    return stored_tables


def read_tables(
    spark: SparkSession, warehouse_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables from a single completed run."""
    with status.reading(spark, warehouse_dir):
        return {
            name: spark.read.schema(to_ddl(stored_columns(name))).parquet(
                files.join(warehouse_dir, name)
            )
            for name in names
        }


def read_fact(
    spark: SparkSession, warehouse_dir: str, name: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a fact table for an inclusive date range, scanning only the matching partitions."""
    return filter_fact_by_date(
        read_tables(spark, warehouse_dir, [name])[name], start_date, end_date
    ).drop(MONTH)


def filter_fact_by_date(
    fact_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter a fact table to an inclusive date range."""
    return fact_df.where(
        date_range_predicate(start_date, end_date, by_month=MONTH in fact_df.columns)
    )


def date_range_predicate(
    start_date: date, end_date: date, by_month: bool = True
) -> str:
    """Build a SQL predicate for an inclusive date range.

    ``by_month`` adds an explicit partition filter, which Spark can't infer from ``date_id``.
    """
    start_key, end_key = (
        day.year * 10_000 + day.month * 100 + day.day for day in (start_date, end_date)
    )
    predicate = f"date_id BETWEEN {start_key} AND {end_key}"
    return (
        f"{predicate} AND {MONTH} BETWEEN {start_key // 100} AND {end_key // 100}"
        if by_month
        else predicate
    )


def fact_layout(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write both fact tables for fast date and branch queries, and summarize by month and branch.

    Use ``read_fact`` to query a date range from ``target_dir``.
    """
    star = Star.build(spark, RawSources.from_parquet(spark, source_dir))
    fact_tables = {
        name: apply_storage_layout(name, star.tables()[name]) for name in FACTS
    }
    stored_tables = write_tables(
        spark, fact_tables, target_dir or scratch_path(spark, "facts")
    )
    summaries = {
        name: fact_df.groupBy(MONTH, "branch_sk").agg(
            F.count("*").alias("row_count"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            total(AMOUNT_COLUMNS[name]).alias("total_amount"),
        )
        for name, fact_df in stored_tables.items()
    }
    return union_with_label(summaries, "fact_name")
