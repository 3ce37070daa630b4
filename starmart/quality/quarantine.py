"""Quarantine rows that fail foreign key checks for investigation instead of dropping them."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, flag_matched
from starmart.operators.tables import union_with_label
from starmart.plans import entities
from starmart.quality.checks import reconcile_row_counts
from starmart.schemas import TRANSACTION
from starmart.scratch import materialize, output_path, scratch_path
from starmart.session import map_concurrently, run_concurrently
from starmart.sources import files
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources


@dataclass(frozen=True)
class QuarantineSplit:
    """The stored clean and quarantined rows of a source table."""

    clean: DataFrame
    quarantined: DataFrame


def route_transactions(raw: RawSources) -> DataFrame:
    """Return all transactions with a ``booked`` flag that is false if the account is unknown."""
    return flag_matched(raw.transactions, raw.accounts, "account_id", "booked")


def write_orphan_transactions(raw: RawSources, path: str) -> DataFrame:
    """Write transactions with unknown accounts, and reconcile row counts against the source."""
    # Booked rows are only counted, so their columns don't need to be materialized.
    orphan_struct = F.when(~F.col("booked"), F.struct(*raw.transactions.columns))
    routed_df = materialize(
        route_transactions(raw).select("booked", orphan_struct.alias("orphan")),
        "routed",
    )
    orphans_df = write_parquet(
        routed_df.where(~F.col("booked")).select("orphan.*"), path
    )
    _reconcile_split(
        "raw_transactions",
        raw.transactions,
        QuarantineSplit(routed_df.where("booked"), orphans_df),
    )
    return orphans_df


def with_failed_transaction_keys(raw: RawSources) -> DataFrame:
    """Add ``failed_keys`` to all transactions. The customer is checked only for known accounts."""
    owners = entities.get_account_owners(raw).withColumn(
        "owned", F.col("customer_id").isNotNull()
    )
    df = _flag_branch_and_product(raw.transactions, raw)
    df = lookup(df, owners, "account_id", "owned").withColumns(
        {
            "account": F.col("owned").isNotNull(),
            "customer": F.coalesce("owned", F.lit(True)),
        }
    )
    failed_keys = _failed_keys("account", "branch", "customer", "product")
    return df.select(*raw.transactions.columns, failed_keys)


def with_failed_loan_keys(raw: RawSources) -> DataFrame:
    """Add ``failed_keys`` to all loan applications."""
    df = _flag_branch_and_product(raw.loans, raw)
    df = flag_matched(df, raw.customers, "customer_id", "customer")
    return df.select(*raw.loans.columns, _failed_keys("branch", "customer", "product"))


def _flag_branch_and_product(df: DataFrame, raw: RawSources) -> DataFrame:
    df = flag_matched(df, raw.branches, "branch_id", "branch")
    return flag_matched(df, raw.products, "product_id", "product")


def _failed_keys(*flags: str) -> Column:
    """Return the comma-separated names of the false flags, or an empty string for a clean row."""
    return F.concat_ws(",", *(F.when(~F.col(flag), flag) for flag in flags)).alias(
        "failed_keys"
    )


def write_split(flagged_df: DataFrame, path: str) -> QuarantineSplit:
    """Write rows to the ``route=clean`` or ``route=quarantined`` partition by ``failed_keys``.

    A single write produces both partitions, so the joins run only once.
    """
    route = F.when(F.col("failed_keys") == "", "clean").otherwise("quarantined")
    stored_df = write_parquet(
        flagged_df.withColumn("route", route), path, partition_by="route"
    )
    return QuarantineSplit(
        clean=stored_df.where(F.col("route") == "clean").drop("route", "failed_keys"),
        quarantined=stored_df.where(F.col("route") == "quarantined").drop("route"),
    )


def _reconcile_split(
    source_name: str, source_df: DataFrame, split: QuarantineSplit
) -> None:
    tables = {
        "received": source_df,
        "clean": split.clean,
        "quarantined": split.quarantined,
    }
    counts = map_concurrently(
        source_df.sparkSession, lambda name: tables[name].count(), tables
    )
    reconcile_row_counts(source_name, **counts)


def quarantine_transactions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions whose account doesn't exist, leaving their values unchanged."""
    raw = RawSources.from_parquet(spark, source_dir)
    path = output_path(spark, target_dir, "quarantine_transactions")
    return write_orphan_transactions(raw, path).select(*TRANSACTION)


def quarantine_all_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions and applications with invalid foreign keys, and list those keys."""
    raw = RawSources.from_parquet(spark, source_dir)
    target_dir = target_dir or scratch_path(spark, "quarantine")

    def quarantine_invalid_rows(
        name: str, source_df: DataFrame, flagged_df: DataFrame
    ) -> DataFrame:
        split = write_split(flagged_df, files.join(target_dir, name))
        _reconcile_split(name, source_df, split)
        record_id = F.col(source_df.columns[0]).alias("record_id")
        return split.quarantined.groupBy(record_id, "failed_keys").agg(
            F.count("*").alias("copies")
        )

    sources = {
        "fact_transactions": (raw.transactions, with_failed_transaction_keys(raw)),
        "fact_loan_applications": (raw.loans, with_failed_loan_keys(raw)),
    }
    tasks = {
        name: partial(quarantine_invalid_rows, name, *dfs)
        for name, dfs in sources.items()
    }
    return union_with_label(run_concurrently(spark, tasks), "fact_name")
