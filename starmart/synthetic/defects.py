"""Inject defects into source data at known rates to validate cleaning and quality checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import draws
from starmart.operators.joins import lookup_distinct
from starmart.operators.sampling import exact_sample
from starmart.operators.tables import count_rows, merge_aggregates, union_with_label
from starmart.schemas import POSTED_AT
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources import files
from starmart.sources.parquet import COMPRESSION, source_path, write_parquet
from starmart.sources.raw import RawSources

_CUSTOMER_RECORD_KEY = ["customer_id", POSTED_AT]


@dataclass(frozen=True)
class DefectRates:
    """Defect probabilities per eligible row; ``resent_row`` is an exact fraction of rows."""

    name_case: float = 0.10
    missing_city: float = 0.03
    orphan_account: float = 0.002
    resent_row: float = 0.01


@dataclass(frozen=True)
class CorruptionResult:
    """Corrupted sources and a ``report`` of eligible and changed row counts per defect."""

    sources: RawSources
    report: DataFrame


def corrupt_sources(
    raw: RawSources, rates: DefectRates = DefectRates(), seed: int = 42
) -> CorruptionResult:
    """Corrupt the distinct customer and transaction rows, selected deterministically by key."""
    flagged_customers_df = materialize(
        _corrupt_customers(raw.customers.distinct(), rates, seed)
    )
    transactions_df = materialize(
        _corrupt_transactions(raw, rates, seed), compression=COMPRESSION
    )
    customers_df = flagged_customers_df.select(*raw.customers.columns)
    duplicates_df = exact_sample(
        customers_df, _CUSTOMER_RECORD_KEY, rates.resent_row, seed
    )

    def count_defects(df: DataFrame, defect: str) -> DataFrame:
        eligible_count = F.count(defect)
        changed_count = F.count_if(defect)
        return df.agg(
            eligible_count.alias("eligible_rows"), changed_count.alias("changed_rows")
        )

    counts_by_defect = {
        "name_case": count_defects(flagged_customers_df, "name_case"),
        "missing_city": count_defects(flagged_customers_df, "missing_city"),
        "orphan_account": count_defects(transactions_df, "orphan_account"),
        "resent_row": merge_aggregates(
            count_rows(customers_df, "eligible_rows"),
            count_rows(duplicates_df, "changed_rows"),
        ),
    }
    corrupted_sources = raw.replacing(
        raw_customers=customers_df.unionByName(duplicates_df),
        raw_transactions=transactions_df.select(*raw.transactions.columns),
    )
    return CorruptionResult(
        corrupted_sources, union_with_label(counts_by_defect, "defect")
    )


def _add_defect_flag(
    df: DataFrame, defect: str, is_eligible: Column, is_selected: Column
) -> DataFrame:
    """Add a flag column named after the defect: true if selected, false if not, null if ineligible."""
    return df.withColumn(defect, F.when(is_eligible, is_selected))


def _corrupt_customers(
    customers_df: DataFrame, rates: DefectRates, seed: int
) -> DataFrame:
    for defect, column in {"name_case": "name", "missing_city": "city"}.items():
        is_selected = draws.uniform(seed, defect, *_CUSTOMER_RECORD_KEY) < getattr(
            rates, defect
        )
        customers_df = _add_defect_flag(
            customers_df, defect, F.col(column).isNotNull(), is_selected
        )
    first_word = F.substring_index("name", " ", 1)
    miscased_name = F.concat(
        F.upper(first_word), F.lower(F.substr("name", F.length(first_word) + 1))
    )
    return customers_df.withColumns(
        {
            "name": F.when(F.col("name_case"), miscased_name).otherwise(F.col("name")),
            "city": F.when(~F.col("missing_city"), F.col("city")),
        }
    )


def _corrupt_transactions(raw: RawSources, rates: DefectRates, seed: int) -> DataFrame:
    account_ids_df = (
        raw.accounts.select("account_id").distinct().withColumn("known", F.lit(True))
    )
    joined_df = lookup_distinct(
        raw.transactions,
        account_ids_df,
        "account_id",
        "known",
        identity="transaction_id",
    )
    is_selected = (
        draws.uniform(seed, "orphan_account", "transaction_id") < rates.orphan_account
    )
    # An ID that sorts after the maximum account ID cannot match an existing account.
    max_account_id = raw.accounts.agg(F.max("account_id")).scalar()
    orphan_id = F.concat_ws("-", max_account_id, "transaction_id")
    account_id = F.when(F.col("orphan_account"), orphan_id).otherwise(
        F.col("account_id")
    )
    flagged_df = _add_defect_flag(
        joined_df, "orphan_account", F.col("known"), is_selected
    )
    return flagged_df.withColumn("account_id", account_id)


def inject_defects(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write corrupted copies of the customer and transaction tables and return counts per defect."""
    target_dir = target_dir or scratch_path(spark, "damaged")
    if files.qualify_path(spark, target_dir) == files.qualify_path(spark, source_dir):
        raise ValueError("The damaged copies would replace their sources")
    result = corrupt_sources(RawSources.from_parquet(spark, source_dir), seed=seed)

    def write_table(table_name: str) -> None:
        write_parquet(
            result.sources.table(table_name), source_path(target_dir, table_name)
        )

    map_concurrently(spark, write_table, ("raw_customers", "raw_transactions"))
    return result.report
