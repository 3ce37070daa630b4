"""Raw data profiling: column statistics, value rules and customer history anomalies."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import lookup, estimate_task_count
from starmart.operators.ordering import lead_scan, min_following_scan, lag_scan
from starmart.operators.tables import union_all, union_with_label
from starmart.plans import entities
from starmart.plans.dimensions import TRACKED_ATTRIBUTES
from starmart.schemas import POSTED_AT
from starmart.sources.raw import RawSources

# A column has high cardinality if its ratio of distinct values to rows exceeds this threshold.
UNIQUENESS_THRESHOLD = 0.8


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max as strings.

    Parquet is columnar, so a separate scan per column reads no data twice and lets partial
    aggregation shrink low-cardinality columns before the shuffle. On high-cardinality columns it
    would only fill each scan task's memory, so they are first repartitioned to bound task size.
    """
    num_partitions = estimate_task_count(df)
    high_cardinality_columns = (
        _find_high_cardinality_columns(df) if num_partitions else ()
    )

    def profile_column(name: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        column_df = df.select(F.col(name).alias("value"))
        if name in high_cardinality_columns:
            column_df = column_df.repartition(num_partitions, value)
        value_counts = column_df.groupBy(value).count()
        return value_counts.agg(
            zero_if_null(F.sum(frequency)).alias("row_count"),
            zero_if_null(F.sum(F.when(value.isNull(), frequency))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )

    return union_with_label(
        {name: profile_column(name) for name in df.columns}, "column_name"
    )


def _find_high_cardinality_columns(df: DataFrame) -> list[str]:
    """Find nearly unique columns. The approximate counts affect only the plan, not the results."""
    row_count, *distinct_counts = df.agg(
        F.count("*"), *map(F.approx_count_distinct, df.columns)
    ).first()
    return [
        name
        for name, count in zip(df.columns, distinct_counts)
        if count > UNIQUENESS_THRESHOLD * row_count
    ]


class Rule(NamedTuple):
    """A validation rule: rows matching ``applies`` must satisfy ``holds``."""

    applies: Column
    holds: Column


def accepted_values_rule(column: str, accepted_values: tuple[str, ...]) -> Rule:
    """Build a rule requiring a column's non-null values to be in ``accepted_values``."""
    return Rule(F.col(column).isNotNull(), F.col(column).isin(*accepted_values))


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Evaluate all of a table's rules in one pass. A null ``holds`` result counts as a failure."""
    result_structs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(rule.applies).alias("checked_rows"),
            F.count_if(rule.applies & ~rule.holds.eqNullSafe(True)).alias(
                "failed_rows"
            ),
        )
        for name, rule in rules.items()
    ]
    results_df = df.agg(F.array(*result_structs).alias("verdicts")).select(
        F.inline("verdicts")
    )
    return results_df.withColumn("passed", F.col("failed_rows") == 0)


def check_value_rules(raw: RawSources) -> DataFrame:
    """Evaluate the six documented accepted-values rules and two consistency rules."""
    open_date = F.col("open_date")
    transaction_rules = {
        "transaction_type": accepted_values_rule(
            "transaction_type", schemas.TRANSACTION_TYPES
        ),
        "channel": accepted_values_rule("channel", schemas.CHANNELS),
        "txn_after_opening": Rule(
            open_date.isNotNull(), F.col("txn_date") >= open_date
        ),
    }
    account_rules = {
        "account_type": accepted_values_rule("account_type", schemas.ACCOUNT_TYPES),
        "status": accepted_values_rule("status", schemas.ACCOUNT_STATUSES),
    }
    product_rules = {
        "product_category": accepted_values_rule(
            "product_category", schemas.PRODUCT_CATEGORIES
        )
    }
    transactions = lookup(
        raw.transactions, entities.accounts(raw), "account_id", "open_date"
    )
    tables_and_rules = [
        (raw.customers, {"segment": accepted_values_rule("segment", schemas.SEGMENTS)}),
        (raw.accounts, account_rules),
        (raw.products, product_rules),
        (transactions, transaction_rules),
        (
            raw.loans,
            {"default_needs_approval": Rule(F.col("defaulted"), F.col("approved"))},
        ),
    ]
    return union_all(apply_rules(df, rules) for df, rules in tables_and_rules)


def find_history_anomalies(customers: DataFrame) -> DataFrame:
    """Return the customers with zero-length, unchanged or back-dated versions."""
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    history_df = customers.select(
        "customer_id", *entities.RECORD_ORDER, *TRACKED_ATTRIBUTES
    )
    versions = entities.sort_customer_records(history_df).scan(
        next_date=lead_scan(F.col("record_date")),
        state_before=lag_scan(attributes),
        # Ties on date are sorted by posting time, so a following version that was posted earlier
        # must have a later date.
        earliest_later_posting=min_following_scan(F.col(POSTED_AT)),
    )
    anomalies = {
        "zero_length": F.col("next_date") == F.col("record_date"),
        "unchanged": F.col("state_before") == attributes,
        "back_dated": F.col("earliest_later_posting") < F.col(POSTED_AT),
    }
    return (
        versions.rows()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("versions"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in anomalies.items()
            ),
        )
        .where(F.greatest(*anomalies) > 0)
    )


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the missing values, distinct values and range of every raw column."""
    tables = RawSources.from_parquet(spark, source_dir).tables()
    profiles = {
        name: profile_columns(df.drop(POSTED_AT)) for name, df in tables.items()
    }
    return union_with_label(profiles, "table_name")


def dq_value_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows that violate an accepted-values or consistency rule."""
    return check_value_rules(RawSources.from_parquet(spark, source_dir))


def dq_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers with zero-length, unchanged or back-dated versions."""
    return find_history_anomalies(RawSources.from_parquet(spark, source_dir).customers)
