"""Point-in-time and change analytics over the customer version history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_start, start_of
from starmart.operators.calendar import compute_monthly_running_totals
from starmart.operators.dedup import last_per_key
from starmart.operators.history import join_as_of, drop_unchanged_records
from starmart.operators.joins import skew_join, sample_for_skew
from starmart.operators.ordering import lag_scan
from starmart.plans import entities
from starmart.plans.entities import RECORD_ORDER
from starmart.schemas import POSTED_AT
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

PREVIOUS_REFRESH = date(2025, 1, 1)
FEED_ATTRIBUTES = ("segment", "city", "province")


def join_customer_history(raw: RawSources) -> DataFrame:
    """Join each distinct booked transaction to its customer's segment and province as of its date."""
    transactions = raw.transactions.select("transaction_id", "account_id", "txn_date")
    owners = materialize(entities.get_account_owners(raw), "owners")
    txn_sample = sample_for_skew(transactions)
    customer_txns = skew_join(
        transactions.distinct(), owners, "account_id", sample=txn_sample
    )
    joined_sample = materialize(
        skew_join(txn_sample, owners, "account_id", sample=txn_sample), "sample"
    )
    records = raw.customers.select("customer_id", *RECORD_ORDER, "segment", "province")
    return join_as_of(
        customer_txns, records, "customer_id", "txn_date", RECORD_ORDER, joined_sample
    ).select(
        "transaction_id",
        "txn_date",
        "customer_id",
        F.col("then.record_date").alias("effective_date"),
        F.col("then.segment").alias("segment_then"),
        F.col("then.province").alias("province_then"),
        F.col("now.segment").alias("segment_now"),
    )


def get_changes_since(records: DataFrame, refresh_date: date) -> DataFrame:
    """Return customers who were added or whose current values changed since ``refresh_date``.

    Both snapshots come from one aggregation: records posted since the refresh get a null sort key
    for the old snapshot, so ``max_by`` ignores them.
    """
    attributes = F.struct(*FEED_ATTRIBUTES)
    sort_key = F.struct(*RECORD_ORDER)
    old_sort_key = F.when(F.col(POSTED_AT) < start_of(refresh_date), sort_key)
    old, new = F.col("old"), F.col("new")
    return (
        entities.fill_missing_city(records)
        .groupBy("customer_id")
        .agg(
            F.max_by(attributes, old_sort_key).alias("old"),
            F.max_by(attributes, sort_key).alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            "customer_id",
            F.when(old.isNull(), "added").otherwise("changed").alias("change_type"),
            *(
                F.col(snapshot)[name].alias(f"{snapshot}_{name}")
                for name in FEED_ATTRIBUTES
                for snapshot in ("old", "new")
            ),
        )
    )


def count_customers_at_month_end(records: DataFrame) -> DataFrame:
    """Count customers by segment and province at each month end.

    A customer's last record in a month emits a +1 delta for its group, and a -1 in the month of
    their next record. The cost therefore scales with the record count, not customers times months.
    """
    group_cols = ["segment", "province"]
    records_with_month = records.withColumn("month", month_index("record_date"))
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    deltas = (
        last_per_key(records_with_month, ["customer_id", "month"], RECORD_ORDER)
        .withColumn("left_in", F.lead("month").over(customer_window))
        .selectExpr(
            *group_cols, "stack(2, month, 1, left_in, -1) AS (month, customers)"
        )
        .dropna(subset="month")
    )
    totals = compute_monthly_running_totals(
        deltas,
        group_cols,
        ["customers"],
        records_with_month.agg(F.max("month")).scalar(),
    )
    month_end = F.last_day(month_start(F.col("month"))).alias("month_end")
    return totals.where(F.col("customers") > 0).select(
        month_end, *group_cols, "customers"
    )


def aggregate_segment_transitions(records: DataFrame) -> DataFrame:
    """Count segment transitions per year, with the average days spent in the previous segment."""
    history = entities.sort_customer_records(
        records.select("customer_id", *RECORD_ORDER, "segment")
    )
    segment_periods = drop_unchanged_records(history, ["segment"]).scan(
        since=lag_scan(F.col("record_date"))
    )
    return (
        segment_periods.rows()
        .where(F.col("before").isNotNull())
        .groupBy(
            F.year("record_date").alias("year"),
            F.col("before.segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(F.datediff("record_date", "since")).alias("avg_days_before"),
        )
    )


def fact_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each transaction with point-in-time customer attributes and the current segment."""
    return join_customer_history(RawSources.from_parquet(spark, source_dir))


def customer_snapshot_diff(
    spark: SparkSession, source_dir: str, refresh_date: date = PREVIOUS_REFRESH
) -> DataFrame:
    """Build a downstream change feed of customers added or updated since an earlier refresh."""
    return get_changes_since(
        RawSources.from_parquet(spark, source_dir).customers, refresh_date
    )


def customers_at_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by their segment and province as of each month end."""
    return count_customers_at_month_end(
        RawSources.from_parquet(spark, source_dir).customers
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly segment transitions and the average time spent in the previous segment."""
    return aggregate_segment_transitions(
        RawSources.from_parquet(spark, source_dir).customers
    )
