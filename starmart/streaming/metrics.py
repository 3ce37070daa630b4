"""Business metrics updated incrementally from the transaction stream, including late data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import money_or_zero, percent
from starmart.operators.joins import skew_join
from starmart.plans import entities
from starmart.plans.entities import CHURN_DAYS
from starmart.plans.star import VirtualStarSchema
from starmart.reports.kpis import revenue_by_month
from starmart.schemas import MONEY_TOTAL, POSTED_AT, RAW_TABLES
from starmart.scratch import materialize, scratch_path
from starmart.session import run_concurrently
from starmart.sources.keyed import KeyedTable
from starmart.sources.raw import RawSources
from starmart.sources.stored import PartitionSpec, PartitionedTable, partition_by_year
from starmart.streaming.job import StreamJob, build_transaction_sources
from starmart.streaming.state import RunningTotals, SeenTransactions

FRAUD_WINDOW_DAYS = 7
MAX_LATE_DAYS = 30


class MonthlyRevenue(StreamJob):
    """Computes the monthly revenue KPI for each batch and adds it to the running totals."""

    SOURCES = build_transaction_sources(
        "account_id", "branch_id", "product_id", "txn_date", "amount"
    )

    def __init__(self, spark: SparkSession, folder: str, master_data: RawSources):
        super().__init__(spark, folder)
        self.masters = master_data
        self.totals = RunningTotals(
            spark,
            self.path("monthly_revenue"),
            keys={
                "branch_name": "string",
                "product_name": "string",
                "year": "int",
                "month": "int",
            },
            measures={"txn_count": "bigint", "total_amount": MONEY_TOTAL},
            partitioning=PartitionSpec("calendar_year", "year"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        star = VirtualStarSchema(self.masters.replacing(raw_transactions=batch))
        self.totals.add(revenue_by_month(star), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class FraudWindows(StreamJob):
    """Counts total and fraud-flagged transactions per channel in windows that slide by one day.

    Rows posted more than ``max_late_days`` after their transaction date go to the ``too_late``
    table instead. Unlike a watermark, this depends only on the row, not on batch boundaries.
    """

    SOURCES = {"raw_transactions": RAW_TABLES["raw_transactions"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = FRAUD_WINDOW_DAYS,
        max_late_days: int = MAX_LATE_DAYS,
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.max_late_days = max_late_days
        detail_columns = ["txn_date", "channel", "is_fraud_flag"]
        self.seen = SeenTransactions(spark, self.path("seen"), *detail_columns)
        raw_columns = RAW_TABLES["raw_transactions"]
        self.too_late = PartitionedTable(
            spark, self.path("too_late"), raw_columns, partition_by_year(POSTED_AT)
        )
        self.totals = RunningTotals(
            spark,
            self.path("fraud_windows"),
            keys={"window_start": "date", "channel": "string"},
            measures={"total_txns": "bigint", "flagged_txns": "bigint"},
            partitioning=partition_by_year("window_start"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = (
            F.datediff(F.col(POSTED_AT).cast("date"), "txn_date") > self.max_late_days
        )
        quarantine_late = partial(
            self.too_late.insert_new, batch.where(is_late), "transaction_id", batch_id
        )
        count_on_time = partial(self._count, batch.where(~is_late), batch_id)
        run_concurrently(self.spark, {"late": quarantine_late, "timely": count_on_time})

    def _count(self, on_time_txns: DataFrame, batch_id: int) -> None:
        window_starts = F.sequence(
            F.date_sub("txn_date", self.window_days - 1), "txn_date"
        )
        # Pre-aggregate by day so that only daily totals are exploded across windows.
        flagged_count = F.count_if("is_fraud_flag").alias("flagged_txns")
        grouped = self.seen.admit(on_time_txns, batch_id).groupBy("txn_date", "channel")
        daily_totals = grouped.agg(F.count("*").alias("total_txns"), flagged_count)
        self.totals.add(
            daily_totals.withColumn("window_start", F.explode(window_starts)), batch_id
        )

    def result(self) -> DataFrame:
        fraud_rate = percent(F.col("flagged_txns"), F.col("total_txns"), places=3)
        return self.totals.read().withColumn("fraud_rate_pct", fraud_rate)


class ActivitySessions(StreamJob):
    """Sessionizes each customer's activity. A late row may extend a session or merge two."""

    SOURCES = build_transaction_sources("account_id", "txn_date", "amount")
    COLUMNS = {
        "customer_id": "string",
        "first_date": "date",
        "last_date": "date",
        "txn_count": "bigint",
        "net_amount": MONEY_TOTAL,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master_data: RawSources,
        max_gap_days: int = CHURN_DAYS,
    ):
        super().__init__(spark, folder)
        self.max_gap_days = max_gap_days
        self.owners = materialize(
            entities.get_customer_accounts(master_data).drop("segment"), "owners"
        )
        self.table = KeyedTable(spark, self.path("spells"), self.COLUMNS, "customer_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # No gap within a bucket can exceed max_gap_days, so each bucket belongs to one session.
        date_bucket = F.floor(F.unix_date("txn_date") / (self.max_gap_days + 1)).alias(
            "stretch"
        )
        partial_sessions = (
            skew_join(batch, self.owners, "account_id")
            .groupBy("customer_id", date_bucket)
            .agg(
                F.min("txn_date").alias("first_date"),
                F.max("txn_date").alias("last_date"),
                F.count("*").alias("txn_count"),
                money_or_zero(F.sum("amount")).alias("net_amount"),
            )
        )
        partial_sessions = materialize(partial_sessions.drop("stretch"), "pieces")
        existing = self.table.read(keys_of=partial_sessions)
        self.table.upsert(
            self._join_up(existing.unionByName(partial_sessions)), batch_id
        )

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("first_date", "last_date")
        prev_max_date = F.max("last_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "opens", F.datediff("first_date", prev_max_date) > self.max_gap_days
            )
            .withColumn("spell", F.count_if("opens").over(window))
            .groupBy("customer_id", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("txn_count").alias("txn_count"),
                F.sum("net_amount").alias("net_amount"),
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly revenue by branch and product from the transaction stream."""
    raw = RawSources.from_parquet(spark, source_dir)
    job = MonthlyRevenue(
        spark, target_dir or scratch_path(spark, "monthly-revenue"), raw
    )
    job.backfill(source_dir)
    return job.result()


def stream_fraud_windows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Track each channel's fraud rate over sliding seven-day windows of the transaction stream."""
    job = FraudWindows(spark, target_dir or scratch_path(spark, "fraud-windows"))
    job.backfill(source_dir)
    return job.result()


def stream_activity_spells(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Track each customer's activity sessions in the stream to detect churn and reactivation."""
    raw = RawSources.from_parquet(spark, source_dir)
    job = ActivitySessions(
        spark, target_dir or scratch_path(spark, "activity-spells"), raw
    )
    job.backfill(source_dir)
    return job.result()
