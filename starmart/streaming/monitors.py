"""Streaming data quality monitors for transactions and landing files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.csv_fields import field_count
from starmart.functions.text import is_missing
from starmart.operators.joins import flag_matched
from starmart.operators.tables import union_all
from starmart.schemas import FEEDS, LANDING_LINE, POSTED_AT
from starmart.scratch import materialize, scratch_path
from starmart.sources.keyed import KeyedTable
from starmart.sources.landing import HEADER_LINE
from starmart.sources.raw import RawSources
from starmart.sources.stored import partition_by_year
from starmart.streaming.job import StreamJob, build_transaction_sources
from starmart.streaming.state import RunningTotals, SeenTransactions

ORPHAN_ALERT_PERCENT = 1


class QualityAlerts(StreamJob):
    """Counts defects per posting day and flags days whose orphan rate exceeds the threshold."""

    SOURCES = build_transaction_sources(
        "transaction_id", "account_id", "txn_date", "amount"
    )
    MEASURES = ("received", "repeats", "orphans", "late_rows", "missing_amounts")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        master_data: RawSources,
        alert_percent: float = ORPHAN_ALERT_PERCENT,
    ):
        super().__init__(spark, base_dir)
        self.accounts = master_data.accounts
        self.alert_percent = alert_percent
        self.seen = SeenTransactions(spark, self.path("seen"))
        self.totals = RunningTotals(
            spark,
            self.path("quality_log"),
            keys={"posting_day": "date"},
            measures=dict.fromkeys(self.MEASURES, "bigint"),
            partitioning=partition_by_year("posting_day"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        posting_day = F.col(POSTED_AT).cast("date")
        # Count every row as a duplicate, then subtract one for each new transaction.
        batch_counts_df = (
            flag_matched(batch_df, self.accounts, "account_id", "known")
            .groupBy(posting_day.alias("posting_day"))
            .agg(
                F.count("*").alias("received"),
                F.count("*").alias("repeats"),
                F.count_if(~F.col("known")).alias("orphans"),
                F.count_if(F.col("txn_date") < posting_day).alias("late_rows"),
                F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
            )
        )
        adjustments = self.seen.admit(batch_df, batch_id).groupBy(
            posting_day.alias("posting_day")
        )
        adjustments = adjustments.agg((-F.count("*")).alias("repeats"))
        self.totals.add(
            union_all([batch_counts_df, adjustments], fill_columns=True), batch_id
        )

    def result(self) -> DataFrame:
        alert = F.col("orphans") * 100 > F.col("received") * self.alert_percent
        return self.totals.read().withColumn("alert", alert)


class FileRegistry(StreamJob):
    """Tracks header validity and counts of data, blank and ragged lines per landing file."""

    SOURCES = {"landing_lines": LANDING_LINE}
    LINE_COUNTS = ("data_lines", "blank_lines", "ragged_lines")
    COUNTS = ("good_headers", *LINE_COUNTS)

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        columns = {
            "feed": "string",
            "file_name": "string",
            **dict.fromkeys(self.COUNTS, "bigint"),
        }
        self.table = KeyedTable(spark, self.path("file_register"), columns, "file_name")

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        text = F.col("line_text")
        line_no = F.col("line_no")
        expected_header = _lookup_by_feed(
            {feed: ",".join(fields) for feed, fields in FEEDS.items()}
        )
        expected_field_count = _lookup_by_feed(
            {feed: len(fields) for feed, fields in FEEDS.items()}
        )
        is_valid_header = (line_no == HEADER_LINE) & (
            F.replace(text, F.lit('"')) == expected_header
        )
        is_data = (line_no > HEADER_LINE) & ~is_missing(text)
        return lines_df.where(F.col("feed").isin(*FEEDS)).select(
            "feed",
            "file_name",
            is_valid_header.alias("good_headers"),
            is_data.alias("data_lines"),
            ((line_no > HEADER_LINE) & is_missing(text)).alias("blank_lines"),
            (is_data & ~field_count(text).eqNullSafe(expected_field_count)).alias(
                "ragged_lines"
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = [F.count_if(name).alias(name) for name in self.COUNTS]
        counts_df = materialize(
            batch_df.groupBy("feed", "file_name").agg(*count_exprs), "line-counts"
        )
        by_file = (
            self.table.read(keys_of=counts_df)
            .unionByName(counts_df)
            .groupBy("feed", "file_name")
        )
        self.table.upsert(
            by_file.agg(*(F.sum(name).alias(name) for name in self.COUNTS)), batch_id
        )

    def result(self) -> DataFrame:
        header_ok = (F.col("good_headers") > 0).alias("header_ok")
        return self.table.read().select(
            "feed", "file_name", header_ok, *self.LINE_COUNTS
        )


def _lookup_by_feed(values: dict[str, str | int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed, value) for feed, value in values.items())
    )


def stream_quality_alerts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Monitor transaction stream quality per posting day and alert on high orphan rates."""
    raw = RawSources.from_parquet(spark, source_dir)
    job = QualityAlerts(spark, target_dir or scratch_path(spark, "quality-alerts"), raw)
    job.backfill(source_dir)
    return job.result()


def stream_landing_files(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Monitor the landing file stream for header drift and malformed lines."""
    job = FileRegistry(spark, target_dir or scratch_path(spark, "file-register"))
    job.backfill(source_dir)
    return job.result()
