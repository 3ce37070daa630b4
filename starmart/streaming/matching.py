"""Buffering and matching of transactions whose accounts arrive late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedup import first_per_key
from starmart.operators.joins import (
    is_broadcastable,
    keep_matched,
    lookup,
    flag_matched,
)
from starmart.schemas import POSTED_AT, RAW_TABLES, subset_schema
from starmart.scratch import materialize, scratch_path
from starmart.sources.stored import PartitionSpec, PartitionedTable, partition_by_month
from starmart.streaming.job import StreamJob

MAX_ACCOUNT_WAIT = timedelta(hours=168)
WAITING = "waiting"
MATCHED = "matched"
EXPIRED = "expired"

_ID_COLUMN = "transaction_id"
_TRANSACTION_SCHEMA = RAW_TABLES["raw_transactions"]
_POSTING_MONTH_SPEC = partition_by_month(POSTED_AT)
_MATCH_RESULT_SCHEMA = {
    "outcome": "string",
    "customer_id": "string",
    "wait_seconds": "bigint",
}
_ACCOUNT_SCHEMA = subset_schema(
    RAW_TABLES["raw_accounts"], "account_id", "customer_id", POSTED_AT
)


class LateAccountJoin(StreamJob):
    """Joins a stream of transactions with a stream of account rows.

    A transaction posted before its account is *waiting*. It becomes *matched* if the account is
    posted within ``max_wait``, and *expired* once event time passes that deadline. Each outcome
    has its own partitions in a single table, so state transitions are atomic.

    The streams may advance independently: whenever an account row arrives, that account's early
    transactions are re-evaluated. A batch reads only the months that it can affect, appends newly
    resolved rows, and rewrites a resolved month only if a match result in it has changed.
    """

    SOURCES = {"raw_transactions": _TRANSACTION_SCHEMA, "raw_accounts": _ACCOUNT_SCHEMA}
    READ_AHEAD = ("raw_accounts",)

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = MAX_ACCOUNT_WAIT
    ):
        super().__init__(spark, folder)
        self.patience = F.make_dt_interval(secs=F.lit(int(max_wait.total_seconds())))
        self.arrivals = PartitionedTable(
            spark, self.path("account_arrivals"), _ACCOUNT_SCHEMA
        )
        self.early = PartitionedTable(
            spark,
            self.path("early_transactions"),
            {**_TRANSACTION_SCHEMA, **_MATCH_RESULT_SCHEMA},
            PartitionSpec(
                "shelf", f"concat(outcome, '-', {_POSTING_MONTH_SPEC.expression})"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_account = F.col(_ID_COLUMN).isNull()
        self.arrivals.append(
            _get_earliest_account_rows(
                batch.where(is_account).select(*_ACCOUNT_SCHEMA)
            ),
            batch_id,
        )
        if self.early.has_load(batch_id):
            return

        candidates = self.early.read(self._within_reach(batch))
        existing = flag_matched(
            candidates, self.arrivals.read_last_load(), "account_id", "news"
        )
        needs_recheck = F.col("news") | (F.col("outcome") == WAITING)
        to_recheck = existing.where(needs_recheck).drop("news")
        resolved = existing.where(~needs_recheck)
        transactions = batch.where(~is_account).select(*_TRANSACTION_SCHEMA)
        pending = transactions.union(to_recheck.select(*_TRANSACTION_SCHEMA))
        classified = self._judge(pending, now=batch.agg(F.max(POSTED_AT)).scalar())
        updates = materialize(
            classified.join(resolved, _ID_COLUMN, "left_anti"), "verdicts"
        )
        self.early.revise(to_recheck, updates, _ID_COLUMN, batch_id)

    def _within_reach(self, batch: DataFrame) -> list[str]:
        """List partitions with waiting rows, possible duplicates or rows an account may match.

        An account row can't affect transactions whose deadline passed before it was posted.
        """
        if not self.early.folders():
            return []
        is_account = F.col(_ID_COLUMN).isNull()
        posted_at = F.col(POSTED_AT)
        lower_bound = F.when(is_account, posted_at - self.patience).otherwise(posted_at)
        by_month = batch.withColumn(POSTED_AT, lower_bound).groupBy(
            _POSTING_MONTH_SPEC.value
        )
        month_ranges = by_month.agg(F.bool_or(is_account)).collect()

        def is_affected(partition: str) -> bool:
            month = int(partition.partition("-")[2])
            return any(
                month == start or (open_ended and month > start)
                for start, open_ended in month_ranges
            )

        return [*self._shelves(WAITING), *filter(is_affected, self.early.folders())]

    def _judge(self, transactions: DataFrame, now: Column) -> DataFrame:
        """Return the distinct transactions that precede their account, with their outcomes.

        Accounts that arrived after their first transaction are identified first. As long as they
        are few enough to broadcast, only the early transactions are shuffled.
        """
        accounts = self.arrivals.read()
        if is_broadcastable(transactions):
            accounts = keep_matched(accounts, transactions, "account_id")
        accounts = _get_earliest_account_rows(accounts).withColumnRenamed(
            POSTED_AT, "arrived"
        )
        posted_at = F.col(POSTED_AT)
        arrived_at = F.col("arrived")
        is_early = arrived_at.isNull() | (arrived_at > posted_at)
        first_txn_times = transactions.groupBy("account_id").agg(
            F.min(posted_at).alias(POSTED_AT)
        )
        late_accounts = (
            first_txn_times.join(accounts, "account_id", "left")
            .where(is_early)
            .drop(POSTED_AT)
        )
        late_accounts = materialize(late_accounts, "late-accounts").withColumn(
            "late", F.lit(True)
        )
        deadline = posted_at + self.patience
        is_matched = arrived_at <= deadline
        outcome = (
            F.when(is_matched, MATCHED)
            .when(arrived_at.isNull() & (now <= deadline), WAITING)
            .otherwise(EXPIRED)
        )
        return (
            lookup(
                transactions,
                late_accounts,
                "account_id",
                "customer_id",
                "arrived",
                "late",
            )
            .where((F.col("late") | F.col("account_id").isNull()) & is_early)
            .distinct()
            .select(
                *_TRANSACTION_SCHEMA,
                outcome.alias("outcome"),
                F.when(is_matched, F.col("customer_id")).alias("customer_id"),
                F.when(is_matched, (arrived_at - posted_at).cast("bigint")).alias(
                    "wait_seconds"
                ),
            )
        )

    def expire_waiting(self) -> None:
        """Mark all waiting transactions as expired. Call this after the streams have ended."""
        if partitions := self._shelves(WAITING):
            expired = self.early.read(partitions).withColumn("outcome", F.lit(EXPIRED))
            self.early.replace(expired, None, partitions)

    def with_outcome(self, outcome: str) -> DataFrame:
        """Return the full transaction rows for an outcome: waiting, matched or expired."""
        return self.early.read(self._shelves(outcome))

    def _shelves(self, outcome: str) -> list[str]:
        return [
            partition
            for partition in self.early.folders()
            if partition.startswith(outcome)
        ]

    def result(self) -> DataFrame:
        return self.early.read().select(_ID_COLUMN, "account_id", *_MATCH_RESULT_SCHEMA)


def _get_earliest_account_rows(account_rows: DataFrame) -> DataFrame:
    return first_per_key(account_rows, ["account_id"], [POSTED_AT])


def stream_late_account_match(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Buffer early transactions and match them if their account arrives within a week."""
    job = LateAccountJoin(spark, target_dir or scratch_path(spark, "late-accounts"))
    job.backfill(source_dir)
    job.expire_waiting()
    return job.result()
