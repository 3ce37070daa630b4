"""Per-account outlier detection on amounts, using the median absolute deviation (MAD).

All medians are exact, and amounts stay in cents until the final projection.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import from_cents, to_cents
from starmart.operators.joins import skew_join
from starmart.operators.quantiles import lower_median
from starmart.plans import entities
from starmart.schemas import MONEY
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

# Maximum number of rows per account to sort in a single task.
ROWS_PER_TASK = 100_000

_ACCOUNT_KEY = ["account_id"]


@dataclass(frozen=True)
class OutlierRule:
    """Rule that flags amounts more than ``deviations`` MADs from the account's median."""

    deviations: int = 10
    min_amounts: int = 10

    def rejects(self, cents: Column) -> Column:
        """Return whether ``cents`` is an outlier. The row must include its account's statistics."""
        is_eligible = (F.col("amounts") >= self.min_amounts) & (F.col("deviation") > 0)
        # On integer overflow the threshold is null, which is safe: no deviation could exceed it.
        threshold = F.try_multiply("deviation", F.lit(self.deviations))
        return is_eligible & (_absolute_deviation(cents) > threshold)


def find_outliers(
    raw: RawSources,
    rule: OutlierRule = OutlierRule(),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the distinct booked transactions that ``rule`` flags as outliers.

    A typical account is sorted in a single task. The few with more than ``rows_per_task`` rows use
    distributed selection to compute the same statistics.
    """
    amounts = raw.transactions.dropna(subset="amount").select(
        "transaction_id", "account_id", to_cents("amount").alias("cents")
    )
    row_counts = (
        amounts.groupBy(_ACCOUNT_KEY).count().where(F.col("count") >= rule.min_amounts)
    )
    row_counts = materialize(
        row_counts.join(entities.get_account_ids(raw), _ACCOUNT_KEY), "account-sizes"
    )
    is_large = F.col("count") > rows_per_task

    def get_account_amounts(accounts: DataFrame) -> DataFrame:
        return skew_join(amounts, accounts, _ACCOUNT_KEY, "left_semi")

    outliers = _find_outliers_by_sorting(
        get_account_amounts(row_counts.where(~is_large)), rule
    )
    large_accounts = materialize(row_counts.where(is_large), "large-accounts")
    if not large_accounts.isEmpty():
        outliers = outliers.unionByName(
            _find_outliers_by_selection(get_account_amounts(large_accounts), rule)
        )
    return outliers.select(
        "transaction_id",
        "account_id",
        from_cents(F.col("cents")).cast(MONEY).alias("amount"),
        from_cents(F.col("median")).cast(MONEY).alias("median_amount"),
        from_cents(F.col("deviation")).alias("median_deviation"),
    )


def _find_outliers_by_sorting(transactions: DataFrame, rule: OutlierRule) -> DataFrame:
    def array_median(values: Column) -> Column:
        return F.get(F.sort_array(values), F.expr("CAST((amounts - 1) DIV 2 AS int)"))

    # Deduplication and grouping share one shuffle. The aggregation sorts by its first key, which
    # is much faster on a hash than on ids with a common prefix.
    sort_key = F.xxhash64(*_ACCOUNT_KEY).alias("sort_key")
    by_account = (
        transactions.repartition(*_ACCOUNT_KEY)
        .distinct()
        .groupBy(sort_key, *_ACCOUNT_KEY)
    )
    return (
        by_account.agg(
            F.collect_list(F.struct("transaction_id", "cents")).alias("rows")
        )
        .withColumn("amounts", F.size("rows"))
        .withColumn("median", array_median(F.col("rows.cents")))
        .withColumn(
            "deviation", array_median(F.transform("rows.cents", _absolute_deviation))
        )
        .select(
            "*",
            F.inline_outer(F.filter("rows", lambda row: rule.rejects(row["cents"]))),
        )
        .drop("sort_key", "rows")
        .dropna(subset="cents")
    )


def _find_outliers_by_selection(
    transactions: DataFrame, rule: OutlierRule
) -> DataFrame:
    def join_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
        return skew_join(df, materialize(stats, "account-figures"), _ACCOUNT_KEY)

    transactions = materialize(transactions.distinct(), "large-amounts")
    row_counts = transactions.groupBy(_ACCOUNT_KEY).agg(F.count("*").alias("amounts"))
    with_median = join_stats(
        transactions,
        lower_median(transactions, _ACCOUNT_KEY, "cents", "median").join(
            row_counts, _ACCOUNT_KEY
        ),
    )
    deviations = with_median.withColumn("distance", _absolute_deviation(F.col("cents")))
    with_mad = join_stats(
        with_median, lower_median(deviations, _ACCOUNT_KEY, "distance", "deviation")
    )
    return with_mad.where(rule.rejects(F.col("cents")))


def _absolute_deviation(cents: Column) -> Column:
    return F.abs(cents - F.col("median"))


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transactions whose amount is an outlier for their account."""
    return find_outliers(RawSources.from_parquet(spark, source_dir))
