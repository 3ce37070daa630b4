"""Revenue and workload by branch, region and channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_name, is_weekend
from starmart.functions.measures import money_or_zero, zero_if_null, sum_or_zero
from starmart.operators.joins import lookup, estimate_task_count
from starmart.plans import entities
from starmart.schemas import CHANNELS, MONEY_TOTAL, POSTED_AT
from starmart.sources.raw import RawSources


def build_branch_scorecard(raw: RawSources) -> DataFrame:
    """Build metrics for every branch and year, even with no activity. Revenue ties share a rank."""

    def group_by_branch_year(df: DataFrame, date_col: str):
        return df.groupBy("branch_id", F.year(date_col).alias("year"))

    revenue = group_by_branch_year(entities.booked(raw), "txn_date").agg(
        F.count("*").alias("txn_count"), F.sum("amount").alias("amount")
    )
    new_accounts = group_by_branch_year(entities.accounts(raw), "open_date").agg(
        F.count("*").alias("new_accounts")
    )
    loan_totals = group_by_branch_year(raw.loans, "app_date").agg(
        F.count("*").alias("applications"),
        F.sum(F.when(F.col("approved"), F.col("loan_amount"))).alias("approved_amount"),
    )
    years = entities.get_business_date_range(raw).select(
        F.sequence(F.year("first_day"), F.year("last_day"))
    )
    branches = (
        raw.branches.select("branch_id").distinct().withColumn("years", years.scalar())
    )
    branch_years = branches.select("branch_id", F.explode("years").alias("year"))
    for metrics in (revenue, new_accounts, loan_totals):
        branch_years = branch_years.join(metrics, ["branch_id", "year"], "left")

    amount = money_or_zero("amount")
    prev_year_amount = F.lag(amount).over(
        Window.partitionBy("branch_id").orderBy("year")
    )
    return branch_years.select(
        "branch_id",
        "year",
        zero_if_null("txn_count").alias("txn_count"),
        amount.alias("total_amount"),
        (amount - prev_year_amount).cast(MONEY_TOTAL).alias("amount_change"),
        F.rank()
        .over(Window.partitionBy("year").orderBy(amount.desc()))
        .alias("revenue_rank"),
        zero_if_null("new_accounts").alias("new_accounts"),
        zero_if_null("applications").alias("applications"),
        money_or_zero("approved_amount").alias("approved_amount"),
    )


def build_revenue_cube(raw: RawSources) -> DataFrame:
    """Build a cube of revenue and distinct accounts by province, product category and year.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. It distinguishes
    subtotals from groups with an unknown branch or product, whose dimension is also null.
    """
    dimensions = ["province", "product_category", "year"]
    transactions = lookup(
        raw.transactions, raw.branches.distinct(), "branch_id", "province"
    )
    transactions = lookup(
        transactions, raw.products.distinct(), "product_id", "product_category"
    )
    agg_exprs = [F.sum("txns").alias("txns"), F.sum("amount").alias("amount")]
    account_totals = (
        transactions.withColumns({"year": F.year("txn_date"), "txns": F.lit(1)})
        .groupBy("account_id", *dimensions)
        .agg(*agg_exprs)
    )
    account_ids = entities.get_account_ids(raw)
    if num_partitions := estimate_task_count(raw.transactions):
        account_totals, account_ids = (
            df.repartition(num_partitions, "account_id")
            for df in (account_totals, account_ids)
        )
    else:
        account_totals = account_totals.repartition("account_id")
    account_totals = account_totals.join(account_ids, "account_id")
    # A cube with a distinct count would shuffle every row eight times. With each account's few rows
    # in one partition, its subtotals need no shuffle, and each subtotal counts the account once.
    rolled_up = F.col("rolled_up")
    dimension_exprs = {
        dimension: F.when(F.bit_get(rolled_up, F.lit(bit)) == 0, F.col(dimension))
        for bit, dimension in enumerate(reversed(dimensions))
    }
    return (
        account_totals.withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
        )
        .withColumns(dimension_exprs)
        .groupBy("account_id", "rolled_up", *dimensions)
        .agg(*agg_exprs)
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("txns").alias("txn_count"),
            F.count("*").alias("accounts"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def compute_restatements(raw: RawSources) -> DataFrame:
    """Compute reported and restated totals for branch-months with postings after month end."""
    posting_date = F.col(POSTED_AT).cast("date")
    amount = F.col("amount")
    is_late = F.col("late")
    return (
        entities.booked(raw)
        .withColumn("late", posting_date > F.last_day("txn_date"))
        .groupBy(
            "branch_id",
            F.year("txn_date").alias("year"),
            F.month("txn_date").alias("month"),
        )
        .agg(
            F.count_if(~is_late).alias("reported_txns"),
            sum_or_zero(F.when(~is_late, amount)).alias("reported_amount"),
            F.count_if(is_late).alias("late_txns"),
            sum_or_zero(F.when(is_late, amount)).alias("late_amount"),
            sum_or_zero(amount).alias("restated_amount"),
            F.max(posting_date).alias("settled_on"),
        )
        .where(F.col("late_txns") > 0)
    )


def pivot_channels_by_weekday(raw: RawSources) -> DataFrame:
    """Count transactions by year and weekday, with one column per known channel plus "other"."""
    count_exprs = {
        channel: F.count_if(F.col("channel") == channel) for channel in CHANNELS
    }
    count_exprs["other"] = F.count("*") - F.count_if(F.col("channel").isin(*CHANNELS))
    return (
        entities.booked(raw)
        .groupBy(
            F.year("txn_date").alias("year"),
            day_name("txn_date").alias("day_of_week"),
            is_weekend("txn_date").alias("is_weekend"),
        )
        .agg(*(expr.alias(f"{channel}_txns") for channel, expr in count_exprs.items()))
    )


def branch_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare branches year by year on revenue, new accounts and lending."""
    return build_branch_scorecard(RawSources.from_parquet(spark, source_dir))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute revenue by province, product category and year, with all subtotals."""
    return build_revenue_cube(RawSources.from_parquet(spark, source_dir))


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how late-arriving transactions changed each branch's revenue after month-end close."""
    return compute_restatements(RawSources.from_parquet(spark, source_dir))


def channel_weekday_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate transactions by weekday and channel, for staffing and capacity planning."""
    return pivot_channels_by_weekday(RawSources.from_parquet(spark, source_dir))
