"""Ingest delivered CSV files into the warehouse, with a receipt that reconciles every line.

A line's ``outcome`` is the first that applies:

* 'header': its file has no readable header listing each of the feed's columns exactly once.
* 'malformed': bad quoting, the wrong field count, a type mismatch, or a missing id or date.
* 'repeat': duplicates a raw table row or an earlier line, by id or, for customers, by all values.
* 'quarantined': a transaction with an unknown account.
* 'loaded'.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.joins import keep_orphans, lookup, flag_matched
from starmart.operators.ordering import add_row_number
from starmart.operators.tables import union_all
from starmart.plans import facts
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FEEDS, LANDING_LINE, POSTED_AT, TRANSACTION
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources.landing import parse_by_header, read_landing_lines
from starmart.sources.raw import RawSources, add_microseconds

ACCEPTED_OUTCOMES = ("loaded", "quarantined")

# Required (non-null) columns and deduplication keys for each feed.
_REQUIRED_COLUMNS = {
    "transactions": ("transaction_id", "txn_date"),
    "customers": ("customer_id", "record_date"),
    "loan_applications": ("application_id", "app_date"),
}
_DEDUP_KEYS = {
    "transactions": ("transaction_id",),
    "customers": tuple(FEEDS["customers"]),
    "loan_applications": ("application_id",),
}


def classify_lines(lines: DataFrame, raw: RawSources, feed: str) -> DataFrame:
    """Parse a feed's data lines and assign each an ``outcome``. Only rejected lines keep raw text."""
    parsed_df = materialize(
        parse_by_header(lines, feed, _REQUIRED_COLUMNS[feed]), "parsed"
    )
    dedup_key = F.struct(*_DEDUP_KEYS[feed]).alias("identity")
    valid_df = parsed_df.where(F.col("problem").isNull()).select("*", dedup_key)

    key_dfs = valid_df.select("identity", "line_id"), raw.table(f"raw_{feed}").select(
        dedup_key
    )
    first_line = F.when(F.every(F.col("line_id").isNotNull()), F.min("line_id"))
    first_lines_df = (
        union_all(key_dfs, fill_columns=True)
        .groupBy("identity")
        .agg(first_line.alias("first"))
    )
    classified_df = lookup(
        valid_df, first_lines_df.dropna(subset="first"), "identity", "first"
    )
    outcome = F.when(~F.col("first").eqNullSafe(F.col("line_id")), "repeat")
    if feed == "transactions":
        classified_df = flag_matched(classified_df, raw.accounts, "account_id", "known")
        outcome = outcome.when(~F.col("known"), "quarantined")

    classified_df = classified_df.withColumn(
        "problem", outcome.otherwise("loaded")
    ).select(*parsed_df.columns)
    all_lines = classified_df.union(
        parsed_df.dropna(subset="problem")
    ).withColumnRenamed("problem", "outcome")
    rejected_text = F.when(
        ~F.col("outcome").isin(*ACCEPTED_OUTCOMES), F.col("line_text")
    )
    return materialize(all_lines.withColumn("line_text", rejected_text), "judged")


def append_deliveries(
    raw: RawSources, classified_feeds: Mapping[str, DataFrame]
) -> RawSources:
    """Append accepted lines to the sources, timestamping new customer records last, in line order."""
    accepted = {
        feed: df.where(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        for feed, df in classified_feeds.items()
    }
    max_posted_at = raw.customers.agg(F.max(POSTED_AT)).first()[0] or datetime(
        1970, 1, 1
    )
    numbered_df = add_row_number(accepted["customers"], ["line_id"], "tick")
    accepted["customers"] = numbered_df.withColumn(
        POSTED_AT, add_microseconds(max_posted_at, "tick")
    )

    def append_accepted(feed: str) -> DataFrame:
        table = raw.table(f"raw_{feed}")
        return union_all([table, accepted[feed]], fill_columns=True).select(
            *table.columns
        )

    return raw.replacing(
        **{f"raw_{feed}": append_accepted(feed) for feed in classified_feeds}
    )


def load_deliveries(
    raw: RawSources, lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the warehouse from the sources and delivered lines, and return the receipt.

    Quarantined transactions, rejected lines and the receipt are written in the same load.
    """
    classified_feeds = map_concurrently(
        warehouse.spark, lambda feed: classify_lines(lines, raw, feed), FEEDS
    )
    sources = append_deliveries(raw, classified_feeds)
    tables = facts.build_tables(warehouse.spark, sources)
    transactions = sources.transactions.select(*TRANSACTION)
    quarantined_df = keep_orphans(transactions, tables["dim_account"], "account_id")
    all_lines = union_all(classified_feeds.values(), fill_columns=True)
    rejected_df = all_lines.where(~F.col("outcome").isin(*ACCEPTED_OUTCOMES)).select(
        *LANDING_LINE, "outcome"
    )
    receipt = all_lines.groupBy("feed", "file_name", "outcome").agg(
        F.count("*").alias("line_count"),
        total(F.coalesce("amount", "loan_amount")).alias("total_amount"),
    )
    side_tables = {
        "quarantine_transactions": lambda _: quarantined_df,
        "refused_lines": lambda _: rejected_df,
        "delivery_receipt": lambda _: receipt,
    }
    warehouse.load(tables, side_tables)
    return warehouse.sql("SELECT * FROM delivery_receipt")


def load_delivered_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Ingest delivered files into the warehouse exactly once, and reconcile every line."""
    warehouse = Warehouse(
        spark, target_dir or scratch_path(spark, "warehouse"), database
    )
    raw = RawSources.from_parquet(spark, source_dir)
    return load_deliveries(raw, read_landing_lines(spark, source_dir), warehouse)
