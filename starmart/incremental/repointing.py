"""Update fact table foreign keys to reference each customer's current SCD Type 2 version."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.dimensions import CustomerDimension
from starmart.incremental.loads import QUARTER_STARTS, build_load_windows
from starmart.operators.joins import (
    skew_join,
    estimate_size_bytes,
    is_broadcastable,
    lookup,
)
from starmart.operators.tables import union_with_label
from starmart.plans import entities
from starmart.schemas import LOAN_APPLICATION, TRANSACTION, Columns
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources import files
from starmart.sources.raw import RawSources
from starmart.sources.stored import PartitionSpec, PartitionedTable, partition_by_month

_FACTS = {
    "fact_transactions": (TRANSACTION, "txn_date"),
    "fact_loan_applications": (LOAN_APPLICATION, "app_date"),
}

# Pending key updates are compacted into the fact table once they exceed this fraction of its size.
FOLD_SHARE = 0.1

_PENDING, _FOLDED = "pending", "folded"
_STATE_PARTITIONING = PartitionSpec("layer", "state", mixed=False)


class CustomerFact:
    """A fact table with a ``customer_sk`` and a merge-on-read journal of updates to that key.

    A load's customers have rows in nearly every file, so updating the key in place would rewrite
    the whole table. Instead, loads append updates to the journal and reads apply the pending ones.
    """

    JOURNAL = {
        "load_no": "int",
        "month": "string",
        "customer_id": "string",
        "old_sk": "bigint",
        "new_sk": "bigint",
        "rows": "bigint",
        "state": "string",
    }

    def __init__(
        self, spark: SparkSession, folder: str, columns: Columns, date_column: str
    ):
        fact_schema = {**columns, "customer_id": "string", "customer_sk": "bigint"}
        self.table = PartitionedTable(
            spark,
            files.join(folder, "rows"),
            fact_schema,
            partition_by_month(date_column),
        )
        self.journal = PartitionedTable(
            spark, files.join(folder, "journal"), self.JOURNAL, _STATE_PARTITIONING
        )

    def append(
        self, rows: DataFrame, current_versions_df: DataFrame, load_no: int
    ) -> None:
        """Append rows with the current ``customer_sk`` for their ``customer_id``, if any."""
        self.table.append(
            lookup(rows, current_versions_df, "customer_id", "customer_sk"), load_no
        )

    def append_booked(
        self,
        rows: DataFrame,
        accounts: DataFrame,
        current_versions_df: DataFrame,
        load_no: int,
    ) -> None:
        """Append the rows that match ``accounts``, taking ``customer_id`` from the account.

        Customer versions are joined to the accounts first, so the fact rows are shuffled only once.
        """
        keyed_accounts_df = lookup(
            accounts, current_versions_df, "customer_id", "customer_sk"
        )
        shuffled = not (is_broadcastable(rows) or is_broadcastable(keyed_accounts_df))
        self.table.append(
            skew_join(rows, keyed_accounts_df, "account_id"), load_no, shuffled
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the fact table, or only the given months, with pending key updates applied."""
        fact_df = self.table.read(months)
        joined_df = lookup(fact_df, self._pending_moves(), "customer_id", "moved_to")
        current_key = F.coalesce("moved_to", "customer_sk")
        return joined_df.withColumn("customer_sk", current_key).select(*fact_df.columns)

    def repoint(self, new_versions_df: DataFrame, load_no: int) -> None:
        """Record ``customer_sk`` updates for the customers that have a new current version.

        Scans three columns of the fact table and writes one journal row per customer and month.
        """
        if self.journal.has_load(load_no):
            return
        new_keys_df = new_versions_df.select(
            "customer_id", F.col("customer_sk").alias("new_sk")
        )
        month = self.table.partitioning.value.alias("month")
        updates_df = (
            skew_join(self.table.read(), new_keys_df, "customer_id")
            .groupBy(month, "customer_id", "customer_sk", "new_sk")
            .agg(F.count("*").alias("rows"))
            .join(self._pending_moves(), "customer_id", "left")
            .withColumn("old_sk", F.coalesce("moved_to", "customer_sk"))
            .where(~F.col("old_sk").eqNullSafe(F.col("new_sk")))
            .withColumns({"load_no": F.lit(load_no), "state": F.lit(_PENDING)})
        )
        self.journal.append(updates_df, load_no)
        pending_df = self.journal.read([_PENDING])
        if estimate_size_bytes(pending_df) > FOLD_SHARE * estimate_size_bytes(
            self.table.read()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending key updates into their month partitions. Updates are idempotent."""
        pending_df = self.journal.read([_PENDING])
        if months := [
            row.month for row in pending_df.select("month").distinct().collect()
        ]:
            self.table.replace(self.read(months), None, months)
            self.journal.replace(
                pending_df.withColumn("state", F.lit(_FOLDED)), None, [_PENDING]
            )

    def _pending_moves(self) -> DataFrame:
        updates_by_customer = self.journal.read([_PENDING]).groupBy("customer_id")
        return updates_by_customer.agg(F.max_by("new_sk", "load_no").alias("moved_to"))

    def changes(self, dim_customer: DataFrame) -> DataFrame:
        """Summarise the journal by customer and key update, with old and new effective dates."""
        effective_dates_df = dim_customer.select("customer_sk", "effective_date")
        updates = self.journal.read().groupBy("customer_id", "old_sk", "new_sk")
        updates = updates.agg(F.sum("rows").alias("updated_rows"))
        for prefix in ("old", "new"):
            key_column = f"{prefix}_sk"
            date_column = f"{prefix}_effective_date"
            updates = lookup(
                updates,
                effective_dates_df.toDF(key_column, date_column),
                key_column,
                date_column,
            )
        return updates.select(
            "customer_id", "old_effective_date", "new_effective_date", "updated_rows"
        )


def fact_customer_repoint(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = QUARTER_STARTS[-1],
) -> DataFrame:
    """Load both fact tables with customer keys as of a cutoff, then apply later key changes."""
    raw = RawSources.from_parquet(spark, source_dir)
    target_dir = target_dir or scratch_path(spark, "repointed")
    owners_df = entities.accounts(raw).select("account_id", "customer_id")
    facts = {
        name: CustomerFact(spark, files.join(target_dir, name), columns, date_column)
        for name, (columns, date_column) in _FACTS.items()
    }
    dimension = CustomerDimension(spark, files.join(target_dir, "dim_customer"))
    initial_load, update_load = build_load_windows([cutoff])

    dimension.merge(initial_load.of(raw.customers), initial_load.number)
    current_versions_df = dimension.read().where("is_current")
    append_steps = {
        "transactions": partial(
            facts["fact_transactions"].append_booked, raw.transactions, owners_df
        ),
        "loans": partial(facts["fact_loan_applications"].append, raw.loans),
    }
    map_concurrently(
        spark,
        lambda name: append_steps[name](current_versions_df, initial_load.number),
        append_steps,
    )

    dimension.merge(update_load.of(raw.customers), update_load.number)
    new_versions_df = dimension.read().where(
        F.col("is_current") & (F.col("load_no") == update_load.number)
    )
    new_versions_df = materialize(
        new_versions_df.select("customer_id", "customer_sk"), "new-versions"
    )
    map_concurrently(
        spark,
        lambda name: facts[name].repoint(new_versions_df, update_load.number),
        facts,
    )
    changes = {name: fact.changes(dimension.read()) for name, fact in facts.items()}
    return union_with_label(changes, "fact_name")
