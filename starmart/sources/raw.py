"""Readers for the bank's six raw extracts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.ordering import add_row_number
from starmart.schemas import POSTED_AT, RAW_TABLES
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources import files
from starmart.sources.csv import read_csv, read_header, read_table_csv, write_csv
from starmart.sources.csv_records import FILE_POSITION
from starmart.sources.parquet import read_source

_EPOCH = datetime(1970, 1, 1)
# Tables where row order affects deduplication or key assignment. Facts are order-independent.
_ORDER_SENSITIVE_TABLES = (
    "raw_branches",
    "raw_products",
    "raw_customers",
    "raw_accounts",
)


class RawSources:
    """The raw tables, loaded lazily so that a job requires only those it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> RawSources:
        """Create sources from DataFrames keyed by table name, such as ``raw_accounts``."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> RawSources:
        """Create sources from Parquet tables named like ``raw_accounts.parquet``."""
        return cls(lambda name: read_source(spark, folder, name, RAW_TABLES[name]))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str, **options) -> RawSources:
        """Sources stored as ``raw_accounts``, ``raw_accounts.csv`` or ``accounts.csv``.

        Each is a headed file or a folder of them. Without a ``posted_at`` column, the rows of the
        master tables count as posted in file order. The options are those of ``read_csv``.
        """
        return cls(partial(_open_csv, spark, folder, **options))

    def replacing(self, **overrides: DataFrame) -> RawSources:
        """Return a copy with the given tables overridden, e.g. with a single year or batch."""
        return RawSources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables keyed by name."""
        return {name: self.table(name) for name in RAW_TABLES}

    def export_csv(self, folder: str, compressed: bool = False) -> None:
        """Write all six tables in the layout that ``from_csv`` reads."""

        def export_table(name: str) -> None:
            write_csv(self.table(name), files.join(folder, name), compressed=compressed)

        map_concurrently(self.branches.sparkSession, export_table, RAW_TABLES)

    @property
    def branches(self) -> DataFrame:
        return self.table("raw_branches")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("raw_accounts")

    @property
    def transactions(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def loans(self) -> DataFrame:
        return self.table("raw_loan_applications")


def add_microseconds(start: datetime, offset_expr: str) -> Column:
    """Add ``offset_expr`` microseconds to ``start``, to derive a posting time from row order."""
    return F.expr(f"timestamp_ntz '{start}' + {offset_expr} * INTERVAL 1 MICROSECOND")


def _find_csv(spark: SparkSession, folder: str, name: str) -> str:
    candidates = (name, f"{name}.csv", f"{name.removeprefix('raw_')}.csv")
    for candidate in candidates:
        if files.exists(spark, files.join(folder, candidate)):
            return files.join(folder, candidate)
    raise FileNotFoundError(f"{folder} holds none of {', '.join(candidates)}")


def _open_csv(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Read a raw table from CSV, generating ``posted_at`` if the extract lacks it.

    Branches and products never have a posting time, so the accounts header is checked instead.
    """
    path = _find_csv(spark, folder, name)
    columns = RAW_TABLES[name]
    header_path = (
        path if POSTED_AT in columns else _find_csv(spark, folder, "raw_accounts")
    )
    if POSTED_AT in map(str.lower, read_header(spark, header_path)):
        return read_table_csv(spark, path, columns, **options)
    csv_columns = {
        column: dtype for column, dtype in columns.items() if column != POSTED_AT
    }
    if name in _ORDER_SENSITIVE_TABLES:
        return _add_posted_at_by_position(
            read_table_csv(spark, path, csv_columns, placed=True, **options)
        )
    df = read_table_csv(spark, path, csv_columns, **options)
    return df.withColumn(POSTED_AT, add_microseconds(_EPOCH, "0"))


def _add_posted_at_by_position(df: DataFrame) -> DataFrame:
    """Assign posting times one microsecond apart in ``FILE_POSITION`` order.

    Duplicate rows share the timestamp of their first occurrence.
    """
    records = df.select(
        F.struct(*df.drop(FILE_POSITION).columns).alias("record"), FILE_POSITION
    )
    records = materialize(records, "records")
    first_occurrences = add_row_number(
        records.groupBy("record").agg(F.min(FILE_POSITION).alias(FILE_POSITION)),
        [FILE_POSITION],
        "tick",
    )
    numbered = lookup(records.select("record"), first_occurrences, "record", "tick")
    return numbered.select(
        "record.*", add_microseconds(_EPOCH, "tick").alias(POSTED_AT)
    )


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip the raw customers through CSV to show that special characters are preserved.

    The export runs twice to the same path to show that a rerun creates no duplicates.
    """
    customers = RawSources.from_parquet(spark, source_dir).customers
    path = scratch_path(spark, "customers-csv")
    write_csv(customers, path)
    write_csv(customers, path)
    return read_csv(spark, path, RAW_TABLES["raw_customers"])
