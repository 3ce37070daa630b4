"""Helpers for building small raw tables and comparing results. All test data is synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.catalog import shared_views, load_reference_sql
from starmart.schemas import LANDING_LINE, RAW_TABLES

TABLES = {**RAW_TABLES, "landing_lines": LANDING_LINE}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_):
    raise SimulatedCrash


def branch(branch_id="B1", **overrides):
    location = {"city": "Aby", "province": "XA"}
    return {"branch_id": branch_id, "branch_name": "Quay", **location, **overrides}


def product(product_id="P1", **overrides):
    return {
        "product_id": product_id,
        "product_name": "Saver",
        "product_category": "loan",
        **overrides,
    }


def customer(customer_id="C1", record_date="2024-01-01", **overrides):
    attributes = {
        "name": "Ann Roy",
        "dob": "1980-01-01",
        "segment": "retail",
        "city": "Aby",
    }
    dates = {"record_date": record_date, "posted_at": record_date}
    return {
        "customer_id": customer_id,
        **attributes,
        "province": "XA",
        **dates,
        **overrides,
    }


def account(account_id="A1", customer_id="C1", **overrides):
    attributes = {
        "open_date": "2024-01-01",
        "status": "active",
        "posted_at": "2024-01-01",
    }
    ids = {"account_id": account_id, "customer_id": customer_id, "branch_id": "B1"}
    return {**ids, "account_type": "savings", **attributes, **overrides}


def transaction(
    transaction_id="T1", account_id="A1", txn_date="2024-06-01", **overrides
):
    ids = {"transaction_id": transaction_id, "account_id": account_id}
    dates = {"txn_date": txn_date, "posted_at": txn_date}
    attributes = {
        "transaction_type": "payment",
        "channel": "atm",
        "is_fraud_flag": False,
    }
    return {
        **ids,
        "branch_id": "B1",
        "product_id": "P1",
        **dates,
        "amount": 10,
        **attributes,
        **overrides,
    }


def loan(application_id="L1", customer_id="C1", app_date="2024-06-01", **overrides):
    ids = {"application_id": application_id, "customer_id": customer_id}
    dates = {"app_date": app_date, "posted_at": app_date}
    terms = {
        "loan_amount": 1000,
        "approved": True,
        "defaulted": False,
        "interest_rate": 5,
    }
    return {**ids, "branch_id": "B1", "product_id": "P1", **dates, **terms, **overrides}


def make_landing_lines(*lines, feed="transactions", file_name="f.csv", first_id=1):
    source_metadata = {"feed": feed, "file_name": file_name}
    return [
        {
            "line_id": first_id + i,
            **source_metadata,
            "line_no": i + 1,
            "line_text": text,
        }
        for i, text in enumerate(lines)
    ]


def _cast_value(value, dtype):
    if value is None:
        return None
    if dtype == "date":
        return date.fromisoformat(str(value))
    if dtype == "timestamp_ntz":
        return datetime.fromisoformat(str(value))
    return Decimal(str(value)) if dtype.startswith("decimal") else value


def write_file(path: Path, table: str, rows) -> None:
    """Write rows to one Parquet file, casting dates and amounts from strings or numbers."""
    columns = {
        name: pa.array(
            [_cast_value(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in TABLES[table].items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, files: int = 1, **tables) -> str:
    """Write all source tables, distributing each table's rows round-robin over ``files`` files."""
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", name, rows
            )
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet($${pattern}$$)")
    return connection


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query with access to the shared rule views, such as ``booked``, and return its rows."""
    with database(data_dir) as connection:
        return connection.sql(f"{shared_views()} SELECT * FROM ({query})").fetchall()


def get_expected_rows(job, data_dir: str) -> list[tuple]:
    """Return the rows produced by the job's reference SQL."""
    return get_expected_table(job, data_dir)[1]


def get_expected_table(job, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Return the schema (in ``DataFrame.dtypes`` format) and rows of the job's reference SQL."""
    with database(data_dir) as connection:
        result = connection.sql(load_reference_sql(job))
        duckdb_types = (str(dtype).lower().replace(" ", "") for dtype in result.types)
        spark_types = [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_formatted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows in order, formatting dates and decimals as strings for readable assertions."""
    rows = df.select(*columns or df.columns).collect()
    return [
        tuple(str(v) if isinstance(v, (date, Decimal)) else v for v in row)
        for row in rows
    ]


def plan_of(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
