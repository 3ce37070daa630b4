"""Test the tables written by the batch job and how reruns affect them."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starmart.plans import deliveries
from starmart.plans.star import fact_layout, read_fact
from starmart.schemas import FEEDS
from tests.support import (
    account,
    to_multiset,
    customer,
    make_landing_lines,
    run_reference_query,
    product,
    stop,
    collect_formatted_rows,
    transaction,
)

YEAR_BOUNDARY_RANGE = date(2024, 12, 15), date(2025, 1, 10)


def corrupt_other_months(warehouse_dir: Path) -> None:
    for path in warehouse_dir.glob("fact_*/*/*.parquet"):
        if path.parent.name not in ("year_month=202412", "year_month=202501"):
            path.write_text("corrupted for the test, so that reading it would fail")


def test_read_fact_prunes_partitions_outside_date_range(spark, awkward_dir, tmp_path):
    fact_layout(spark, awkward_dir, str(tmp_path))
    corrupt_other_months(tmp_path)
    df = read_fact(spark, str(tmp_path), "fact_transactions", *YEAR_BOUNDARY_RANGE)
    query = "SELECT transaction_id FROM booked WHERE txn_date BETWEEN '2024-12-15' AND '2025-01-10'"
    assert to_multiset(df.select("transaction_id")) == to_multiset(
        run_reference_query(awkward_dir, query)
    )


def test_landing_lines_are_loaded_once_or_rejected(spark, source, tmp_path):
    # The corrupted lines are synthetic test data.
    outcomes = {
        "x,T2,A1,,,2024-13-01,1,,,": "malformed",
        "x,T2,A1,,,2026-02-01,2,,,": "loaded",
        "x,T2,A1,,,2026-02-02,4,,,": "repeat",
        "x,T1,A1,,,2026-02-01,8,,,": "repeat",
        "x,T3,A9,,,2026-02-01,16,,,": "quarantined",
    }
    city_updates = [f"C1,,,,{city},,,2024-01-01" for city in ("Zed", "Moor", "Zed")]
    lines = [
        *make_landing_lines(",".join(["extra", *FEEDS["transactions"]]), *outcomes, ""),
        *make_landing_lines("amount", "1", file_name="g.csv", first_id=10),
        *make_landing_lines(
            ",".join(FEEDS["customers"]),
            *city_updates,
            feed="customers",
            file_name="h.csv",
            first_id=20,
        ),
    ]
    existing_tables = {
        "raw_accounts": [account()],
        "raw_transactions": [transaction("T1")],
    }
    source_dir = source(
        **existing_tables, raw_customers=[customer()], landing_lines=lines
    )
    deliveries.load_delivered_files(spark, source_dir, str(tmp_path), "delivered")

    def select_rows(columns, table):
        return sorted(
            collect_formatted_rows(
                spark.sql(f"SELECT {columns} FROM delivered.{table}")
            )
        )

    assert select_rows("transaction_id, customer_sk", "fact_transactions") == [
        ("T1", 3),
        ("T2", 3),
    ]
    assert select_rows("customer_sk, city", "dim_customer") == [
        (1, "Aby"),
        (2, "Zed"),
        (3, "Moor"),
    ]
    assert select_rows("max(date_id)", "dim_date") == [(20260201,)]
    assert select_rows("transaction_id", "quarantine_transactions") == [("T3",)]
    rejected = [
        (2, "malformed"),
        (4, "repeat"),
        (5, "repeat"),
        (11, "header"),
        (23, "repeat"),
    ]
    assert select_rows("line_id, outcome", "refused_lines") == rejected
