"""Business rule tests on small datasets with hand-calculated expected results."""

from dataclasses import replace
from decimal import Decimal

import pytest

from starmart.analytics import identity, loans, outliers, retention
from starmart.plans import dimensions, facts
from starmart.plans.star import Star
from starmart.quality import audit, constraints, lineage, quarantine
from starmart.quality.checks import ReconciliationError, reconcile_row_counts
from starmart.reports import kpis
from starmart.sources import landing
from starmart.sources.raw import RawSources
from tests.support import (
    account,
    to_multiset,
    branch,
    customer,
    make_landing_lines,
    loan,
    product,
    get_expected_rows,
    collect_formatted_rows,
    transaction,
)

MASTER_TABLES = {"raw_branches": [branch()], "raw_products": [product()]}


def test_scd2_versions_are_contiguous_and_tracked_versions_require_a_change(
    spark, source
):
    records = [
        customer("C1", "2024-03-01", name=" ANN o'neil ", city=None),
        customer("C1", "2024-03-01", name=" ANN o'neil ", city=None),
        customer("C1", "2024-03-01", posted_at="2024-03-02", city="Zed"),
        customer("C1", "2024-01-01", posted_at="2024-09-09", city=""),
    ]
    source_dir = source(raw_customers=records)
    columns = "name", "city", "effective_date", "expiry_date", "is_current"
    assert collect_formatted_rows(
        dimensions.dim_customer(spark, source_dir).orderBy("customer_sk"), *columns
    ) == [
        ("Ann Roy", "Unknown", "2024-01-01", "2024-03-01", False),
        ("Ann O'Neil", "Unknown", "2024-03-01", "2024-03-01", False),
        ("Ann Roy", "Zed", "2024-03-01", None, True),
    ]
    tracked_df = dimensions.scd2_tracked_changes(spark, source_dir).orderBy(
        "version_no"
    )
    assert collect_formatted_rows(tracked_df, *columns) == [
        ("Ann Roy", "Unknown", "2024-01-01", "2024-03-01", False),
        ("Ann Roy", "Zed", "2024-03-01", None, True),
    ]


def test_dim_date_covers_quarantined_transactions_and_loans(spark, source):
    source_dir = source(
        raw_transactions=[transaction(account_id=None, txn_date="2024-02-28")],
        raw_loan_applications=[loan(app_date="2024-03-02")],
    )
    assert collect_formatted_rows(
        dimensions.dim_date(spark, source_dir), "date_id", "day_of_week", "is_weekend"
    ) == [
        (20240228, "Wednesday", False),
        (20240229, "Thursday", False),
        (20240301, "Friday", False),
        (20240302, "Saturday", True),
    ]


def test_only_transactions_with_unknown_accounts_are_quarantined(spark, source):
    rows = [
        transaction("T1", branch_id="?"),
        transaction("T2", "a1"),
        transaction("T3", None),
    ]
    source_dir = source(
        **MASTER_TABLES, raw_accounts=[account()] * 2, raw_transactions=rows
    )
    keys = "transaction_id", "account_sk", "customer_sk", "branch_sk", "product_sk"
    assert collect_formatted_rows(
        facts.fact_transactions(spark, source_dir), *keys
    ) == [("T1", 1, None, None, 1)]
    quarantined_df = quarantine.quarantine_transactions(spark, source_dir)
    assert sorted(
        collect_formatted_rows(quarantined_df, "transaction_id", "account_id")
    ) == [("T2", "a1"), ("T3", None)]
    assert kpis.kpi_monthly_revenue(spark, source_dir).isEmpty()
    assert collect_formatted_rows(kpis.kpi_fraud_rate(spark, source_dir)) == [
        (2024, 6, 1, 0, "0.000")
    ]


def test_churn_requires_over_90_inactive_days_as_of_latest_booked_date(spark, source):
    last_txn_dates = {"A1": "2024-06-30", "A2": "2024-04-02", "A3": "2024-04-01"}
    last_txn_dates |= {"ownerless": "2024-07-01", "orphan": "2025-01-01"}
    source_dir = source(
        raw_customers=[customer(f"C{n}") for n in (1, 2, 3, 4)],
        raw_accounts=[
            *(account(f"A{n}", f"C{n}") for n in (1, 2, 3)),
            account("ownerless", None),
        ],
        raw_transactions=[
            transaction(id_, id_, day) for id_, day in last_txn_dates.items()
        ],
    )
    assert collect_formatted_rows(kpis.kpi_churn_rate(spark, source_dir)) == [
        ("33.33",)
    ]
    monthly_churn_df = retention.churn_by_month(spark, source_dir).orderBy("as_of")
    assert collect_formatted_rows(monthly_churn_df, "as_of", "customers", "churned")[
        -2:
    ] == [
        ("2024-06-30", 3, 0),
        ("2024-07-01", 3, 1),
    ]


def test_rates_count_only_approved_loans_and_treat_null_as_false(spark, source):
    outcomes = [(True, True), (True, False), (True, None), (False, True), (None, True)]
    flags = [True, False, None]
    source_dir = source(
        **MASTER_TABLES,
        raw_accounts=[account()],
        raw_transactions=[
            transaction(f"T{flag}", is_fraud_flag=flag) for flag in flags
        ],
        raw_loan_applications=[
            loan(f"L{a}{d}", approved=a, defaulted=d) for a, d in outcomes
        ],
    )
    assert collect_formatted_rows(kpis.kpi_loan_default_rate(spark, source_dir)) == [
        ("Saver", "XA", 3, 1, "33.33")
    ]
    assert collect_formatted_rows(kpis.kpi_fraud_rate(spark, source_dir)) == [
        (2024, 6, 3, 1, "33.333")
    ]


def test_historical_transactions_count_once_under_current_segment(spark, source):
    amounts = [("A1", 100), ("A1", -40), ("A2", 30)]
    source_dir = source(
        raw_customers=[
            customer("C1"),
            customer("C1", "2025-01-01", segment="premium"),
            customer("C2", segment="premium"),
        ],
        raw_accounts=[account("A1", "C1"), account("A2", "C2")],
        raw_transactions=[
            transaction(f"T{amount}", id_, amount=amount) for id_, amount in amounts
        ],
    )
    assert collect_formatted_rows(kpis.kpi_avg_txn_by_segment(spark, source_dir)) == [
        ("premium", 3, "30.00")
    ]
    assert collect_formatted_rows(kpis.kpi_lifetime_value(spark, source_dir)) == [
        ("premium", "45.00")
    ]


def test_account_growth_skips_empty_months_and_sorts_null_dates_first(spark, source):
    open_dates = [None] * 3 + ["2024-01-31"] * 2 + ["2024-03-01"] * 3
    source_dir = source(
        raw_accounts=[
            account(f"A{n}", open_date=day) for n, day in enumerate(open_dates)
        ]
    )
    assert collect_formatted_rows(kpis.kpi_account_growth(spark, source_dir)) == [
        (None, None, 3, None, None),
        ("2024", "01", 2, 3, "-33.33"),
        ("2024", "03", 3, 2, "50.00"),
    ]


@pytest.mark.parametrize(
    "job, ascending, descending",
    [
        (kpis.kpi_monthly_revenue, ["year", "month"], "total_amount"),
        (kpis.kpi_fraud_rate, ["year", "month"], "total_txns"),
        (kpis.kpi_loan_default_rate, [], "default_rate_pct"),
        (kpis.kpi_avg_txn_by_segment, [], "avg_txn_value"),
        (kpis.kpi_lifetime_value, [], "avg_customer_lifetime_value"),
    ],
)
def test_kpis_are_sorted_with_nulls_last(
    spark, awkward_dir, job, ascending, descending
):
    def sort_key(row):
        metric = Decimal("-Infinity") if row[descending] is None else row[descending]
        return [*(row[name] for name in ascending), -metric]

    sort_keys = [sort_key(row) for row in job(spark, awkward_dir).collect()]
    assert sort_keys == sorted(sort_keys)


def test_audit_logs_failed_check_and_continues(spark, source):
    rows = [
        transaction("T1"),
        transaction("T2"),
        transaction("T3", "unknown", "2024-06-03"),
    ]
    source_dir = source(raw_accounts=[account()], raw_transactions=rows)
    audit_log = audit.dq_audit_log(spark, source_dir).collect()
    assert [row.check_no for row in audit_log] == list(range(1, 12))
    assert [row.check_name for row in audit_log if not row.passed] == [
        "fk_integrity_account_customer"
    ]
    assert "2024-06-01 to 2024-06-03" in audit_log[5].detail
    assert "33.333%" in audit_log[6].detail


def test_audit_detects_missing_rows_and_duplicate_current_versions(spark, source):
    raw = RawSources.from_parquet(spark, source(raw_transactions=[transaction()] * 3))
    tables = {
        "fact_transactions": raw.transactions.limit(1),
        "quarantine_transactions": raw.transactions.limit(1),
        "dim_customer": spark.sql(
            "SELECT 'C1' customer_id, true is_current FROM range(2)"
        ),
    }
    audit_df = audit.build_audit_log(raw, tables.get, numbers=[4, 8])
    assert collect_formatted_rows(audit_df, "passed", "observed") == [
        (False, 2),
        (False, 2),
    ]


@pytest.mark.parametrize(
    "fault, fact_rows",
    [(lambda df: df.where("transaction_id <> 'T1'"), 1), (lambda df: df.union(df), 4)],
    ids=["loses", "doubles"],
)
def test_reconciliations_detect_dropped_or_duplicated_fact_rows(
    spark, source, monkeypatch, fault, fact_rows
):
    rows = [transaction("T1"), transaction("T2"), transaction("T3", "unknown")]
    source_dir = source(raw_accounts=[account()], raw_transactions=rows)
    build_fact = facts.transaction_fact
    monkeypatch.setattr(
        facts, "transaction_fact", lambda resolved_df: fault(build_fact(resolved_df))
    )

    for job in (audit.dq_reconcile, audit.dq_audit_log):
        check_df = job(spark, source_dir).where("check_no = 8")
        assert collect_formatted_rows(check_df, "passed", "observed") == [
            (False, fact_rows + 1)
        ]
    failed_df = audit.dq_reconcile_tolerance(spark, source_dir).where("NOT passed")
    assert collect_formatted_rows(failed_df, "source_name", "staged_rows") == [
        ("raw_transactions", fact_rows)
    ]
    unexplained_df = lineage.kpi_source_reconciliation(spark, source_dir).where(
        "outcome = 'unexplained'"
    )
    assert collect_formatted_rows(unexplained_df, "row_count") == [(2 - fact_rows,)] * 5


def test_detects_source_constraint_violations(spark, source):
    rows = [
        transaction("T1"),
        transaction("T1"),
        transaction("T1", amount=2),
        transaction(None),
    ]
    source_dir = source(raw_transactions=rows, raw_loan_applications=[loan(), loan()])
    results_df = constraints.dq_source_constraints(spark, source_dir)
    assert to_multiset(results_df) == to_multiset(
        get_expected_rows(constraints.dq_source_constraints, source_dir)
    )
    assert sorted(
        collect_formatted_rows(
            results_df.where("NOT passed"), "kind", "columns", "violations"
        )
    ) == [
        ("not_null", "transaction_id", 1),
        ("unique", "application_id", 1),
        ("unique", "transaction_id", 1),
    ]


def test_missing_dimension_row_fails_foreign_key_check(spark, source):
    source_dir = source(
        **MASTER_TABLES, raw_loan_applications=[loan("L1"), loan("L2", branch_id=None)]
    )
    star = Star.build(spark, RawSources.from_parquet(spark, source_dir))
    results_df = constraints.check_star_constraints(
        spark, replace(star, dim_branch=star.dim_branch.limit(0))
    )
    assert collect_formatted_rows(results_df.where("NOT passed")) == [
        ("fact_loan_applications", "foreign_key", "branch_sk", 1, False)
    ]


def test_reconcile_row_counts_raises_on_missing_rows():
    reconcile_row_counts("rows", 3, clean=2, quarantined=1)
    with pytest.raises(ReconciliationError, match="received 4 rows but stored 2 clean"):
        reconcile_row_counts("rows", 4, clean=2, quarantined=1)


def test_strict_quarantine_stores_clean_and_quarantined_rows_unchanged(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quarantine.quarantine_all_keys(spark, awkward_dir, str(tmp_path))
    raw_df = RawSources.from_parquet(spark, awkward_dir).transactions
    stored_df = spark.read.parquet(str(tmp_path / "fact_transactions"))
    assert to_multiset(stored_df.select(*raw_df.columns)) == to_multiset(raw_df)
    assert stored_df.where("(route = 'clean') <> (failed_keys = '')").isEmpty()


def test_malformed_lines_are_quarantined_with_first_error(spark, source, tmp_path):
    # These malformed lines are synthetic test data.
    expected_errors = {
        '"T""1",A,,P,2024-02-29,-1.5,pay,"",TRUE': None,
        'T,A,B,P,2024-02-29,1,pa"y,atm,True': "shape",
        "T,A,B,P,2024-02-29,1,204.50,pay,atm,True": "shape",
        '"",A,B,P,never,n/a,pay,atm,yes': "id",
        "T,A,B,P,2023-02-29,n/a,pay,atm,yes": "date",
        "T,A,B,P,2024-02-29,1.234,pay,atm,yes": "amount",
        "T,A,B,P,2024-02-29,,pay,atm,yes": "flag",
    }
    source_dir = source(
        landing_lines=make_landing_lines("header", *expected_errors, "", None)
    )
    rows = collect_formatted_rows(
        landing.csv_scan_typed(spark, source_dir, str(tmp_path)).orderBy("line_id")
    )
    assert [row[-1] for row in rows] == list(expected_errors.values())
    assert rows[0] == (
        2,
        'T"1',
        "A",
        None,
        "P",
        "2024-02-29",
        "-1.50",
        "pay",
        None,
        True,
        None,
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine_lines")).orderBy(
        "line_no"
    )
    assert (
        collect_formatted_rows(quarantined_df, "line_text", "problem")
        == list(expected_errors.items())[1:]
    )


def test_prior_activity_covers_1_to_90_days_before_application(spark, source):
    amounts = {
        "2024-04-01": 1,
        "2024-04-02": 20,
        "2024-06-30": -300,
        "2024-07-01": 4000,
    }
    source_dir = source(
        raw_accounts=[account()],
        raw_transactions=[
            transaction(day, txn_date=day, amount=n) for day, n in amounts.items()
        ],
        raw_loan_applications=[
            loan("L1", app_date="2020-01-01"),
            loan("L2", app_date="2024-07-01"),
            loan("L3", None, "2024-07-01"),
        ],
    )
    assert sorted(
        collect_formatted_rows(loans.loan_prior_activity(spark, source_dir))
    ) == [
        ("L1", 0, 0, "0.00", "0.00", 0),
        ("L2", 2, 0, "20.00", "300.00", 1),
        ("L3", 0, 0, "0.00", "0.00", 0),
    ]


def test_outliers_match_reference_for_large_accounts(spark, awkward_dir):
    outliers_df = outliers.find_outliers(
        RawSources.from_parquet(spark, awkward_dir), rows_per_task=12
    )
    assert to_multiset(outliers_df) == to_multiset(
        get_expected_rows(outliers.amount_outliers, awkward_dir)
    )


def test_tiling_common_names_preserves_all_duplicate_pairs(spark, source):
    names = ["Ann Roy"] * 12 + ["An Roy"] * 7 + ["A. Roy", "Bo Li"]
    source_dir = source(
        raw_customers=[customer(f"C{n}", name=name) for n, name in enumerate(names)]
    )
    pairs_df = identity.find_duplicate_pairs(
        RawSources.from_parquet(spark, source_dir).customers, tile_size=3
    )
    assert to_multiset(pairs_df) == to_multiset(
        get_expected_rows(identity.duplicate_customer_pairs, source_dir)
    )
    clusters_df = identity.customer_identity_clusters(spark, source_dir)
    assert set(collect_formatted_rows(clusters_df, "identity_id", "identity_size")) == {
        ("C0", 20),
        ("C20", 1),
    }
