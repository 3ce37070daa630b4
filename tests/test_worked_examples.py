"""Test analytics against hand-computed examples with ties, null groups and window boundaries."""

from starmart.analytics import accounts, branches, customers, history, loans, retention
from starmart.quality import lineage, profiling
from starmart.sources import landing
from tests.support import (
    account,
    to_multiset,
    branch,
    customer,
    make_landing_lines,
    loan,
    product,
    collect_formatted_rows,
    transaction,
)


def owners(*customer_numbers):
    return {
        "raw_customers": [customer(f"C{n}") for n in customer_numbers],
        "raw_accounts": [
            *(account(f"A{n}", f"C{n}") for n in customer_numbers),
            account("ownerless", None),
        ],
    }


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark, source):
    rows = [
        transaction("T1", "A1", "2024-06-01", amount=None),
        transaction("T2", "A2", "2024-06-01", amount=-5),
        *[transaction("T3", "A3", "2024-06-20")] * 2,
        transaction("T4", "A4", "2024-06-29", amount=20),
        transaction("T5", "ownerless", "2024-06-30"),
        transaction("T6", "unknown", "2024-12-31"),
    ]
    source_dir = source(**owners(1, 2, 3, 4, 5), raw_transactions=rows)
    assert sorted(
        collect_formatted_rows(customers.customer_rfm_scores(spark, source_dir))
    ) == [
        ("C1", 29, 1, "0.00", 1, 1, 2),
        ("C2", 29, 1, "-5.00", 1, 1, 1),
        ("C3", 10, 2, "20.00", 3, 4, 3),
        ("C4", 1, 1, "20.00", 4, 1, 3),
    ]


def test_fraud_bursts_use_trailing_seven_day_window(spark, source):
    def make_txn(day, is_fraud=True, amount=10):
        return transaction(
            f"T{day}", "A1", f"2024-06-{day:02}", is_fraud_flag=is_fraud, amount=amount
        )

    rows = [
        make_txn(1, amount=-7),
        *[make_txn(2, amount=None)] * 2,
        make_txn(3, None),
        make_txn(4, False),
    ]
    source_dir = source(
        raw_accounts=[account()],
        raw_transactions=[*rows, make_txn(7), make_txn(8), make_txn(14)],
    )
    assert sorted(collect_formatted_rows(accounts.fraud_bursts(spark, source_dir))) == [
        ("A1", "2024-06-07", 3, "17.00", 5),
        ("A1", "2024-06-08", 3, "20.00", 5),
    ]


def test_segment_tenure_starts_at_first_version_in_segment(spark, source):
    records = [
        customer("C1", "2024-01-01"),
        customer("C1", "2024-01-06", city="Zed"),
        *[customer("C1", "2024-01-11", segment=None)] * 2,
        customer("C1", "2024-01-11", posted_at="2024-01-12"),
        customer("C1", "2024-01-16", segment=None),
        customer("C2", "2024-12-31"),
        customer("C2", "2025-01-01", segment="Retail"),
    ]
    assert to_multiset(
        history.segment_migration(spark, source(raw_customers=records))
    ) == to_multiset(
        [
            (2024, "retail", None, 2, 1, 7.5),
            (2024, None, "retail", 1, 1, 0.0),
            (2025, "retail", "Retail", 1, 1, 1.0),
        ]
    )


def test_rollup_distinguishes_null_group_from_subtotal(spark, source):
    rows = [transaction("T1")] * 2 + [transaction("T2", branch_id="?", amount=None)]
    source_dir = source(
        raw_branches=[branch()] * 2,
        raw_products=[product()],
        raw_accounts=[account()],
        raw_transactions=[*rows, transaction("T3", "unknown")],
    )
    province_groups = [
        (0, "XA", 2, "20.00"),
        (0, None, 1, "0.00"),
        (4, None, 3, "20.00"),
    ]
    category_year_groups = [
        (0, "loan", 2024),
        (1, "loan", None),
        (2, None, 2024),
        (3, None, None),
    ]
    assert to_multiset(
        collect_formatted_rows(branches.revenue_rollup(spark, source_dir))
    ) == to_multiset(
        (province_bit + category_year_bits, province, category, year, count, 1, amount)
        for province_bit, province, count, amount in province_groups
        for category_year_bits, category, year in category_year_groups
    )


def test_cohort_retention_uses_calendar_months_and_omits_inactive_months(spark, source):
    days = {
        "A1": ["2024-12-31", "2025-01-01", "2025-01-31", "2025-03-01"],
        "A2": ["2024-12-01"],
        "A3": ["2025-01-15"],
        "ownerless": ["2024-11-01"],
    }
    rows = [
        transaction(account_id + day, account_id, day)
        for account_id in days
        for day in days[account_id]
    ]
    source_dir = source(**owners(1, 2, 3), raw_transactions=rows)
    assert sorted(
        collect_formatted_rows(retention.cohort_retention(spark, source_dir))
    ) == [
        ("2024-12-01", 0, 2, 2, 1.0),
        ("2024-12-01", 1, 1, 2, 0.5),
        ("2024-12-01", 3, 1, 2, 0.5),
        ("2025-01-01", 0, 1, 1, 1.0),
    ]


def test_month_end_snapshot_uses_latest_customer_version(spark, source):
    records = [
        customer("C1", "2024-01-31"),
        customer("C1", "2024-03-31", segment="business"),
        customer(
            "C1", "2024-03-31", posted_at="2024-04-02", segment=None, province=None
        ),
        customer("C2", "2024-03-01"),
    ]
    assert to_multiset(
        collect_formatted_rows(
            history.customers_at_month_end(spark, source(raw_customers=records))
        )
    ) == to_multiset(
        [
            ("2024-01-31", "retail", "XA", 1),
            ("2024-02-29", "retail", "XA", 1),
            ("2024-03-31", "retail", "XA", 1),
            ("2024-03-31", None, None, 1),
        ]
    )


def test_loan_vintages_use_lower_median_and_amount_weighted_rate(spark, source):
    rows = [
        loan(
            "L1",
            app_date="2024-01-01",
            loan_amount=100,
            interest_rate=2,
            defaulted=True,
        ),
        loan("L2", app_date="2024-03-31", loan_amount=300, interest_rate=6),
        loan("L3", app_date="2024-02-01", loan_amount=None, defaulted=True),
        loan("L4", app_date="2024-02-01", approved=False, defaulted=True),
        loan("L5", app_date="2024-04-01", approved=None),
        loan("L6", product_id="unknown"),
    ]
    source_dir = source(raw_products=[product()] * 2, raw_loan_applications=rows)
    assert sorted(collect_formatted_rows(loans.loan_vintages(spark, source_dir))) == [
        ("P1", 2024, 1, 4, 3, 2, "400.00", "100.00", "100.00", 5.0),
        ("P1", 2024, 2, 1, 0, 0, "0.00", "0.00", None, None),
    ]


def test_history_audit_lists_only_customers_with_findings(spark, source):
    records = [
        *[customer("C1", "2024-03-01", city=None)] * 2,
        customer("C1", "2024-03-01", posted_at="2024-03-02", city=None),
        customer("C1", "2024-01-01", posted_at="2024-04-01", city=""),
        customer("C2", "2024-01-01"),
        customer("C2", "2024-02-01", segment="Retail"),
    ]
    findings = profiling.dq_customer_history(spark, source(raw_customers=records))
    assert collect_formatted_rows(findings) == [("C1", 3, 1, 1, 1)]


def test_schema_inference_picks_first_type_matching_all_values(spark, source):
    # The malformed lines are synthetic test data.
    lines = [
        'flag,"n""o",big,day,none',
        f'TRUE,-1,{"9" * 19},2024-01-01,',
        'false,"2",1,,""',
    ]
    source_dir = source(
        landing_lines=make_landing_lines(*lines, "x,x", 'x,x,x,x,"x', "", None)
    )
    assert sorted(
        row[1:] for row in landing.csv_scan_inferred(spark, source_dir).collect()
    ) == [
        (1, "flag", 2, "boolean"),
        (2, 'n"o', 2, "bigint"),
        (3, "big", 2, "double"),
        (4, "day", 1, "string"),
        (5, "none", 0, None),
    ]


def test_kpi_reconciliation_reports_first_exclusion_reason(spark, source):
    rows = [
        transaction("T1", "unknown", branch_id=None, amount=None),
        transaction("T2", "ownerless", branch_id=None, product_id=None),
    ]
    reconciliation = lineage.kpi_source_reconciliation(
        spark, source(**owners(), raw_transactions=rows)
    )
    reasons = {
        (row.kpi, row.total_amount): row.outcome for row in reconciliation.collect()
    }
    assert (
        reasons["kpi_monthly_revenue", 0]
        == reasons["kpi_churn_rate", 0]
        == "unknown_account"
    )
    assert reasons["kpi_monthly_revenue", 10] == "unknown_branch"
    assert reasons["kpi_churn_rate", 10] == "unknown_customer"
    assert reasons["kpi_fraud_rate", 10] == "counted"
