"""Test physical plan properties that results on small tables cannot verify."""

import re

import pytest

from starmart.analytics import (
    accounts,
    branches,
    customers,
    history,
    identity,
    loans,
    retention,
)
from starmart.operators import joins
from starmart.plans import dimensions, facts
from starmart.reports import dashboard, kpis
from starmart.sources.raw import RawSources
from tests.support import plan_of


@pytest.mark.parametrize(
    "job",
    [
        dimensions.dim_customer,
        dimensions.dim_account,
        facts.fact_transactions,
        kpis.kpi_monthly_revenue,
        accounts.account_month_balances,
        branches.branch_scorecard,
        customers.customer_rfm_scores,
        history.fact_customer_as_of,
        history.customers_at_month_end,
        identity.duplicate_customer_pairs,
        loans.loan_prior_activity,
        retention.churn_by_month,
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(spark, awkward_dir, job):
    plan = plan_of(job(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize("job", [facts.fact_transactions, kpis.kpi_fraud_rate])
def test_join_is_salted_when_accounts_are_too_large_to_broadcast(
    cluster_like, awkward_dir, job
):
    plan = plan_of(job(cluster_like, awkward_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(account_id#\d+, _salt", plan)


def test_salted_join_preserves_column_pruning(cluster_like, awkward_dir):
    plan = plan_of(kpis.kpi_fraud_rate(cluster_like, awkward_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "account_id:string,txn_date:date,is_fraud_flag:boolean",
        "account_id:string",
    ]


def test_year_filter_is_pushed_down_to_both_scans(cluster_like, awkward_dir):
    plan = plan_of(dashboard.year_slice(cluster_like, awkward_dir, 2024))
    assert "GreaterThanOrEqual(txn_date,2024-01-01)" in plan
    assert "GreaterThanOrEqual(app_date,2024-01-01)" in plan


def test_top_customers_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = plan_of(customers.top_customers_per_branch(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_few_orphans_are_dropped_without_shuffling_transactions(spark, bank_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    account_ids = RawSources.from_parquet(session, bank_dir).accounts.select(
        "account_id"
    )
    assert not joins.is_broadcastable(account_ids)
    plan = plan_of(kpis.kpi_fraud_rate(session, bank_dir))
    assert re.search("BroadcastHashJoin .* LeftAnti", plan)
    assert "hashpartitioning(account_id" not in plan


def test_as_of_join_detects_hot_keys_without_executing_join(
    cluster_like, awkward_dir, monkeypatch
):
    sample_plans = []
    original_pieces_per_key = joins._pieces_per_key

    def spy_pieces_per_key(sample, keys):
        sample_plans.append(plan_of(sample))
        return original_pieces_per_key(sample, keys)

    monkeypatch.setattr(joins, "_pieces_per_key", spy_pieces_per_key)
    assert "_salt" in plan_of(history.fact_customer_as_of(cluster_like, awkward_dir))
    assert sample_plans and not re.search("Join|Exchange", "".join(sample_plans))
