"""Tests comparing sketches and projections with exact or brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from starmart.analytics import retention, sketches
from tests.support import run_reference_query


@pytest.fixture(params=["large_bank_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_tolerance_at_every_cube_level(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT branch_id, date_trunc('month', txn_date)::DATE AS month_start, count(*),
               count(DISTINCT customer_id)
           FROM booked SEMI JOIN branches USING (branch_id) WHERE customer_id IS NOT NULL
           GROUP BY CUBE (branch_id, month_start) HAVING count(*) > 0""",
    )
    estimates = sketches.approx_active_customers(spark, folder).collect()
    estimates_by_group = {row[:2]: row for row in estimates}
    assert len(estimates) == len(expected)
    for branch_id, month, txn_count, customer_count in expected:
        estimate = estimates_by_group[branch_id, month]
        assert estimate.txn_count == txn_count
        assert estimate.active_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    expected = run_reference_query(
        folder,
        """SELECT segment, channel, list(amount ORDER BY amount) FROM booked
           WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in sketches.approx_amount_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(expected)
    for segment, channel, amounts in expected:
        row, txn_count = estimates[segment, channel], len(amounts)
        assert row.txn_count == txn_count
        for name, quantile in sketches.QUANTILES.items():
            positions = range(
                bisect_left(amounts, row[name]), bisect_right(amounts, row[name])
            )
            assert any(
                abs(i + 1 - quantile * txn_count) <= 0.001 * txn_count + 1
                for i in positions
            )


def test_finds_all_heavy_hitters_and_excludes_low_volume_accounts(spark, folder):
    query = (
        "SELECT account_id, count(account_id) FROM raw_transactions GROUP BY account_id"
    )
    exact_counts = dict(run_reference_query(folder, query))
    txn_count = sum(exact_counts.values())
    heavy_hitters = sketches.approx_heavy_accounts(spark, folder).collect()
    assert {row.account_id for row in heavy_hitters} >= {
        id_ for id_ in exact_counts if exact_counts[id_] >= txn_count / 500
    }
    for account_id, estimate, total in heavy_hitters:
        assert total == txn_count
        assert (
            txn_count / 1000
            <= exact_counts[account_id]
            <= estimate
            <= exact_counts[account_id] + txn_count / 2000
        )


def test_projected_lifetime_value_matches_markov_chain_solution(spark, folder):
    monthly_totals = run_reference_query(
        folder,
        """SELECT segment, customer_id, year(txn_date) * 12 + month(txn_date), sum(amount)
           FROM booked GROUP BY ALL""",
    )
    last_month = max((month for _, _, month, _ in monthly_totals), default=0)
    active_months = defaultdict(set)
    net_amounts = defaultdict(int)
    for segment, customer_id, month, amount in monthly_totals:
        if customer_id is not None:
            active_months[segment, customer_id].add(month)
            net_amounts[segment] += amount or 0

    visits = defaultdict(lambda: np.zeros(5))
    transitions = defaultdict(lambda: np.zeros((5, 5)))
    for (segment, _), months in active_months.items():
        states = []
        for month in range(min(months), last_month + 1):
            states.append(0 if month in months else min(states[-1] + 1, 4))
        np.add.at(visits[segment], states, 1)
        for from_state, to_state in pairwise(states):
            transitions[segment][from_state, to_state] += 1

    expected = {}
    for segment, state_counts in visits.items():
        transition_counts = transitions[segment] + np.diag(
            transitions[segment].sum(axis=1) == 0
        )
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        rewards = [float(net_amounts[segment]) / state_counts[0], 0, 0, 0, 0]
        values = np.linalg.solve(np.eye(5) - 0.99 * transition_matrix, rewards)
        for state in np.flatnonzero(state_counts):
            expected[segment, state] = (
                state_counts[state],
                pytest.approx(values[state], rel=1e-9),
            )
    projected = retention.projected_lifetime_value(spark, folder).collect()
    assert {row[:2]: row[2:] for row in projected} == expected
