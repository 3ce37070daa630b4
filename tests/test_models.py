"""Model tests for held-out accuracy, temporal data leakage and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.models import churn, clusters, forecast, recommendations, risk
from starmart.plans.entities import get_latest_booked_date
from starmart.scratch import materialize
from starmart.sources.raw import RawSources
from tests.support import (
    account,
    to_multiset,
    customer,
    run_reference_query,
    product,
    transaction,
)

SCORED_ROWS = {
    risk.fraud_score_model: """
        SELECT DISTINCT transaction_id, is_fraud_flag FROM booked WHERE txn_date >= '2025-01-01'""",
    risk.loan_default_model: """
        SELECT application_id, defaulted FROM raw_loan_applications
        WHERE approved AND app_date >= '2025-01-01'""",
    churn.churn_model: """
        SELECT customer_id, max(txn_date) < (SELECT max(txn_date) - 90 FROM booked) FROM booked
        WHERE customer_id IS NOT NULL GROUP BY customer_id
        HAVING min(txn_date) < (SELECT max(txn_date) - 90 FROM booked)""",
}


@pytest.fixture
def awkward(spark, awkward_dir):
    return RawSources.from_parquet(spark, awkward_dir)


def collect_scores(df):
    return {row[0]: row.score for row in df.collect()}


@pytest.mark.parametrize(
    "job, least_area",
    [
        (risk.fraud_score_model, 0.75),
        (risk.loan_default_model, 0.68),
        (churn.churn_model, 0.8),
    ],
)
def test_held_out_scores_meet_min_auc_and_are_calibrated(
    spark, large_bank_dir, job, least_area
):
    scores_pdf = (
        job(spark, large_bank_dir).toDF("id", "outcome", "score").dropna().toPandas()
    )
    is_positive = scores_pdf.outcome.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    area_under_roc = (
        scores_pdf.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert area_under_roc >= least_area
    assert 0.5 <= scores_pdf.score.mean() / is_positive.mean() <= 2


@pytest.mark.parametrize("job", SCORED_ROWS)
def test_each_edge_case_row_gets_one_probability(cluster_like, awkward_dir, job):
    rows = job(cluster_like, awkward_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        run_reference_query(awkward_dir, SCORED_ROWS[job])
    )
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        *SCORED_ROWS,
        clusters.customer_behaviour_clusters,
        recommendations.next_product_recommendation,
        forecast.branch_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "model, table, day, outcome",
    [
        (risk.fraud_scores, "raw_transactions", "txn_date", "is_fraud_flag"),
        (risk.default_scores, "raw_loan_applications", "app_date", "defaulted"),
    ],
)
def test_training_uses_only_labels_before_scoring_start(
    awkward, model, table, day, outcome
):
    def score_with_labels(labels):
        relabelled_df = awkward.table(table).withColumn(outcome, labels)
        return collect_scores(model(awkward.replacing(**{table: relabelled_df})))

    flipped_holdout_labels = F.col(outcome) != (F.col(day) >= risk.SCORING_START_DATE)
    assert score_with_labels(flipped_holdout_labels) == collect_scores(model(awkward))
    assert len(set(score_with_labels(F.lit(False)).values())) == 1


def test_churn_scores_ignore_activity_on_or_after_cutoff(awkward):
    latest_date = get_latest_booked_date(awkward)
    txn_date = F.col("txn_date")
    filtered_df = awkward.transactions.where(
        (txn_date < latest_date - timedelta(days=90)) | (txn_date == latest_date)
    )
    filtered_sources = awkward.replacing(raw_transactions=filtered_df)
    assert collect_scores(churn.score_churn(filtered_sources)) == collect_scores(
        churn.score_churn(awkward)
    )


@pytest.mark.parametrize(
    "bank, most_unexplained", [("bank_dir", 0.35), ("awkward_dir", 1)]
)
def test_customers_are_assigned_to_nearest_centroid(
    spark, request, bank, most_unexplained
):
    source_dir = request.getfixturevalue(bank)
    rows = clusters.customer_behaviour_clusters(spark, source_dir).collect()
    shares_query = """
        SELECT customer_id, avg((channel = 'branch' IS TRUE)::INT),
            avg((channel = 'atm' IS TRUE)::INT), avg((channel = 'online' IS TRUE)::INT),
            avg((channel = 'mobile' IS TRUE)::INT)
        FROM booked WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        run_reference_query(source_dir, shares_query)
    )

    shares = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    cluster_means = pd.DataFrame(shares).groupby(labels).mean().to_numpy()
    nearest_labels = ((shares[:, None] - cluster_means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.98
    total_sum_of_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
    assert (
        (shares - cluster_means[labels]) ** 2
    ).sum() <= most_unexplained * total_sum_of_squares


def test_clustering_converges_for_long_histories_with_same_channel_mix(spark):
    shares = (
        np.random.default_rng(0).multinomial(2000, [0.1, 0.2, 0.3, 0.4], 1500) / 2000
    )
    features_df = materialize(
        spark.createDataFrame(shares.tolist(), clusters.SHARE_COLUMNS)
    )
    centroids = np.array(clusters.fit_centroids(features_df, clusters.SHARE_COLUMNS, 4))
    labels = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    cluster_means = pd.DataFrame(shares).groupby(labels).mean().to_numpy()
    assert len(cluster_means) == 4
    assert (
        ((shares[:, None] - cluster_means) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


def test_large_catalogue_is_ranked_by_similarity_then_popularity(spark, source):
    baskets = {1: [4000], 2: [4000, 4999], 3: [7], 4: [7], 5: [7]}
    interactions = [
        (n, f"P{product_no:04}") for n in baskets for product_no in baskets[n]
    ]
    source_dir = source(
        raw_products=[product(f"P{n:04}") for n in range(5000)],
        raw_customers=[customer(f"C{n}") for n in baskets],
        raw_accounts=[account(f"A{n}", f"C{n}") for n in baskets],
        raw_transactions=[
            transaction(f"{n}{product_id}", f"A{n}", product_id=product_id)
            for n, product_id in interactions
        ],
    )
    recommended = defaultdict(list)
    for row in sorted(
        recommendations.next_product_recommendation(spark, source_dir).collect()
    ):
        recommended[row.customer_id].append(int(row.product_id[1:]))
    popularity_fallback = dict.fromkeys(["C3", "C4", "C5"], [4000, 4999, 0])
    assert recommended == {"C1": [4999, 7, 0], "C2": [7, 0, 1], **popularity_fallback}


def test_single_customer_forms_one_cluster(spark, source):
    source_dir = source(
        raw_customers=[customer()],
        raw_accounts=[account()],
        raw_transactions=[transaction()],
    )
    assert clusters.customer_behaviour_clusters(spark, source_dir).collect() == [
        ("C1", 0, 1, 0, 0, 0)
    ]


@pytest.mark.parametrize("bank, least_gain", [("bank_dir", 1.2), ("awkward_dir", 0)])
def test_recommendations_exclude_used_products_and_beat_popularity_baseline(
    spark, request, bank, least_gain
):
    source_dir = request.getfixturevalue(bank)
    train_baskets = defaultdict(set)
    holdout_baskets = defaultdict(set)
    recommended = defaultdict(dict)
    interactions_query = """
        SELECT customer_id, product_id, txn_date < '2025-01-01'
        FROM booked SEMI JOIN products USING (product_id) WHERE customer_id IS NOT NULL"""
    for customer_id, product_id, is_train in run_reference_query(
        source_dir, interactions_query
    ):
        (train_baskets if is_train else holdout_baskets)[customer_id].add(product_id)
    for row in recommendations.next_product_recommendation(spark, source_dir).collect():
        recommended[row.customer_id][row.place] = row.product_id
    assert recommended.keys() <= train_baskets.keys()

    user_counts = Counter(
        product_id for basket in train_baskets.values() for product_id in basket
    )
    catalogue = [
        row[0]
        for row in run_reference_query(source_dir, "SELECT product_id FROM products")
    ]
    popularity_ranking = sorted(
        catalogue, key=lambda product_id: (-user_counts[product_id], product_id)
    )
    hits = baseline_hits = 0
    for customer_id, basket in train_baskets.items():
        unused_ids = [
            product_id for product_id in popularity_ranking if product_id not in basket
        ]
        recommended_ids = set(recommended[customer_id].values())
        assert recommended_ids <= set(unused_ids) and len(recommended_ids) == len(
            unused_ids[:3]
        )
        assert sorted(recommended[customer_id]) == [1, 2, 3][: len(recommended_ids)]
        hits += bool(recommended_ids & holdout_baskets[customer_id])
        baseline_hits += bool(set(unused_ids[:3]) & holdout_baskets[customer_id])
    assert hits >= least_gain * baseline_hits


def test_forecast_beats_naive_last_month_baseline(spark, bank_dir):
    volume_query = "SELECT branch_id, strftime(txn_date, '%Y-%m'), count(*) FROM booked GROUP BY ALL"
    txn_counts = Counter(
        {
            (branch_id, month): n
            for branch_id, month, n in run_reference_query(bank_dir, volume_query)
        }
    )
    rows = forecast.branch_volume_forecast(spark, bank_dir).collect()
    assert len(rows) == 3 * len(run_reference_query(bank_dir, "FROM branches"))
    assert all(
        row.actual_txns == txn_counts[row.branch_id, f"{row.month_start:%Y-%m}"]
        for row in rows
    )
    total_abs_error = sum(abs(row.forecast_txns - row.actual_txns) for row in rows)
    assert total_abs_error < sum(
        abs(txn_counts[row.branch_id, "2025-09"] - row.actual_txns) for row in rows
    )
    branches_with_history = {
        branch_id for branch_id, month in txn_counts if month < "2025-10"
    }
    assert all(
        (row.forecast_txns > 0) == (row.branch_id in branches_with_history)
        for row in rows
    )


def test_forecast_ignores_data_in_forecast_horizon(awkward):
    history_df = awkward.transactions.where(F.col("txn_date") < forecast.FIRST_MONTH)
    history_forecast_df = forecast.forecast_by_branch(
        awkward.replacing(raw_transactions=history_df)
    )
    full_forecast_df = forecast.forecast_by_branch(awkward)
    assert to_multiset(history_forecast_df.drop("actual_txns")) == to_multiset(
        full_forecast_df.drop("actual_txns")
    )


def test_forecast_extrapolates_seasonality_and_growth():
    first_year = [10, 20, 30] * 4
    assert forecast.forecast_bank_total(
        first_year + [2 * n for n in first_year], 3
    ) == [40, 80, 120]
    assert forecast.forecast_bank_total([90, 1, 2, 3], 2) == [2, 2]
    assert forecast.forecast_bank_total([], 1) == [0]
