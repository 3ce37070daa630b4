"""Fraud and loan default probability models trained on historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import is_weekend
from starmart.models import logistic
from starmart.models.logistic import Features, one_hot_encode, log_bucket
from starmart.operators.history import join_as_of
from starmart.operators.joins import skew_join
from starmart.plans import entities
from starmart.schemas import CHANNELS, POSTED_AT, SEGMENTS, TRANSACTION_TYPES
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

SCORING_START_DATE = date(2025, 1, 1)
NEW_ACCOUNT_DAYS = 180


def build_fraud_features() -> Features:
    """Build fraud features from transaction and account attributes, excluding flag columns."""
    amount = F.col("amount").cast("double")
    return {
        "size": log_bucket(amount),
        "outgoing": amount < 0,
        "whole_tens": amount % 10 == 0,
        "away_from_home": F.col("branch_id") != F.col("home_branch_id"),
        "weekend": is_weekend("txn_date"),
        "new_account": F.datediff("txn_date", "open_date") < NEW_ACCOUNT_DAYS,
        **one_hot_encode("channel", F.col("channel"), CHANNELS),
        **one_hot_encode("type", F.col("transaction_type"), TRANSACTION_TYPES),
    }


def fraud_scores(raw: RawSources, score_from: date = SCORING_START_DATE) -> DataFrame:
    """Train on booked transactions before ``score_from`` and score each remaining one once."""
    home_branch = F.col("branch_id").alias("home_branch_id")
    accounts = entities.accounts(raw).select("account_id", home_branch, "open_date")
    is_training = F.col("txn_date") < score_from
    training_txns, scoring_txns = (
        skew_join(raw.transactions.where(date_filter), accounts, "account_id")
        for date_filter in (is_training, ~is_training)
    )
    features = build_fraud_features()
    model = logistic.fit(
        training_txns, features, F.col("is_fraud_flag"), once_per="transaction_id"
    )
    score = model.probability(features).alias("score")
    return scoring_txns.select("transaction_id", "is_fraud_flag", score).distinct()


def build_default_features() -> Features:
    """Build default risk features from loan terms and the applicant's record as of ``app_date``."""
    rate = F.col("interest_rate")
    amount = F.col("loan_amount")
    dob = F.col("then.dob")
    return {
        "quarter_points": F.floor(rate * 4),
        "size": log_bucket(amount, steps_per_doubling=1),
        "decade_of_life": F.floor((F.year("app_date") - F.year(dob)) / 10),
        **one_hot_encode("segment", F.col("then.segment"), SEGMENTS),
    }


def default_scores(raw: RawSources, score_from: date = SCORING_START_DATE) -> DataFrame:
    """Train on approved loans applied for before ``score_from`` and score the remaining ones."""
    order_by = entities.RECORD_ORDER
    customer_records = raw.customers.select("customer_id", *order_by, "dob", "segment")
    approved_loans = raw.loans.where("approved").drop(
        "branch_id", "product_id", POSTED_AT
    )
    loans = join_as_of(
        approved_loans, customer_records, "customer_id", "app_date", order_by
    ).drop("now")
    loans = materialize(loans, "applicants")
    is_training = F.col("app_date") < score_from
    features = build_default_features()
    model = logistic.fit(loans.where(is_training), features, F.col("defaulted"))
    score = model.probability(features).alias("score")
    return loans.where(~is_training).select("application_id", "defaulted", score)


def fraud_score_model(
    spark: SparkSession, source_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of a fraud flag for each transaction on or after ``score_from``."""
    return fraud_scores(RawSources.from_parquet(spark, source_dir), score_from)


def loan_default_model(
    spark: SparkSession, source_dir: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of default for each approved loan from ``score_from`` onwards."""
    return default_scores(RawSources.from_parquet(spark, source_dir), score_from)
