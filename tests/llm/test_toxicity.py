"""Tests for toxicity scoring on simulated votes and held-out labels. Toxic examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, toxicity
from starmart.llm.label_model import LabelModel
from starmart.llm.toxicity_voters import LABELLING_FUNCTIONS, FeatureExtractor
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import to_multiset


def fit_without_labels(votes):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    missing_labels = np.full(len(counts), np.nan)
    prior_precisions = np.full(votes.shape[1], 0.7)
    return LabelModel.fit(
        patterns, counts.astype(float), missing_labels, prior_precisions
    )


@pytest.fixture(scope="module")
def simulated():
    """Simulate true labels and votes from five independent labelling functions, best to worst."""
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.6, 0.5, 0.3], [0.005, 0.01, 0.03, 0.05, 0.15]
    )
    return true_labels, rng.random(vote_rates.shape) < vote_rates


def test_label_model_estimates_precisions_without_labels(simulated):
    true_labels, votes = simulated
    model = fit_without_labels(votes)
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.precisions == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.08
    )
    assert set(model.parents) == {-1}
    accuracy = ((model.posterior(votes) >= 0.5) == true_labels).mean()
    assert accuracy > max(
        ((votes.sum(axis=1) >= min_votes) == true_labels).mean()
        for min_votes in range(1, 6)
    )


def test_correlated_labelling_functions_are_not_double_counted(simulated):
    _, votes = simulated
    model = fit_without_labels(votes[:, [0, 1, 2, 3, 4, 4, 4, 4]])
    assert (
        model.correlations[4:, 4:].min() > 0.95 and abs(model.correlations[0, 4]) < 0.1
    )
    assert model.posterior(np.arange(8)[None] >= 4)[0] < 0.2


def test_feature_extractor_matches_words_stems_and_patterns():
    extractor = FeatureExtractor(LABELLING_FUNCTIONS)
    texts = [
        "«IDIOTIC», really.",
        "Oh, shut up!",
        "Thanks for the scumble and the moraine",
        "",
    ]
    features = extractor.features(pa.array(texts)).to_pylist()
    feature_names = [
        [extractor.names[feature] for feature in doc_features]
        for doc_features in features
    ]
    assert feature_names == [
        ["insults", "idiot*"],
        ["dismissals"],
        ["courtesy", "thanks"],
        [],
    ]


def test_meets_precision_and_recall_thresholds_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_pdf = queries.toxicity_scores(spark, input_dir).toPandas()
    assert len(scored_pdf) == queries.read_table(spark, input_dir, "documents").count()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]

    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        queries.read_table(spark, input_dir, "labels").toPandas()
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    # Recall is limited because about 5% of the texts labelled toxic contain no offensive words.
    assert (
        true_positives >= 0.9 * held_out_pdf.toxic.sum()
        and true_positives >= 0.95 * held_out_pdf.predicted.sum()
    )


def test_scores_ignore_held_out_labels_and_other_columns(spark, corpus_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = [
        to_multiset(queries.toxicity_scores(spark, input_dir))
        for input_dir in (corpus_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_learns_slang_from_bounded_sample_with_null_and_conflicting_labels(spark):
    rows = [
        (n, generate_text(30, n) + f" zorgl{'ub' * (n % 3)}" * (n % 5 == 0))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = toxicity.train_toxicity(
        create_documents_df(spark, rows), labels_df, max_labelled=150
    )
    slang_score, neutral_score = model.probabilities(
        pa.array(["What a ZORGLISH idea", "What an idea"])
    )
    assert slang_score.as_py() > 0.9 and neutral_score.as_py() < 0.1


def test_handles_edge_case_rows_without_labels(small_batches):
    toxic_rows = [(50, f"{generate_text(30_000, seed=8)} you stupid idiot")] * 2
    docs_df = create_documents_df(small_batches, make_edge_case_rows() + toxic_rows)
    model = toxicity.train_toxicity(docs_df)
    scored_df = model.score(docs_df)
    filtered_df = model.drop_toxic(docs_df)
    expected = [
        (doc_id, doc_id == 50, True) for doc_id, _ in make_edge_case_rows() + toxic_rows
    ]
    predictions_df = scored_df.selectExpr(
        "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1"
    )
    assert to_multiset(predictions_df) == to_multiset(expected)
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_rows()
    )
    assert preserves_conflicting_columns(
        scored_df, "score"
    ) and preserves_conflicting_columns(filtered_df)


def test_empty_input_returns_no_rows(spark, no_documents):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert (
        toxicity.train_toxicity(no_documents, labels_df).score(no_documents).collect()
        == []
    )
