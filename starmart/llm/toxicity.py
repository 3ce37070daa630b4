"""Toxicity scoring with weak supervision.

1. Apply lexicon and regex labelling functions (LFs) to every document. Labelled examples, if
   provided, add learned lexicons that cover languages and slang missing from the built-in ones.
2. Fit a generative label model to the votes on the whole corpus to estimate the accuracy of each
   LF and the correlations between them.
3. Train a linear classifier on the label model's posteriors. Its features include individual terms
   as well as LF votes, so it can down-weight a harmless word in an otherwise accurate lexicon.

A score depends only on the text. Only counts and a bounded sample are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import documents
from starmart.llm.label_model import NO_VOTE_PRIOR, LabelModel, sigmoid
from starmart.llm.tasks import make_batch_udf, store
from starmart.llm.terms import Lexicon, learn_lexicons
from starmart.llm.toxicity_voters import (
    LABELLING_FUNCTIONS,
    FeatureExtractor,
    LabellingFunction,
)

THRESHOLD = 0.5
LEARNED_LEXICONS = 3

_LEARNED_PRIOR = 0.9
_SENTENCE_CHARS = 40
_L2_PENALTY = 0.1
_TRAINING_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic classifier, with its feature extractor and the label model used to train it."""

    panel: FeatureExtractor
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, feature_ids = _pairs(self.panel.features(texts))
        return pa.array(
            sigmoid(
                self.bias + np.bincount(rows, self.weights[feature_ids], len(texts))
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with the toxicity of each full text, from 0 to 1.

        Null or empty text scores the same as any text on which no LF fires. Other columns pass
        through, duplicate rows are preserved, and empty input produces empty output.
        """
        toxicity_udf = make_batch_udf(docs.sparkSession, self.probabilities, "double")
        return docs.withColumn("score", toxicity_udf(documents.text()))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with all columns unchanged."""
        toxicity_udf = make_batch_udf(docs.sparkSession, self.probabilities, "double")
        return docs.where(toxicity_udf(documents.text()) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_labelled: int = 30_000,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Lexicons are learned from at most ``max_labelled`` labels, and the classifier from the posterior
    labels of at most ``max_examples`` texts, both sampled by hash. Votes are counted over all
    distinct texts. Null labels and ids are ignored, and conflicting labels resolve to toxic.
    Without labels, only ``labelling_functions`` are used. A model trained on an empty corpus scores
    nothing as toxic.
    """
    examples = _sample_labelled_texts(docs, labels, max_labelled)
    extractor = FeatureExtractor(
        [*_learn_labelling_functions(examples), *labelling_functions]
    )

    features_udf = make_batch_udf(docs.sparkSession, extractor.features, "array<int>")
    texts = docs.select(documents.text().alias("text"))
    features_df = texts.select(
        F.xxhash64("text").alias("text_hash"), features_udf("text").alias("features")
    )
    known_labels = F.broadcast(examples.select("text_hash", "label"))
    features_df = store(
        features_df.distinct().join(known_labels, "text_hash", "left"), "votes"
    )

    label_model, num_texts = _fit_label_model(features_df, extractor)
    sample_key = F.pmod("text_hash", F.lit(max(num_texts, 1)))
    sample = (
        features_df.where(sample_key < max_examples)
        .orderBy(sample_key, "text_hash")
        .limit(max_examples)
    )
    features, counts, gold_labels = _count_feature_patterns(sample)
    posterior = label_model.posterior(_build_label_matrix(features, extractor))
    targets = np.where(np.isnan(gold_labels), posterior, gold_labels)
    weights, bias = _fit_logistic(features, counts, targets, len(extractor.names))
    return ToxicityModel(extractor, label_model, weights, bias)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame | None, limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows of ``label``, ``text`` and ``text_hash``.

    Exact and near duplicates are reduced to one text so they do not inflate support for rare words.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", documents.text().alias("text"))
    labelled_texts = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    duplicate_groups = labelled_texts.groupBy(_min_sentence_hash())
    deduplicated = duplicate_groups.agg(
        F.max(F.struct("label", "text")).alias("example")
    ).select("example.*")
    return store(deduplicated.withColumn("text_hash", F.xxhash64("text")), "labelled")


def _min_sentence_hash() -> Column:
    sentences = F.filter(
        F.split("text", r"\."), lambda part: F.length(part) >= _SENTENCE_CHARS
    )
    hashes = F.transform(sentences, lambda sentence: F.xxhash64(sentence))
    return F.coalesce(F.array_min(hashes), F.xxhash64("text"))


def _learn_labelling_functions(examples: DataFrame) -> list[LabellingFunction]:
    """Build one LF per learned lexicon, plus a dense LF over the union of their terms."""
    lexicons = learn_lexicons(examples, LEARNED_LEXICONS)
    if all_terms := sorted({term for lexicon in lexicons for term in lexicon.terms}):
        lexicons.append(Lexicon(tuple(all_terms), dense=True))
    return [
        LabellingFunction(f"learned_{n}", _LEARNED_PRIOR, *lexicon)
        for n, lexicon in enumerate(lexicons, 1)
    ]


def _fit_label_model(
    features_df: DataFrame, extractor: FeatureExtractor
) -> tuple[LabelModel, int]:
    """Fit the label model on vote pattern counts and return it with the total text count.

    The number of patterns is bounded by the possible LF combinations, not by the corpus size.
    """
    votes = F.filter("features", lambda feature: feature < len(extractor.voters))
    patterns, counts, labels = _count_feature_patterns(
        features_df.withColumn("features", votes)
    )
    priors = np.array([lf.belief for lf in extractor.voters])
    return LabelModel.fit(
        _build_label_matrix(patterns, extractor), counts, labels, priors
    ), int(counts.sum())


def _count_feature_patterns(
    features_df: DataFrame,
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Count distinct (features, label) pairs in deterministic order. Missing labels are NaN."""
    rows = features_df.groupBy("features", "label").count().collect()
    rows.sort(key=lambda row: (row.features, str(row.label)))
    features = pa.array([row.features for row in rows], pa.list_(pa.int32()))
    counts, labels = (
        np.array([row[name] for row in rows], float) for name in ("count", "label")
    )
    return features, counts, labels


def _pairs(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return features.value_parent_indices().to_numpy(), features.flatten().to_numpy()


def _build_label_matrix(
    features: pa.ListArray, extractor: FeatureExtractor
) -> np.ndarray:
    rows, feature_ids = _pairs(features)
    is_vote = feature_ids < len(extractor.voters)
    votes = np.zeros((len(features), len(extractor.voters)), bool)
    votes[rows[is_vote], feature_ids[is_vote]] = True
    return votes


def _fit_logistic(
    features: pa.ListArray, counts: np.ndarray, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on soft targets using Rprop (Riedmiller and Braun, 1993).

    Each weight has its own step size, so rare and common features converge equally fast.
    """
    rows, feature_ids = _pairs(features)
    rows = np.append(rows, np.arange(len(features)))
    feature_ids = np.append(feature_ids, np.full(len(features), num_features))
    prior_mean = np.append(np.zeros(num_features), np.log(NO_VOTE_PRIOR))
    weights = prior_mean.copy()
    step_sizes = np.full(num_features + 1, 0.1)
    prev_grad = np.zeros(num_features + 1)
    for _ in range(_TRAINING_STEPS):
        errors = counts * (
            sigmoid(np.bincount(rows, weights[feature_ids], len(features))) - targets
        )
        grad = np.bincount(
            feature_ids, errors[rows], num_features + 1
        ) + _L2_PENALTY * (weights - prior_mean)
        sign_changed = grad * prev_grad < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, grad * prev_grad > 0], [0.5, 1.2], 1.0),
            1.0,
        )
        prev_grad = np.where(sign_changed, 0, grad)
        weights -= step_sizes * np.sign(prev_grad)
    return weights[:-1], float(weights[-1])
