"""Logistic regression that scores rows with a plain column expression."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.scratch import materialize

Features = Mapping[str, Column]

# L2 penalty, in units of examples: it stabilises small training sets and weakens as they grow.
PRIOR_STRENGTH = 4.0
MAX_ITERATIONS = 50
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model whose log-odds are an intercept plus a weighted sum of mean-centred features."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)
    means: Mapping[str, float] = field(default_factory=dict)

    def probability(self, features: Features) -> Column:
        """Return each row's predicted probability, between 0 and 1 and never null."""
        log_odds = F.lit(self.intercept)
        for name, weight in self.weights.items():
            log_odds += _mean_centre(features[name], self.means[name]) * weight
        return 1 / (1 + F.exp(-log_odds))


def fit(
    examples: DataFrame, features: Features, label: Column, once_per: str | None = None
) -> LogisticModel:
    """Fit on rows with a non-null boolean ``label``, deduplicated per ``once_per`` key if given.

    Identical examples are aggregated into one weighted row, so with coarse features the large table
    is read once and the optimiser iterates over a small one. Null features are imputed with the
    mean. Unless both classes are present, the model predicts the smoothed base rate for every row.
    """
    aliases = {name: f"x{i}" for i, name in enumerate(features)}
    feature_columns = {
        aliases[name]: feature.cast("double") for name, feature in features.items()
    }
    group_keys = ["label", *feature_columns]
    labelled = examples.where(label.isNotNull()).withColumns(
        {"label": label.cast("int"), **feature_columns}
    )
    if once_per:
        labelled = labelled.select(once_per, *group_keys).distinct()
    # Sort so that floating-point sums don't depend on the input order.
    weighted_examples = materialize(
        labelled.groupBy(*group_keys).count().sortWithinPartitions(*group_keys),
        "examples",
    )

    num_examples, num_positives, *mean_values = weighted_examples.agg(
        zero_if_null(F.sum("count")),
        zero_if_null(F.sum(F.col("label") * F.col("count"))),
        *(_weighted_mean(F.col(alias)) for alias in feature_columns),
    ).first()
    if num_positives in (0, num_examples):
        return LogisticModel(
            math.log((num_positives + 1) / (num_examples - num_positives + 1))
        )

    means = dict(zip(features, mean_values))
    vector = array_to_vector(
        F.array(*(_mean_centre(F.col(aliases[n]), means[n]) for n in features))
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_examples,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(weighted_examples.select("label", "count", vector.alias("features")))
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(model.intercept, weights, means)


def _weighted_mean(value: Column) -> Column:
    weight = F.when(value.isNotNull(), F.col("count"))
    return F.coalesce(F.sum(value * weight) / F.sum(weight), F.lit(0.0))


def _mean_centre(feature: Column, mean: float) -> Column:
    return F.coalesce(feature.cast("double") - mean, F.lit(0.0))


def one_hot_encode(name: str, column: Column, categories: Iterable[str]) -> Features:
    """Build one indicator feature per category. Null and unseen values match no category."""
    return {f"{name}={category}": column == category for category in categories}


def log_bucket(value: Column, steps_per_doubling: int = 2) -> Column:
    """Return the integer bucket of a value's magnitude on a logarithmic scale."""
    return F.floor(F.log2(F.abs(value).cast("double") + 1) * steps_per_doubling)
