"""Logistic regression on features written as SQL, and how well its scores rank."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from math import log
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Scores that agree to this many decimals count as tied, which bounds their histogram.
_SCORE_DECIMALS = 4

# Coefficients are cut to this many decimals, so that the order in which tasks finish can't show in a score.
_COEFFICIENT_DECIMALS = 4


class ScoringResult(NamedTuple):
    """A model's rows, and its quality on data that it didn't learn from, with any facts about the fit."""

    rows: DataFrame
    quality: dict[str, float | None]


class LogisticModel(NamedTuple):
    """An intercept and a coefficient for each feature's SQL expression, and the iterations that the fit took."""

    intercept: float
    coefficients: dict[str, float]
    iterations: int = 0

    def probability(self) -> Column:
        """The predicted probability as one expression, so that scoring stays in generated code."""
        terms = [
            f"{self.intercept}D",
            *(
                f"{weight}D * {feature}"
                for feature, weight in self.coefficients.items()
            ),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_logistic(examples: DataFrame, features: Mapping[str, str]) -> LogisticModel:
    """Fit the 0/1 column ``label``; a null feature counts as 0. Without both labels, predict their smoothed rate."""
    size, positives = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, size):
        return LogisticModel(log((positives + 1) / (size - positives + 1)), {})

    terms = [f"coalesce(double({feature}), 0D)" for feature in features.values()]
    vectors = examples.select(
        "label", array_to_vector(expr(f"array({', '.join(terms)})")).alias("features")
    )
    # The penalty weighs as much as a few examples: it steadies a small sample and vanishes in a large one.
    # With so few features, this estimator's Newton steps need a fifth of the passes that LogisticRegression does.
    fitted = GeneralizedLinearRegression(
        family="binomial", regParam=5 / size, maxIter=MAX_ITERATIONS
    ).fit(vectors)
    iterations = fitted.summary.numIterations
    if iterations >= MAX_ITERATIONS:
        logger.warning(
            "The logistic regression did not converge in %d iterations.", iterations
        )
    weights = [
        round(float(weight), _COEFFICIENT_DECIMALS) for weight in fitted.coefficients
    ]
    intercept = round(fitted.intercept, _COEFFICIENT_DECIMALS)
    return LogisticModel(intercept, dict(zip(terms, weights, strict=True)), iterations)


def compute_auc_metrics(
    examples: DataFrame, rankings: Mapping[str, str]
) -> dict[str, float | None]:
    """The number of ``examples`` and the area under the ROC curve of each named ranking, a SQL value from 0 to 1.

    Ties count half. The area is None unless both labels occur.
    """
    stacked = ", ".join(
        f"'{name}', round(double({value}), {_SCORE_DECIMALS})"
        for name, value in rankings.items()
    )
    ranked = examples.selectExpr(
        "label", f"stack({len(rankings)}, {stacked}) AS (ranking, value)"
    )
    histogram = ranked.groupBy("ranking", "value").agg(
        expr("count_if(label = 1)"), expr("count_if(label = 0)")
    )
    bins = sorted(histogram.collect())

    quality: dict[str, float | None] = {}
    for name in rankings:
        wins = positives = negatives = 0
        for _, _, ones, zeros in (row for row in bins if row.ranking == name):
            wins += ones * (negatives + zeros / 2)
            positives = positives + ones
            negatives = negatives + zeros
        quality["examples"] = positives + negatives
        quality[name] = (
            wins / (positives * negatives) if positives and negatives else None
        )
    return quality
