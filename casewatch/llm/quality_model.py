"""Logistic regression classifier for document quality, using vocabulary-independent features."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit

from casewatch.llm.text_profile import (
    CHARACTER_CLASSES,
    CharacterClassCounter,
    profile_text,
)
from casewatch.llm.texts import map_texts, cache_per_worker

FEATURES = (
    *(f"{name} share" for name in CHARACTER_CLASSES),
    "log words",
    "log word length",
    "short word share",
    "distinct word share",
    "repeated word share",
    "repeated line share",
)
RIDGE = 1.0

_SHORT_WORD_BYTES = 3
_TOLERANCE = 1e-9


def extract_features(spark: SparkSession) -> Column:
    """Return an array column with the `FEATURES` of each document's text."""
    get_class_counter = cache_per_worker(spark, CharacterClassCounter)

    def compute_features(text: bytes) -> list[float]:
        profile = profile_text(text)
        class_counts = get_class_counter()(text)
        n_words = max(len(profile.words), 1)
        return [
            *np.sqrt(class_counts / max(class_counts.sum(), 1)).tolist(),
            math.log(n_words),
            math.log1p(profile.word_chars / n_words),
            sum(map(_SHORT_WORD_BYTES.__ge__, map(len, profile.words))) / n_words,
            len(set(profile.words)) / n_words,
            profile.n_repeat_words / n_words,
            profile.n_dup_lines / max(profile.n_lines, 1),
        ]

    return map_texts(compute_features, pa.list_(pa.float64()))


def fit_log_likelihood_ratio(
    examples: np.ndarray, labels: np.ndarray, feature_column: Column
) -> tuple[Column, float]:
    """Fit the classifier and return the good-to-bad log-likelihood ratio column and the training set's prior log odds.

    If either class has no training examples, the features are uninformative and the log-likelihood ratio is zero.
    """
    prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return lit(0.0), prior_log_odds
    means = examples.mean(axis=0)
    scales = np.maximum(examples.std(axis=0), 0.01)
    design_matrix = np.column_stack([(examples - means) / scales, np.ones(len(labels))])
    *weights, intercept = logistic_regression(design_matrix, labels)
    coefficients = np.array(weights) / scales
    terms = (
        feature_column[index] * coefficient
        for index, coefficient in enumerate(coefficients.tolist())
    )
    return (
        sum(terms, lit(float(intercept - coefficients @ means - prior_log_odds))),
        prior_log_odds,
    )


def logistic_regression(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit one weight per column using Newton's method with step halving. L2 regularization ensures convergence."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - RIDGE * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
        if improvement < _TOLERANCE:
            return weights
