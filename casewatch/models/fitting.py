"""The two ways in which models are fitted: regression in MLlib, and a small likelihood inside a task."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from casewatch.errors import UnsettledFitError
from casewatch.workspace import materialize

RIDGE_PENALTY = 1e-4

_INVERSE_LINKS = {"binomial": "1 / (1 + exp(-({})))", "poisson": "exp({})"}
_FINITE_DIFFERENCE_STEP = 1e-4
_MIN_STEP_SIZE = 1e-9
_MAX_STEPS = 2000


class FitWarning(RuntimeWarning):
    """The most likely point of a fit lies on a bound of its parameters."""


def fit_regression(
    cells: DataFrame, features: Sequence[str], family: str
) -> Column | None:
    """Fit a 'binomial' or 'poisson' model to `label` with `weight`, given SQL expressions as features.

    Returns the fitted mean as a plain expression, so scoring needs neither vectors nor Python.
    Returns None if the labels do not vary, as there is then nothing to regress.
    """
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    training = materialize(
        cells.select(vector.alias("features"), col("label").cast("double"), "weight")
    )
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(training)
    terms = [
        f"{weight:.17e} * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return expr(
        _INVERSE_LINKS[family].format(" + ".join([f"{model.intercept:.17e}", *terms]))
    )


def seasonal_features(week_number: str, harmonics: int = 2) -> list[str]:
    """Sine and cosine waves over the weeks of a year."""
    return [
        f"{wave}({k} * {week_number} * pi() / 26)"
        for k in range(1, harmonics + 1)
        for wave in ("sin", "cos")
    ]


def maximize(
    objective: Callable[[np.ndarray], float],
    starts: Iterable[Sequence[float]],
    lower: Sequence[float],
    upper: Sequence[float],
) -> np.ndarray:
    """The peak of a smooth function of a few bounded parameters, by damped Newton steps from the best start.

    It raises UnsettledFitError if the function is still rising after the last step. Inside a task that fails the
    job, where a warning would only reach an executor's log.
    """
    point = max((np.clip(start, lower, upper) for start in starts), key=objective)
    for _ in range(_MAX_STEPS):
        slope = _derivative(objective, point)
        curvature = _derivative(lambda at: _derivative(objective, at), point)
        free = ~((point <= lower) & (slope < 0) | (point >= upper) & (slope > 0))
        # Dividing by the size of each curvature, not its sign, heads uphill even far from the peak.
        sizes, axes = np.linalg.eigh(curvature * np.outer(free, free))
        step = axes @ (
            axes.T @ (slope * free) / np.maximum(np.abs(sizes), _MIN_STEP_SIZE)
        )
        step /= max(1.0, np.abs(step).max())
        height = objective(point)
        while not objective(np.clip(point + step, lower, upper)) > height:
            step /= 2
            if not np.abs(step).max() > _MIN_STEP_SIZE:
                return point
        point = np.clip(point + step, lower, upper)
    raise UnsettledFitError(
        f"The fit did not settle within {_MAX_STEPS} steps; it stopped at {point}."
    )


def _derivative(function: Callable, point: np.ndarray) -> np.ndarray:
    shifts = _FINITE_DIFFERENCE_STEP * np.eye(len(point))
    return np.array(
        [function(point + shift) - function(point - shift) for shift in shifts]
    ) / (2 * _FINITE_DIFFERENCE_STEP)
