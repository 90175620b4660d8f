"""Parametric delay distributions for areas with few cases, and confidence bands for empirical delay curves."""

import math
import warnings
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf

from casewatch.models.fitting import FitWarning, maximize
from casewatch.operators.delay import (
    DEFAULT_RULES,
    CurveRules,
    delay_histogram,
    mature_cases,
    cases_with_valid_delay,
)
from casewatch.operators.places import NOTIFIER_COLUMN, with_roles, with_state
from casewatch.operators.timeliness import curves_with_national, delays_and_horizons

MIN_ROWS = 100
MIN_DISTINCT_DELAYS = 3

# Search bounds for log(median) and log(sigma), as some samples have no finite maximum likelihood estimate.
_LOG_LIMITS = np.array([20.0, 5.0])


def lognormal_by_state(
    cases: DataFrame,
    population: DataFrame,
    snapshot: date | None,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a maximum likelihood log-normal delay distribution for each notifying state with enough cases.

    Recent cohorts are included. Each state's fit receives one row per day of delay, regardless of the case count.
    """

    def fit_state(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        days, events, horizons = (
            counts_pdf[name].to_numpy() for name in ("dias", "n_events", "n_horizons")
        )
        if events.sum() < MIN_ROWS or np.count_nonzero(events) < MIN_DISTINCT_DELAYS:
            return pd.DataFrame()
        median, sigma = fit_truncated_lognormal(days, events, horizons)
        return (
            counts_pdf[["uf"]]
            .head(1)
            .assign(n_rows=events.sum(), median_days=median, sigma=sigma)
        )

    valid_cases = cases_with_valid_delay(
        with_state(cases, population, NOTIFIER_COLUMN), rules
    )
    by_state = delays_and_horizons(valid_cases, snapshot, "uf", rules=rules).groupBy(
        "uf"
    )
    return by_state.applyInPandas(
        fit_state, "uf string, n_rows bigint, median_days double, sigma double"
    )


def fit_truncated_lognormal(
    days: np.ndarray, events: np.ndarray, horizons: np.ndarray
) -> tuple[float, float]:
    """Estimate the median and log-scale sigma of delays binned by day and right-truncated at their horizons."""
    log_midpoints = np.log(days + 0.5)
    mean_log = np.average(log_midpoints, weights=events)
    variance = np.average((log_midpoints - mean_log) ** 2, weights=events)
    log_starts = np.where(days > 0, np.log(np.maximum(days, 1)), -np.inf)
    log_ends = np.log(days + 1.0)

    def log_likelihood(parameters: np.ndarray) -> float:
        z_low, z_high = (
            (edges - parameters[0]) / math.exp(parameters[1])
            for edges in (log_starts, log_ends)
        )
        return (
            events @ _log_normal_mass(z_low, z_high)
            - horizons @ _log_normal_mass(-np.inf, z_high)
        ) / events.sum()

    initial_guesses = [(mean_log, math.log(variance) / 2), (mean_log, 0.0)]
    optimum = maximize(log_likelihood, initial_guesses, -_LOG_LIMITS, _LOG_LIMITS)
    median, sigma = np.exp(optimum)
    if (np.abs(optimum) >= _LOG_LIMITS).any():
        warnings.warn(
            f"The delay fit ended on a bound: median {median}, sigma {sigma}.",
            FitWarning,
            stacklevel=2,
        )
    return median, sigma


def regional_band(
    cases: DataFrame,
    members: DataFrame,
    snapshot: date | None,
    level: float = 0.95,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the regional delay curve, its bootstrap confidence band and the national curve used as its proxy.

    Resampling the region's mature cases makes each day's count binomial, so the band is computed from binomial
    quantiles. This equals a bootstrap with infinitely many resamples, without Monte Carlo noise or replicated rows.
    """

    @pandas_udf("double")
    def bootstrap_quantile(
        n_base: pd.Series, share: pd.Series, probability: pd.Series
    ) -> pd.Series:
        return (
            pd.Series(map(binomial_quantile, n_base, share, probability), dtype=float)
            / n_base
        )

    counts = delay_histogram(
        with_roles(mature_cases(cases, snapshot, rules), members), "regional"
    )
    return (
        curves_with_national(counts, "regional", rules)
        .where("regional")
        .select(
            "dias",
            "n_base",
            col("f").alias("f_region"),
            "f_national",
            bootstrap_quantile("n_base", "f", lit((1 - level) / 2)).alias("band_low"),
            bootstrap_quantile("n_base", "f", lit((1 + level) / 2)).alias("band_high"),
        )
    )


def binomial_quantile(n: int, share: float, probability: float) -> int:
    """Return the smallest count at which the Binomial(n, share) CDF is at least `probability`."""
    if share in (0, 1):
        return int(n * share)
    half_width = 10 * math.sqrt(n * share * (1 - share)) + 20
    counts = np.arange(
        max(0, int(n * share - half_width)), min(n, int(n * share + half_width)) + 1
    )
    ratios = (n - counts[:-1]) / counts[1:] * share / (1 - share)
    log_masses = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return int(counts[np.searchsorted(cumulative, probability * cumulative[-1])])


def _log_normal_mass(low: np.ndarray | float, high: np.ndarray) -> np.ndarray:
    """Return log P(low < Z < high) for a standard normal Z, using the nearer tail for numerical stability."""
    signed_scale = np.where(low > 0, 1.0, -1.0) / math.sqrt(2)
    erfc = np.vectorize(math.erfc, otypes=[float])
    return np.log(
        np.maximum(
            np.abs(erfc(signed_scale * low) - erfc(signed_scale * high)) / 2,
            np.finfo(float).tiny,
        )
    )
