"""Empirical Bayes smoothing (Clayton and Kaldor, 1987): shrink small-area incidence towards the national rate."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from casewatch.functions.measures import per_100k
from casewatch.models.fitting import maximize
from casewatch.operators.incidence import municipal_years
from casewatch.operators.timeline import StudyPeriod

SHAPE_RANGE = (0.01, 1000.0)


def smoothed_incidence(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Return raw and smoothed incidence for each populated municipality in every epi year with cases.

    Each year's fit receives one row per municipality, regardless of the case count.
    """

    def smooth_year(pdf: pd.DataFrame) -> pd.DataFrame:
        if not pdf["n_cases"].any():
            return pd.DataFrame()
        shape, rate = fit_gamma_prior(
            pdf["n_cases"].to_numpy(float), pdf["populacao"].to_numpy(float)
        )
        return pdf.assign(
            cases_with_prior=pdf["n_cases"] + shape,
            people_with_prior=pdf["populacao"] + rate,
        )

    input_schema = "cod6 string, epi_year int, n_cases bigint, populacao bigint"
    return (
        municipal_years(cases, population, period)
        .where("populacao > 0")
        .select("cod6", "epi_year", "n_cases", "populacao")
        .groupBy("epi_year")
        .applyInPandas(
            smooth_year,
            f"{input_schema}, cases_with_prior double, people_with_prior double",
        )
        .select(
            "cod6",
            "epi_year",
            "n_cases",
            per_100k("n_cases").alias("raw_incidence"),
            per_100k("cases_with_prior", "people_with_prior").alias(
                "smoothed_incidence"
            ),
        )
    )


def fit_gamma_prior(counts: np.ndarray, populations: np.ndarray) -> tuple[float, float]:
    """Estimate the shape and rate of the gamma prior on risk by maximizing the Poisson-gamma marginal likelihood."""
    unique_counts, frequencies = np.unique(counts, return_counts=True)
    overall_risk = counts.sum() / populations.sum()

    def log_likelihood(parameters: np.ndarray) -> float:
        shape, mean_risk = np.exp(parameters)
        odds = mean_risk * populations / shape
        log_binom_sum = frequencies @ [
            _log_gamma_ratio(n + 1, shape - 1) - math.lgamma(shape)
            for n in unique_counts
        ]
        return (
            log_binom_sum - shape * np.log1p(odds).sum() - counts @ np.log1p(1 / odds)
        )

    low, high = np.log(SHAPE_RANGE)
    initial_guesses = [
        (log_shape, math.log(overall_risk)) for log_shape in np.linspace(low, high, 24)
    ]
    shape, mean_risk = np.exp(
        maximize(log_likelihood, initial_guesses, (low, -np.inf), (high, np.inf))
    )
    return shape, shape / mean_risk


def _log_gamma_ratio(base: float, offset: float) -> float:
    """Return lgamma(base + offset) - lgamma(base), using Stirling's series for a large base to avoid cancellation."""
    if base < 1000:
        return math.lgamma(base + offset) - math.lgamma(base)
    shifted = base + offset
    return (
        (shifted - 0.5) * math.log1p(offset / base)
        + offset * (math.log(base) - 1)
        + (1 / shifted - 1 / base) / 12
    )
