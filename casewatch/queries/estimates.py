"""Model queries. Predictive models train on the years before `HOLD_OUT_YEAR` and also return the actual outcome."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casewatch.models import (
    case_risk,
    clinical_pictures,
    delay_distribution,
    entry_delay,
    forecast,
    interval_nowcast,
    smoothing,
)
from casewatch.dataset import Dataset

HOLD_OUT_YEAR = 2025
NOWCAST_CUT_OFF = date(HOLD_OUT_YEAR, 4, 12)


def smoothed_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly municipal incidence with shrinkage towards the national rate."""
    dataset = Dataset(spark, data_dir)
    return smoothing.smoothed_incidence(
        dataset.cases, dataset.population, dataset.period
    )


def fit_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal delay distribution for each state."""
    dataset = Dataset(spark, data_dir)
    return delay_distribution.lognormal_by_state(
        dataset.cases, dataset.population, dataset.snapshot
    )


def regional_curve_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regional delay curve and its 95% bootstrap confidence band with the national curve."""
    dataset = Dataset(spark, data_dir)
    return delay_distribution.regional_band(
        dataset.cases, dataset.members, dataset.snapshot
    )


def symptom_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group probable cases into four clusters by symptoms."""
    return clinical_pictures.symptom_clusters(Dataset(spark, data_dir).cases)


def confirmation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of confirmation for each recent notification."""
    dataset = Dataset(spark, data_dir)
    return case_risk.confirmation_scores(
        dataset.cases, dataset.period, f"{HOLD_OUT_YEAR}01"
    )


def hospitalization_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of hospitalization for each recent patient."""
    dataset = Dataset(spark, data_dir)
    return case_risk.admission_scores(
        dataset.cases, dataset.period, f"{HOLD_OUT_YEAR}01"
    )


def entry_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the entry delay for each recent mature case."""
    dataset = Dataset(spark, data_dir)
    return entry_delay.predict_delays(
        dataset.cases, dataset.snapshot, date(HOLD_OUT_YEAR, 1, 1)
    )


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's weekly cases two weeks ahead, over a full epi year."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_year(
        dataset.cases, dataset.population, dataset.period, HOLD_OUT_YEAR
    )


def probabilistic_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each state's latest eight weeks with 90% intervals, as of a past seasonal peak."""
    dataset = Dataset(spark, data_dir)
    return interval_nowcast.nowcast_with_intervals(
        dataset.cases, dataset.population, NOWCAST_CUT_OFF
    )
