"""Epidemiological and operational indicators for dashboards and situation reports."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.operators import (
    clinical,
    health_units,
    incidence,
    investigations,
    outbreaks,
    referrals,
)


def case_definition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notified, probable, confirmed and discarded cases per state and epi year."""
    dataset = Dataset(spark, data_dir)
    return incidence.case_definition_counts(
        dataset.cases, dataset.population, dataset.period
    )


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly epidemic curve for each member municipality."""
    dataset = Dataset(spark, data_dir)
    return incidence.weekly_incidence(
        dataset.cases, dataset.members, dataset.population, dataset.period
    )


def incidence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly cases, deaths and incidence from municipal to national level."""
    dataset = Dataset(spark, data_dir)
    return incidence.incidence_rollup(dataset.cases, dataset.population, dataset.period)


def top_incidence_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by incidence per state and epi year."""
    dataset = Dataset(spark, data_dir)
    return incidence.top_incidence(dataset.cases, dataset.population, dataset.period)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each state's weekly case counts and compare them with the previous month and year."""
    dataset = Dataset(spark, data_dir)
    return incidence.weekly_trend(dataset.cases, dataset.population, dataset.period)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start, peak and end of each state's season."""
    dataset = Dataset(spark, data_dir)
    return incidence.season_summary(dataset.cases, dataset.population, dataset.period)


def endemic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's current weeks with the same weeks of previous years."""
    dataset = Dataset(spark, data_dir)
    return outbreaks.endemic_channel(dataset.cases, dataset.population, dataset.period)


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of weeks in which a municipality's cases are well above its recent baseline."""
    dataset = Dataset(spark, data_dir)
    return outbreaks.outbreak_episodes(
        dataset.cases, dataset.population, dataset.period
    )


def age_sex_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age and sex distribution of cases, with hospitalization and fatality rates."""
    dataset = Dataset(spark, data_dir)
    return clinical.age_sex_severity(dataset.cases, dataset.members, dataset.period)


def clinical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each symptom and comorbidity by final classification."""
    dataset = Dataset(spark, data_dir)
    return clinical.clinical_profile(dataset.cases, dataset.members)


def symptom_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure symptom co-occurrence in confirmed cases."""
    return clinical.symptom_cooccurrence(Dataset(spark, data_dir).cases)


def frequent_clinical_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent exact combinations of symptoms and comorbidities."""
    return clinical.frequent_patterns(Dataset(spark, data_dir).cases)


def comorbidity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the increase in hospitalization risk associated with each comorbidity."""
    return clinical.comorbidity_risk(Dataset(spark, data_dir).cases)


def lab_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly volume and positivity rate of each laboratory test."""
    dataset = Dataset(spark, data_dir)
    return clinical.lab_positivity(dataset.cases, dataset.period)


def pregnancy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases in pregnancy by trimester, state and epi year."""
    dataset = Dataset(spark, data_dir)
    return clinical.pregnancy_cases(dataset.cases, dataset.population, dataset.period)


def closure_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count investigations closed within 60 days, per state."""
    dataset = Dataset(spark, data_dir)
    return investigations.closure_timeliness(
        dataset.cases, dataset.population, dataset.snapshot
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue investigations per state and week."""
    dataset = Dataset(spark, data_dir)
    return investigations.open_backlog(
        dataset.cases, dataset.population, dataset.period
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each health unit's longest reporting gap and the time since its last notification."""
    dataset = Dataset(spark, data_dir)
    return health_units.reporting_gaps(dataset.cases, dataset.snapshot)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of data entry delay, per health unit and nationally."""
    return health_units.entry_delay_quantiles(Dataset(spark, data_dir).cases)


def approx_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting health units per state, by week, by year and overall."""
    dataset = Dataset(spark, data_dir)
    return health_units.reporting_units(
        dataset.cases, dataset.population, dataset.period
    )


def patient_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix from municipality of residence to municipality of notification."""
    dataset = Dataset(spark, data_dir)
    return referrals.flow_matrix(dataset.cases, dataset.population, dataset.members)


def referral_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive catchment areas from patient flows."""
    dataset = Dataset(spark, data_dir)
    return referrals.catchments(dataset.cases, dataset.population)


def referral_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score municipalities as referral hubs based on patient inflow."""
    dataset = Dataset(spark, data_dir)
    return referrals.hub_rank(dataset.cases, dataset.population)
