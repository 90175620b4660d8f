"""Queries for reporting delays and the nowcasts that correct for them."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.operators import delay, nowcast, timeliness
from casewatch.plans.publish import publish_curve
from casewatch.workspace import new_folder


def national_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cumulative share of mature cases entered, by days since onset."""
    return publish_curve(Dataset(spark, data_dir).cases, new_folder(spark, "curve"))


def delay_base_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why national rows are included in or excluded from the delay curve's denominator."""
    dataset = Dataset(spark, data_dir)
    return delay.base_funnel(dataset.cases, dataset.snapshot)


def snapshot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curve's denominator with each entry date as the snapshot, to expose mistyped future dates."""
    return delay.snapshot_candidates(Dataset(spark, data_dir).cases)


def delay_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of cases entered within one, two, three, four and six weeks."""
    return delay.completeness_at_checkpoints(Dataset(spark, data_dir).cases)


def reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by state, onset week and reporting delay in weeks."""
    dataset = Dataset(spark, data_dir)
    return timeliness.reporting_triangle(
        dataset.cases, dataset.population, dataset.period
    )


def delay_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's delay curve with the national curve."""
    dataset = Dataset(spark, data_dir)
    return timeliness.curve_by_state(
        dataset.cases, dataset.population, dataset.snapshot
    )


def delay_curve_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the national delay curve as of each past month end."""
    dataset = Dataset(spark, data_dir)
    return timeliness.curve_as_of(
        dataset.cases, dataset.period.first_day, dataset.snapshot
    )


def delay_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year change in reporting delay."""
    dataset = Dataset(spark, data_dir)
    return timeliness.drift_by_year(dataset.cases, dataset.period)


def truncation_adjusted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay curve from all cohorts, adjusted for right truncation."""
    dataset = Dataset(spark, data_dir)
    return timeliness.truncation_adjusted_curve(dataset.cases, dataset.snapshot)


def notifier_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute care-seeking and data entry delays per municipality."""
    dataset = Dataset(spark, data_dir)
    return timeliness.notifier_timeliness(dataset.cases, dataset.population)


def nowcast_regional_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the region's daily case counts, correcting for reporting delay."""
    dataset = Dataset(spark, data_dir)
    return nowcast.regional_daily(dataset.cases, dataset.members, dataset.history)


def nowcast_municipal_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast cases and incidence per municipality for the last twelve weeks."""
    dataset = Dataset(spark, data_dir)
    return nowcast.municipal_weekly(dataset.cases, dataset.population, dataset.history)


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nowcasts against the final observed case counts."""
    dataset = Dataset(spark, data_dir)
    return nowcast.backtest(dataset.cases, dataset.members, dataset.period)


def situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's year-to-date figures with the previous year, and nowcast recent weeks."""
    dataset = Dataset(spark, data_dir)
    return nowcast.situation_report(
        dataset.cases, dataset.members, dataset.population, dataset.history
    )
