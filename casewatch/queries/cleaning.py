"""Queries that validate, cast and deduplicate the case table."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.operators import duplicates, places, quality
from casewatch.plans import curate
from casewatch.workspace import new_folder


def typed_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed cases, quarantining those that cannot be dated."""
    folder = new_folder(spark, "typed")
    return curate.store_typed_cases(
        Dataset(spark, data_dir).cases, f"{folder}/cases", f"{folder}/quarantine"
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date parsing failures by cause."""
    return quality.date_parse_audit(Dataset(spark, data_dir).cases)


def consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that fail cross-field consistency checks, and count them per file and rule."""
    return curate.store_violations(
        Dataset(spark, data_dir).cases, new_folder(spark, "violations")
    )


def epi_week_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the reported onset weeks match the onset dates or follow the ISO calendar."""
    return quality.epi_week_audit(Dataset(spark, data_dir).cases)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each field by state and file."""
    dataset = Dataset(spark, data_dir)
    return quality.field_completeness(dataset.cases, dataset.population)


def coded_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each coded field and flag those not in its code list."""
    return quality.coded_value_profile(Dataset(spark, data_dir).cases)


def unknown_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched municipality codes, with a suggested correction where available."""
    dataset = Dataset(spark, data_dir)
    return places.unknown_codes(dataset.cases, dataset.population)


def repair_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed dates, weeks and municipality codes, write the cases, and count the repairs."""
    return curate.write_repaired_cases(
        Dataset(spark, data_dir).cases, new_folder(spark, "repaired")
    )


def deduplicate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated records, and count the duplicates dropped per file."""
    return curate.write_deduplicated_cases(
        Dataset(spark, data_dir).cases, new_folder(spark, "deduplicated")
    )


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster notifications that likely refer to the same patient and illness episode."""
    return duplicates.illness_clusters(Dataset(spark, data_dir).cases)
