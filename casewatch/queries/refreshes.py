"""Queries that apply a refresh (a new download of some yearly files) and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.operators import linkage, revisions
from casewatch.plans.refresh import CaseStore, CurveStore, ExtractStore
from casewatch.workspace import new_folder


def refresh_case_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the case store, merge in the new download, and summarize the resulting table."""
    dataset = Dataset(spark, data_dir)
    store = CaseStore(spark, new_folder(spark, "case-store"))
    store.create(dataset.cases)
    return store.refresh(dataset.refresh)


def republish_extract_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract, republish it with the new download, and report the changes per epi year."""
    dataset = Dataset(spark, data_dir)
    output_folder = new_folder(spark, "republished-extract")
    store = ExtractStore(spark, new_folder(spark, "extract-store"), dataset.members)
    store.create(dataset.cases)
    store.publish(output_folder)
    changes_df = store.refresh(dataset.refresh)
    store.publish(output_folder)
    return changes_df


def update_delay_curve_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curve, then update it incrementally using only the new download and the stored counts."""
    dataset = Dataset(spark, data_dir)
    store = CurveStore(spark, new_folder(spark, "cohorts"), new_folder(spark, "curve"))
    store.create(dataset.cases)
    return store.refresh(dataset.refresh)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records added or removed in the new download."""
    dataset = Dataset(spark, data_dir)
    return revisions.refresh_diff(dataset.cases, dataset.refresh)


def weekly_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published weekly counts revised by the new download."""
    dataset = Dataset(spark, data_dir)
    return revisions.weekly_revisions(
        dataset.cases, dataset.refresh, dataset.population
    )


def link_revised_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each case in the new download to its previous version, and report corrections and reclassifications."""
    dataset = Dataset(spark, data_dir)
    return linkage.link_versions(dataset.cases, dataset.refresh)
