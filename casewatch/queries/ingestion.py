"""Ingestion and publishing queries. For jobs that read folders, the dataset's packed files are unpacked first."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.operators import file_checks
from casewatch.plans import ingest, situation, surveillance_run
from casewatch.plans.gate import ReleaseGate
from casewatch.plans.releases import ReleaseHistory
from casewatch.plans.settings import CurveSettings
from casewatch.sources import archives
from casewatch.sources.files import unpacking_folder
from casewatch.sources.yearly_csv import unpack_yearly_files
from casewatch.workspace import new_folder


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each downloaded archive."""
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        audit_df = ingest.audit_folder(spark, archive_folder)
    return audit_df.select(
        "archive_id", "status", "zip_bytes", "n_csv", "csv_member", "csv_bytes"
    )


def scan_zipped_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case records from all valid archives, tagged with their source download."""
    archive_folder = new_folder(spark, "archives")
    archives.unpack_archives(Dataset(spark, data_dir).archives, archive_folder)
    return archives.read_zipped_cases(archives.list_archives(spark, archive_folder))


def ingest_yearly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest valid archive per folder and expected year, and return each year's status."""
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        return ingest.ingest_archives(
            spark, archive_folder, new_folder(spark, "landing")
        ).years


def download_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each year's latest valid download contains less data than an earlier one."""
    return file_checks.download_regressions(Dataset(spark, data_dir).archives)


def stray_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate files and files for unexpected years that a run would also read."""
    return file_checks.stray_files(Dataset(spark, data_dir).files)


def missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected yearly files missing from each folder."""
    return file_checks.missing_years(Dataset(spark, data_dir).files)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra columns in each yearly file."""
    return file_checks.schema_drift(Dataset(spark, data_dir).files)


def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each yearly file for malformed records that do not match its header."""
    return file_checks.record_audit(Dataset(spark, data_dir).files)


def folder_run_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict run on each individual folder would publish, warn or fail."""
    dataset = Dataset(spark, data_dir)
    return file_checks.validate_folders(dataset.files, dataset.members)


def land_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly files into a single case table, parsing each with its own header."""
    with _unpacked_file_folder(spark, data_dir) as input_folder:
        return ingest.land_cases(spark, input_folder, new_folder(spark, "cases")).cases


def publish_surveillance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract and delay curve from the yearly files, and return the run report."""
    members = Dataset(spark, data_dir).members
    output_folder = new_folder(spark, "published")
    with _unpacked_file_folder(spark, data_dir) as input_folder:
        return surveillance_run.run_from_files(
            spark, input_folder, output_folder, members
        ).report


def archives_to_published_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the archives, and return the published curve with file and row counts."""
    members = Dataset(spark, data_dir).members
    output_folder = new_folder(spark, "published")
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        return surveillance_run.run_from_archives(
            spark, archive_folder, output_folder, members
        ).curve_with_totals()


def archives_to_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives, clean their cases, and publish the regional situation report on the clean cases."""
    dataset = Dataset(spark, data_dir)
    output_folder = new_folder(spark, "situation")
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        return situation.publish_report_from_archives(
            archive_folder, output_folder, dataset.members, dataset.population
        ).report


def publish_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each year's earliest valid download and then its latest, and return both published curves."""
    history = ReleaseHistory(spark, new_folder(spark, "releases"))
    settings = CurveSettings(date_formats=("DD/MM/YYYY", "YYYYMMDD"))
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        audit_df = ingest.audit_folder(spark, archive_folder)
        history.start(
            archives.get_earliest_downloads(audit_df),
            Dataset(spark, data_dir).members,
            settings,
        )
        history.refresh(audit_df)
    return history.curves()


def gate_scheduled_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per folder and download date whether to promote the extract and curve to the current release."""
    gate = ReleaseGate(spark, new_folder(spark, "gate"))
    members = Dataset(spark, data_dir).members
    with _unpacked_archive_folder(spark, data_dir) as archive_folder:
        return gate.judge(archives.list_archives(spark, archive_folder), members)


@contextmanager
def _unpacked_archive_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with unpacking_folder(spark, "archives") as folder:
        archives.unpack_archives(Dataset(spark, data_dir).archives, folder)
        yield folder


@contextmanager
def _unpacked_file_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with unpacking_folder(spark, "files") as folder:
        unpack_yearly_files(Dataset(spark, data_dir).files, folder)
        yield folder
