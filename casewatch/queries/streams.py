"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from casewatch.dataset import Dataset
from casewatch.streaming import indicators, outputs, redelivery
from casewatch.streaming.archives import LiveCaseTable
from casewatch.workspace import new_folder


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive stream, and summarize the current archive and its stored records per folder and year."""
    table = LiveCaseTable(new_folder(spark, "live-cases"))
    table.start(
        Dataset(spark, data_dir).archive_stream(), _new_checkpoint_path(spark)
    ).awaitTermination()
    return table.summary(spark)


def stream_regional_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the regional extract as cases arrive."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "extract")
    outputs.start_extract(
        dataset.case_stream(), dataset.members, path, _new_checkpoint_path(spark)
    ).awaitTermination()
    return outputs.current_extract(spark, path)


def stream_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the national delay curve as cases arrive."""
    folder = new_folder(spark, "curve")
    outputs.start_curve(
        Dataset(spark, data_dir).case_stream(), folder, _new_checkpoint_path(spark)
    ).awaitTermination()
    return outputs.current_curve(spark, folder)


def stream_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly cases per municipality, updating past weeks with late-arriving cases."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "weekly-counts")
    indicators.start_weekly_counts(
        dataset.case_stream(), dataset.population, path, _new_checkpoint_path(spark)
    ).awaitTermination()
    return indicators.weekly_counts_table(path).read(spark)


def stream_entry_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's data entry volume and delay over sliding seven-day windows."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "entry-windows")
    indicators.start_entry_windows(
        dataset.case_stream(), dataset.population, path, _new_checkpoint_path(spark)
    ).awaitTermination()
    return indicators.entry_windows_table(path).read(spark)


def stream_transmission_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize cases into continuous transmission periods, merging periods when a late case fills the gap."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "spells")
    indicators.start_spells(
        dataset.case_stream(), dataset.population, path, _new_checkpoint_path(spark)
    ).awaitTermination()
    return indicators.spells_table(path).read(spark)


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the original and refreshed downloads by case identity."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "identities")
    combined_stream = dataset.case_stream().union(
        dataset.case_stream("notifications_refresh")
    )
    redelivery.start_deduplication(
        combined_stream, path, _new_checkpoint_path(spark)
    ).awaitTermination()
    return redelivery.seen_identities(spark, path)


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_folder(spark, "stream-checkpoint")
