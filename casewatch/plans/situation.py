"""Pipeline that builds the clean case table and regional situation report from downloaded archives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casewatch.columns import with_columns_evaluated_once
from casewatch.functions.epiweeks import epi_year
from casewatch.operators.delay import DelayHistory
from casewatch.operators.duplicates import deduplicate_cases
from casewatch.operators.nowcast import situation_report
from casewatch.operators.quality import quarantine_reason
from casewatch.operators.repairs import repair_cases
from casewatch.plans.ingest import Ingestion
from casewatch.plans.surveillance_run import RunOptions, landed
from casewatch.sources.published_csv import write_small_csv
from casewatch.sources.stored_tables import rebalance_by, read_table, write_table
from casewatch.sources.yearly_csv import read_yearly_files
from casewatch.workspace import materialize, scratch_folder

CLEAN_FOLDER = "clean_cases"
QUARANTINE_FOLDER = "quarantine"
REPORT_FILE = "situation_report.csv"


@dataclass(frozen=True)
class SituationReport:
    """The published `report`, with one row per member municipality, and the `rejected` files."""

    report: DataFrame
    rejected: DataFrame


def publish_report_from_archives(
    archive_folder: str,
    output_folder: str,
    members: DataFrame,
    population: DataFrame,
    options: RunOptions = RunOptions(),
    on_ingested: Callable[[Ingestion], None] | None = None,
) -> SituationReport:
    """Ingest the archives, clean their cases with `write_clean_cases`, and publish a report on the clean cases.

    The report is replaced atomically as the last step, so a failed run leaves the previous one intact.
    Every run starts from the archives, so retrying an interrupted run is idempotent.
    """
    spark = members.sparkSession
    with landed(spark, archive_folder, options, on_ingested) as landing_folder:
        yearly_files = read_yearly_files(spark, landing_folder, options.strict)
        clean_df, counts = write_clean_cases(yearly_files.cases, output_folder)
    summary_df = situation_report(
        clean_df, members, population, DelayHistory(clean_df, options.curve.rules)
    )
    report_df = materialize(
        summary_df.withColumns(
            {name: lit(count).cast("bigint") for name, count in counts.items()}
        )
    )
    write_small_csv(report_df, f"{output_folder}/{REPORT_FILE}")
    return SituationReport(report_df, yearly_files.rejected)


def write_clean_cases(
    cases: DataFrame, output_folder: str
) -> tuple[DataFrame, dict[str, int]]:
    """Normalize and deduplicate cases, and quarantine those that cannot be dated, recording the reason.

    Returns the clean cases, which are written partitioned by epi year, and the row counts for each step.
    """
    with scratch_folder(cases.sparkSession, "cleaning") as temp_folder:
        repaired_df = _stored(repair_cases(cases), f"{temp_folder}/repaired")
        n_read, n_repaired = repaired_df.selectExpr(
            "count(*)", "count_if(size(as_delivered) > 0)"
        ).first()
        deduplicated_df = deduplicate_cases(repaired_df.drop("as_delivered")).drop(
            "n_copies"
        )
        checked_df = _stored(
            with_columns_evaluated_once(deduplicated_df, reason=quarantine_reason()),
            f"{temp_folder}/kept",
        )
        n_distinct, n_quarantined = checked_df.selectExpr(
            "count(*)", "count(reason)"
        ).first()
        write_table(
            checked_df.filter("reason IS NOT NULL"),
            f"{output_folder}/{QUARANTINE_FOLDER}",
        )
        valid_df = (
            checked_df.filter("reason IS NULL")
            .drop("reason")
            .withColumn("epi_year", epi_year(col("sem_pri")))
        )
        clean_df = _stored(
            rebalance_by(valid_df, "epi_year"),
            f"{output_folder}/{CLEAN_FOLDER}",
            "epi_year",
        )
    dropped_counts = {"n_copies": n_read - n_distinct, "n_quarantined": n_quarantined}
    return clean_df, {
        "n_read": n_read,
        "n_repaired": n_repaired,
        **dropped_counts,
        "n_clean": n_distinct - n_quarantined,
    }


def _stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)
