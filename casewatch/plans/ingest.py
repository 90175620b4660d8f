"""Extract downloaded archives into validated yearly files and load them into the national case table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from casewatch import folders
from casewatch.errors import MissingInputError
from casewatch.functions.text import yearly_file_name
from casewatch.layout import EXPECTED_YEARS
from casewatch.sources.archives import (
    STATUS_OK,
    audit_archives,
    extract_archives,
    list_archives,
    download_sort_key,
)
from casewatch.sources.stored_tables import read_table, write_table
from casewatch.sources.yearly_csv import YearlyFiles, read_yearly_files
from casewatch.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ingestion:
    """Audit results per download (`archives`) and ingestion status per folder and expected year (`years`)."""

    archives: DataFrame
    years: DataFrame

    @property
    def bad_archives(self) -> DataFrame:
        """Unusable downloads, with the failure reason in `status`."""
        return bad_archives(self.archives)

    @property
    def not_landed(self) -> DataFrame:
        """Expected years that have no valid archive."""
        return self.years.filter("status <> 'landed'").select(
            "folder_id", "file_year", "status"
        )

    def check_complete(self, strict: bool = True) -> None:
        """Report expected years that did not land. Raise if `strict`, otherwise log a warning."""
        if self.years.isEmpty():
            raise MissingInputError("The archive folder holds no yearly archive.")
        report_missing_years(self.not_landed, strict)


def bad_archives(audited: DataFrame) -> DataFrame:
    """Return the archives that failed the audit, with the failure reason in `status`."""
    return audited.filter(col("status") != STATUS_OK).select(
        "folder_id", "file_year", "path", "status"
    )


def report_missing_years(missing_years: DataFrame, strict: bool) -> None:
    """Report any missing (folder_id, file_year) pairs by year. Raise if `strict`, otherwise log a warning."""
    missing_by_year = (
        missing_years.groupBy("file_year").agg(count("*"), F.min("folder_id")).collect()
    )
    if not missing_by_year:
        return
    details = (
        f"{year} (in {n} folder(s), the first being {first_id})"
        for year, n, first_id in sorted(missing_by_year)
    )
    message = f"Expected years did not land: {', '.join(details)}."
    if strict:
        raise MissingInputError(message)
    log.warning(message)


def ingest_archives(
    spark: SparkSession,
    archive_folder: str,
    landing_folder: str,
    years: Sequence[int] = EXPECTED_YEARS,
) -> Ingestion:
    """Extract the CSV from the latest valid archive per folder and year to `folder_id=<n>/<stable name>`.

    All archives are audited before extraction starts, and files are moved into place only once fully
    written, so a bad download or an interrupted run cannot corrupt a previously landed file.
    """
    return land_archives(audit_folder(spark, archive_folder), landing_folder, years)


def audit_folder(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Audit the yearly archives in a folder and materialize the result."""
    return materialize(audit_archives(list_archives(spark, archive_folder)))


def land_archives(
    audited: DataFrame, landing_folder: str, years: Sequence[int] = EXPECTED_YEARS
) -> Ingestion:
    """Run the extraction step of `ingest_archives` on a subset of the archives returned by `audit_folder`."""
    spark = audited.sparkSession
    landing_path = folders.qualify_path(spark, landing_folder)
    is_valid = col("status") == STATUS_OK
    downloads = audited.groupBy("folder_id", "file_year").agg(
        max_by(
            struct("archive_id", "path", "size"), when(is_valid, download_sort_key())
        ).alias("winner"),
        count_if(~is_valid).alias("n_bad"),
    )
    expected = (
        audited.select("folder_id")
        .distinct()
        .withColumn("file_year", explode(lit(sorted(set(years)))))
        .join(downloads, ["folder_id", "file_year"], "left")
        .withColumn("csv_name", yearly_file_name(col("file_year")))
        .withColumn(
            "target",
            format_string(
                "%s/folder_id=%d/%s", lit(landing_path), "folder_id", "csv_name"
            ),
        )
        .transform(materialize)
    )
    with folders.temporary_folder(spark, landing_path, "_staging") as staging_path:
        landed = materialize(
            extract_archives(
                expected.select("winner.*", "target").dropna(), staging_path
            )
        )
    report = expected.join(landed, "target", "left").selectExpr(
        "folder_id",
        "file_year",
        "csv_name",
        "CASE WHEN csv_bytes > 0 THEN 'landed' WHEN n_bad > 0 THEN 'failed' ELSE 'absent' END AS status",
        "winner.archive_id",
        "csv_bytes",
        "csv_sha256",
        "coalesce(n_bad, 0) AS n_bad",
    )
    return Ingestion(audited, report)


def land_cases(
    spark: SparkSession, input_folder: str, table_path: str, **options
) -> YearlyFiles:
    """Overwrite a Parquet table using `read_yearly_files` with `options`; the returned `cases` is the new table."""
    yearly = read_yearly_files(spark, input_folder, **options)
    write_table(yearly.cases, table_path)
    return YearlyFiles(yearly.files, read_table(spark, table_path, yearly.cases.schema))
