"""Incrementally refresh stored results when yearly files are downloaded again.

Each store is partitioned by yearly source file, because that is the unit a new download replaces.
A file is identified by its name and, if the cases have that column, its folder_id. Other files are
neither rewritten nor reread, and applying a download is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from casewatch.columns import require_columns
from casewatch.errors import SettingsMismatchError
from casewatch.layout import CASE_SCHEMA, build_string_schema
from casewatch.operators.delay import cohort_counts, delay_curve_from_cohorts
from casewatch.operators.extract import EXTRACT_COLUMNS, regional_extract
from casewatch.operators.revisions import (
    extract_changes,
    distinct_source_files,
    store_summary,
)
from casewatch.plans.publish import (
    CURVE_FOLDER,
    EXTRACT_FOLDER,
    validate_curve,
    validate_extract,
    write_curve,
    write_extract,
)
from casewatch.plans.settings import CurveSettings
from casewatch.sources import stored_tables
from casewatch.sources.files import DEFAULT_FOLDER_ID
from casewatch.workspace import materialize

FILE_PARTITION_COLUMNS = ["src_file"]
COHORT_SCHEMA = "src_file string, onset date, delay int, n bigint, last_entry date"


@dataclass(frozen=True)
class CaseStore:
    """The national case table, holding raw source values."""

    spark: SparkSession
    path: str

    def create(self, cases: DataFrame) -> None:
        """Initialize the table from a full download."""
        require_columns(cases)
        stored_tables.write_table(
            _with_folder_id(cases), self.path, [*FILE_PARTITION_COLUMNS, "folder_id"]
        )

    def read(self) -> DataFrame:
        """Read the stored cases."""
        return _fill_null_src_file(
            stored_tables.read_table(self.spark, self.path, CASE_SCHEMA)
        )

    def refresh(self, download: DataFrame) -> DataFrame:
        """Overwrite or add the partitions for the downloaded files and return a summary of the updated table."""
        require_columns(download)
        files = distinct_source_files(download)
        stored_tables.replace_partitions(
            _with_folder_id(download), self.path, [*FILE_PARTITION_COLUMNS, "folder_id"]
        )
        return store_summary(self.read(), files)


@dataclass(frozen=True)
class ExtractStore:
    """The regional extract, partitioned by yearly source file."""

    spark: SparkSession
    path: str
    members: DataFrame

    def create(self, cases: DataFrame) -> None:
        """Initialize the extract from a full download."""
        stored_tables.write_table(
            regional_extract(
                _qualify_src_file(cases), self.members, FILE_PARTITION_COLUMNS
            ),
            self.path,
            FILE_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Read the stored extract."""
        schema = build_string_schema([*FILE_PARTITION_COLUMNS, *EXTRACT_COLUMNS])
        return stored_tables.read_without_placeholders(self.spark, self.path, schema)

    def refresh(self, download: DataFrame) -> DataFrame:
        """Overwrite the partitions for the downloaded files and return the changes per epi year."""
        files = distinct_source_files(_qualify_src_file(download))
        incoming = materialize(
            regional_extract(
                _qualify_src_file(download), self.members, FILE_PARTITION_COLUMNS
            )
        )
        changes = materialize(extract_changes(self.read(), incoming, files))
        stored_tables.replace_partitions(
            stored_tables.with_placeholders(incoming, files),
            self.path,
            FILE_PARTITION_COLUMNS,
        )
        return changes

    def publish(self, folder: str) -> None:
        """Overwrite the published CSV with the stored extract."""
        write_extract(validate_extract(self.read()), folder)


@dataclass(frozen=True)
class CurveStore:
    """Stores per-file cohort counts at `path` and publishes the resulting delay curve to `folder`.

    Immature cohorts are also stored, since they count toward the curve as the snapshot date advances.
    """

    spark: SparkSession
    path: str
    folder: str
    settings: CurveSettings = CurveSettings()

    def create(self, cases: DataFrame) -> DataFrame:
        """Publish and return the initial curve from a full download."""
        cohorts = self._count(cases)
        curve = self._curve(cohorts)
        stored_tables.write_table(
            stored_tables.rebalance_by(cohorts, *FILE_PARTITION_COLUMNS),
            self.path,
            FILE_PARTITION_COLUMNS,
        )
        write_curve(curve, self.folder)
        return curve

    def read(self) -> DataFrame:
        """Read the stored cohort counts."""
        return stored_tables.read_table(self.spark, self.path, COHORT_SCHEMA)

    def refresh(self, download: DataFrame) -> DataFrame:
        """Apply a new download, publish the updated curve and return it joined to the previous curve."""
        stored = self.read()
        incoming = self._count(download)
        old_curve = self._curve(stored).selectExpr(
            "dias", "f AS f_before", "n_base AS n_base_before"
        )
        new_curve = self._curve(
            stored.join(
                distinct_source_files(incoming), FILE_PARTITION_COLUMNS, "left_anti"
            ).unionByName(incoming)
        )
        stored_tables.replace_partitions(
            stored_tables.rebalance_by(incoming, *FILE_PARTITION_COLUMNS),
            self.path,
            FILE_PARTITION_COLUMNS,
        )
        write_curve(new_curve, self.folder)
        return new_curve.join(old_curve, "dias")

    def _count(self, cases: DataFrame) -> DataFrame:
        normalized_cases = self.settings.with_iso_dates(_qualify_src_file(cases))
        return materialize(
            cohort_counts(
                normalized_cases, *FILE_PARTITION_COLUMNS, rules=self.settings.rules
            )
        )

    def _curve(self, cohorts: DataFrame) -> DataFrame:
        rules = self.settings.rules
        return validate_curve(
            delay_curve_from_cohorts(cohorts, rules, self.settings.snapshot), rules
        )


def refresh_outputs(
    download: DataFrame,
    members: DataFrame,
    state_folder: str,
    output_folder: str,
    settings: CurveSettings | None = None,
) -> DataFrame:
    """Republish the curve and the extract after an incremental download, and return the extract's changes.

    The first download initializes both stores in `state_folder`, so it should include every year. A
    download that would leave either output empty fails before anything is written. `settings` defaults
    to the settings saved with the curve in `output_folder`.
    """
    spark = download.sparkSession
    state_settings = CurveSettings.load(spark, state_folder)
    settings = (
        settings
        or CurveSettings.load(spark, output_folder)
        or state_settings
        or CurveSettings()
    )
    if state_settings and not settings.counts_alike(state_settings):
        raise SettingsMismatchError(
            "Other date formats or another longest delay need a new state folder."
        )
    extract_store = ExtractStore(spark, f"{state_folder}/extract", members)
    incoming = regional_extract(download, members, FILE_PARTITION_COLUMNS)
    validate_extract(
        incoming.union(
            extract_store.read().join(
                distinct_source_files(_qualify_src_file(download)),
                FILE_PARTITION_COLUMNS,
                "left_anti",
            )
        )
    )

    curve_store = CurveStore(
        spark, f"{state_folder}/cohorts", f"{output_folder}/{CURVE_FOLDER}", settings
    )
    if curve_store.read().isEmpty():
        curve_store.create(download)
    else:
        curve_store.refresh(download)
    for folder in (state_folder, output_folder):
        settings.save(spark, folder)
    changes = extract_store.refresh(download)
    extract_store.publish(f"{output_folder}/{EXTRACT_FOLDER}")
    return changes


def _with_folder_id(cases: DataFrame) -> DataFrame:
    return (
        cases
        if "folder_id" in cases.columns
        else cases.withColumn("folder_id", lit(DEFAULT_FOLDER_ID))
    )


def _qualify_src_file(cases: DataFrame) -> DataFrame:
    """Prefix src_file with folder_id, since file names are not unique across folders."""
    return _with_folder_id(cases).withColumn(
        "src_file", concat_ws("/", "folder_id", "src_file")
    )


def _fill_null_src_file(df: DataFrame) -> DataFrame:
    """Restore empty file names. Spark reads empty partition values as null, but src_file must not be null."""
    return df.fillna("", FILE_PARTITION_COLUMNS)
