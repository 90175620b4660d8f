"""Publish the extract and the curve as versioned releases, exposed through stable file names.

    current.txt                  current release number
    delay_curve.csv              current delay curve
    regional_extract_parts.txt   ordered manifest of the current extract's part file paths
    releases/<number>/           each release's outputs, settings and state for incremental refreshes

A release is written and validated in its own folder before it is committed as current. A run that fails before
the commit can safely be retried; a retry after the commit finds no new data and only repairs the top-level files.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, expr, isnull, lit

from casewatch import folders
from casewatch.errors import (
    SettingsMismatchError,
    MissingColumnError,
    MissingInputError,
)
from casewatch.layout import EXPECTED_YEARS
from casewatch.operators.delay import cohort_counts, delay_curve_from_cohorts
from casewatch.operators.extract import regional_extract
from casewatch.operators.revisions import distinct_source_files
from casewatch.operators.run_report import silent_members
from casewatch.plans import publish
from casewatch.plans.ingest import land_archives, report_missing_years
from casewatch.plans.settings import CurveSettings
from casewatch.plans.surveillance_run import stage_cases, warn_on_undated_files
from casewatch.sources.archives import STATUS_OK, download_sort_key
from casewatch.sources.stored_tables import write_table
from casewatch.sources.yearly_csv import read_yearly_files
from casewatch.workspace import materialize, scratch_folder

CURRENT_FILE = "current.txt"
CURRENT_CURVE_FILE = "delay_curve.csv"
CURRENT_PARTS_FILE = "regional_extract_parts.txt"

_FOLDER_YEAR_KEYS = ["folder_id", "file_year"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseHistory:
    """Manages the releases in `folder`. Methods expect archives as returned by `ingest.audit_folder`.

    A warning is logged if a release is missing an expected year in any folder or has a rejected file. If
    `strict`, an error is raised instead and the release does not become current.
    """

    spark: SparkSession
    folder: str
    years: Sequence[int] = EXPECTED_YEARS
    strict: bool = False

    def current(self) -> int:
        """Return the current release number, or 0 if there are no releases."""
        return int(folders.read_text(self.spark, f"{self.folder}/{CURRENT_FILE}") or 0)

    def start(
        self,
        archives: DataFrame,
        members: DataFrame,
        settings: CurveSettings = CurveSettings(),
    ) -> int:
        """Publish release 1 from the latest valid archive per folder and year, or `refresh` if a release exists."""
        if release_no := self.current():
            if settings != CurveSettings.load(self.spark, self._path(release_no)):
                raise SettingsMismatchError(
                    f"The releases in {self.folder} were started with other settings."
                )
            return self.refresh(archives)
        self._check_complete(archives, self._usable(archives))
        self._release(1, self._usable(archives), members, settings)
        return self._make_current(1)

    def refresh(self, archives: DataFrame) -> int:
        """Publish the next release if there are newer valid archives, and return the current release number.

        Only archives newer than those already loaded are extracted. Members and settings come from the last release.
        """
        release_no = self.current()
        if not release_no:
            raise MissingInputError(f"{self.folder} holds no release to refresh.")
        loaded_files = self._table(release_no, "files").select(
            *_FOLDER_YEAR_KEYS, download_sort_key().alias("held")
        )
        self._check_complete(
            archives,
            loaded_files.select(_FOLDER_YEAR_KEYS).union(
                self._usable(archives).select(_FOLDER_YEAR_KEYS)
            ),
        )
        new_archives = (
            self._usable(archives)
            .join(loaded_files, _FOLDER_YEAR_KEYS, "left")
            .filter(isnull("held") | (download_sort_key() > col("held")))
        )
        if not (new_archives := materialize(new_archives.drop("held"))).isEmpty():
            members = self._table(release_no, "members")
            settings = CurveSettings.load(self.spark, self._path(release_no))
            self._release(release_no := release_no + 1, new_archives, members, settings)
        return self._make_current(release_no)

    def curves(self) -> DataFrame:
        """Return the published curve of every release, with its release number, row counts and data gaps."""

        def read_curve_with_summary(release_no: int) -> DataFrame:
            summary = self._table(release_no, "summary")
            summary_row = summary.first()
            summary_columns = (
                lit(summary_row[name]).cast(dtype).alias(name)
                for name, dtype in summary.dtypes
            )
            curve = publish.read_curve(
                self.spark, f"{self._path(release_no)}/{publish.CURVE_FOLDER}"
            )
            return curve.select(
                lit(release_no).alias("release_no"), "*", *summary_columns
            )

        if not (last_release_no := self.current()):
            raise MissingInputError(f"{self.folder} holds no release.")
        return reduce(
            DataFrame.union, map(read_curve_with_summary, range(1, last_release_no + 1))
        )

    def _check_complete(self, archives: DataFrame, landed: DataFrame) -> None:
        folder_ids = (
            archives.select("folder_id").union(landed.select("folder_id")).distinct()
        )
        expected = folder_ids.withColumn(
            "file_year", explode(lit(sorted(set(self.years))))
        )
        report_missing_years(
            expected.join(landed, _FOLDER_YEAR_KEYS, "left_anti"), self.strict
        )

    def _release(
        self,
        release_no: int,
        archives: DataFrame,
        members: DataFrame,
        settings: CurveSettings,
    ) -> None:
        path, n_replaced = self._path(release_no), 0
        with scratch_folder(self.spark, "release") as scratch:
            tables = self._unpack(archives, members, settings, scratch)
            if release_no > 1:
                incoming_files = distinct_source_files(tables["files"])
                n_replaced = (
                    self._table(release_no - 1, "files")
                    .join(incoming_files, "src_file", "left_semi")
                    .count()
                )
                for name, df in tables.items():
                    unchanged_rows = self._table(release_no - 1, name).join(
                        incoming_files, "src_file", "left_anti"
                    )
                    tables[name] = df.unionByName(
                        unchanged_rows, allowMissingColumns=True
                    )
            for name, df in (tables | {"members": members}).items():
                write_table(df, f"{path}/{name}")

        files, cohorts, extract = (
            self._table(release_no, name) for name in ("files", "cohorts", "extract")
        )
        if self.strict and (
            rejected := files.select("src_file", "absent_column").dropna().first()
        ):
            raise MissingColumnError(
                "{} lacks the required column {}.".format(*rejected)
            )
        warn_on_undated_files(
            cohorts.groupBy("src_file")
            .agg(count("delay").alias("n_timed"))
            .filter("n_timed = 0")
        )
        curve = publish.validate_curve(
            delay_curve_from_cohorts(cohorts, settings.rules, settings.snapshot),
            settings.rules,
        )
        publish.write_extract(
            publish.validate_extract(extract), f"{path}/{publish.EXTRACT_FOLDER}"
        )
        publish.write_curve(curve, f"{path}/{publish.CURVE_FOLDER}")
        settings.save(self.spark, path)
        count_columns = [
            lit(extract.count()).cast("bigint").alias("n_extract"),
            expr(f"{n_replaced}L AS n_replaced"),
        ]
        gap_columns = (
            lit(names).cast("string").alias(gap_type)
            for gap_type, names in _report_data_gaps(files, extract, members).items()
        )
        write_table(
            cohorts.agg(F.sum("n").alias("n_cases"), *count_columns, *gap_columns),
            f"{path}/summary",
        )

    def _unpack(
        self,
        archives: DataFrame,
        members: DataFrame,
        settings: CurveSettings,
        scratch: str,
    ) -> dict:
        """Unzip archives and return per-file metadata (lineage and missing columns), cohort counts and extract rows."""
        landed = land_archives(archives, f"{scratch}/landing", self.years).years.filter(
            "status = 'landed'"
        )
        yearly = read_yearly_files(self.spark, f"{scratch}/landing")
        national, regional = stage_cases(
            yearly.cases, members, settings, f"{scratch}/national"
        )
        files = (
            landed.selectExpr(*_FOLDER_YEAR_KEYS, "archive_id", "csv_name AS file_name")
            .withColumn("src_file", concat_ws("/", "folder_id", "file_name"))
            .join(
                archives.select(*_FOLDER_YEAR_KEYS, "archive_id", "fetched_at"),
                [*_FOLDER_YEAR_KEYS, "archive_id"],
            )
            .join(yearly.incomplete, ["folder_id", "file_name"], "left")
            .join(yearly.rejected, ["folder_id", "file_name"], "left")
        )
        cohorts = cohort_counts(national, "src_file", rules=settings.rules)
        return {
            "files": files,
            "cohorts": cohorts,
            "extract": regional_extract(regional, members, ["src_file"]),
        }

    def _make_current(self, release_no: int) -> int:
        extract_path = f"releases/{release_no}/{publish.EXTRACT_FOLDER}"
        parts = folders.read_text(
            self.spark, f"{self.folder}/{extract_path}/{publish.PARTS_FILE}"
        ).splitlines()
        curve_csv = folders.read_text(
            self.spark,
            f"{self._path(release_no)}/{publish.CURVE_FOLDER}/{publish.CURVE_FILE}",
        )
        folders.write_text(
            self.spark, f"{self.folder}/{CURRENT_FILE}", f"{release_no}\n"
        )
        folders.write_text(self.spark, f"{self.folder}/{CURRENT_CURVE_FILE}", curve_csv)
        manifest = "".join(f"{extract_path}/{part}\n" for part in parts)
        folders.write_text(self.spark, f"{self.folder}/{CURRENT_PARTS_FILE}", manifest)
        return release_no

    def _usable(self, archives: DataFrame) -> DataFrame:
        return archives.filter(
            (col("status") == STATUS_OK) & col("file_year").isin(*self.years)
        )

    def _table(self, release_no: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._path(release_no)}/{name}")

    def _path(self, release_no: int) -> str:
        return f"{self.folder}/releases/{release_no}"


def _report_data_gaps(
    files: DataFrame, extract: DataFrame, members: DataFrame
) -> dict[str, str | None]:
    """Log each file's missing columns and the members with no cases, and return both lists as strings."""
    incomplete = files.select("src_file", "absent_columns").dropna()
    if log.isEnabledFor(logging.INFO):
        for src_file, names in incomplete.toLocalIterator():
            log.info("%s lacks the columns %s.", src_file, ", ".join(names))
    missing_columns = sorted(
        name
        for (name,) in incomplete.select(explode("absent_columns")).distinct().collect()
    )
    if unmatched := silent_members(extract, members).first():
        log.info("No case names these members: %s.", unmatched.all_names)
    return {
        "silent_names": unmatched and unmatched.all_names,
        "absent_columns": ", ".join(missing_columns) or None,
    }
