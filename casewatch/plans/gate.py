"""Quality gate for scheduled downloads: a folder's release is updated only if it passes all checks.

    last_run.txt       number of the last completed run
    runs/<number>/
        downloads/     audit result and summary of each archive first processed in this run
        cohorts/       cohort counts for those archives
        regional/      extract rows for those archives
        candidates/    all release candidates to date, from which the decisions are derived
        extracts/, curves/
                       outputs released by this run, as CSV partitioned by folder_id=<n>/run_date=<day>/

A run writes only to its own folder, then commits its releases atomically by replacing `last_run.txt`.
A run that fails before the commit can safely be retried.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    to_date,
)

from casewatch import folders
from casewatch.errors import (
    SettingsMismatchError,
    ReleaseValidationError,
    MissingInputError,
)
from casewatch.functions.measures import sum_columns
from casewatch.layout import EXPECTED_YEARS
from casewatch.operators import release_decisions as deciding
from casewatch.operators.delay import CURVE_SCHEMA, cohort_counts
from casewatch.operators.extract import (
    EXTRACT_COLUMNS,
    regional_extract,
    sort_by_epi_week,
)
from casewatch.operators.release_decisions import (
    CANDIDATE_KEY,
    DECISION_COLUMNS,
    RELEASED,
    UNCHANGED,
)
from casewatch.plans.publish import read_extract
from casewatch.plans.settings import CurveSettings
from casewatch.plans.surveillance_run import stage_cases, warn_on_undated_files
from casewatch.sources.archives import (
    STATUS_OK,
    audit_archives,
    with_csv_metadata,
    read_zipped_cases,
)
from casewatch.sources.published_csv import read_csv, write_csv
from casewatch.sources.stored_tables import write_table
from casewatch.sources.yearly_csv import first_absent_column
from casewatch.workspace import materialize, scratch_folder

LAST_RUN_FILE = "last_run.txt"
TERMS_FILE = "terms.json"
# Maximum number of problems listed in a message. The tables contain the full list.
MAX_REPORTED_PROBLEMS = 20

log = logging.getLogger(__name__)


class Release(NamedTuple):
    """A folder's released outputs and the date of the downloads they were built from."""

    since: date
    extract: DataFrame
    curve: DataFrame


@dataclass(frozen=True)
class ReleaseGate:
    """Validates downloads and stores the results and releases in `folder`."""

    spark: SparkSession
    folder: str
    years: Sequence[int] = EXPECTED_YEARS
    settings: CurveSettings = CurveSettings()

    def judge(self, archives: DataFrame, members: DataFrame) -> DataFrame:
        """Evaluate the unprocessed archives in a `list_archives` result and return all `decisions`.

        Processed archives are not reopened and no longer need to exist. A late-arriving archive triggers re-evaluation
        of its folder from its download date onward, so the result does not depend on how downloads are batched.
        """
        run_number = self._last_run() + 1
        config_json = self._checked_terms(members, run_number - 1)
        download_key = concat_ws(
            "/", "folder_id", "file_year", "fetched_at", "archive_id"
        )
        new_archives = archives.withColumns(
            {"download": download_key, "run_date": to_date("fetched_at")}
        )
        if run_number > 1:
            new_archives = new_archives.join(
                self._downloads(run_number - 1), "download", "left_anti"
            )
        if not (new_archives := materialize(new_archives)).isEmpty():
            self._summarize(run_number, new_archives, members)
            self._release(
                run_number,
                new_archives.groupBy("folder_id").agg(
                    F.min("run_date").alias("first_day")
                ),
            )
            folders.write_text(
                self.spark, f"{self._path(run_number)}/{TERMS_FILE}", config_json
            )
            folders.write_text(
                self.spark, f"{self.folder}/{LAST_RUN_FILE}", f"{run_number}\n"
            )
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return one release decision per folder and download date.

        n_bad counts that date's unusable archives. The three lists hold the years that have not landed, whose file
        lacks a required column, and whose file has records but no valid delay (a warning only). `status` is the
        first match among incomplete, missing_column, empty_extract, no_mature_rows, unchanged and released.
        The last four columns describe the current release after the decision, if there is one.
        """
        return self._decided().select(DECISION_COLUMNS)

    def bad_archives(self) -> DataFrame:
        """Return all unusable downloads, with the failure reason in `status`."""
        downloads = self._downloads(self._finished_run())
        return downloads.filter(col("status") != STATUS_OK).select(
            *CANDIDATE_KEY, "file_year", "path", "status"
        )

    def rejected_files(self) -> DataFrame:
        """Return all valid archives whose CSV lacks a required column, with the first missing column."""
        downloads = self._downloads(self._finished_run())
        return downloads.select(
            *CANDIDATE_KEY, "file_year", "path", "absent_column"
        ).dropna(subset="absent_column")

    def current_release(self, folder_id: int) -> Release:
        """Return a folder's current release, reading only that folder's output partitions."""
        releases = self._decided().filter(
            (col("folder_id") == folder_id) & (col("status") == RELEASED)
        )
        if not (latest := releases.agg(F.max(struct("run_date", "run"))).first()[0]):
            raise MissingInputError(f"Folder {folder_id} has no release.")
        run_path = self._path(latest.run)
        partition = f"folder_id={folder_id}/run_date={latest.run_date}"
        curve = read_csv(self.spark, f"{run_path}/curves/{partition}", CURVE_SCHEMA)
        return Release(
            latest.run_date,
            read_extract(self.spark, f"{run_path}/extracts/{partition}"),
            curve,
        )

    def check_latest(self) -> None:
        """Raise if any folder's latest candidate is blocked, listing its missing years and rejected files."""
        details = struct("run_date", "status", "absent_years", "rejected_years")
        latest = (
            self._decided()
            .groupBy("folder_id")
            .agg(F.max(details).alias("facts"))
            .select("folder_id", "facts.*")
        )
        reason = concat_ws(
            "; ",
            format_string(
                "folder %d on %s: %s",
                "folder_id",
                col("run_date").cast("string"),
                "status",
            ),
            concat(lit("absent years "), "absent_years"),
            concat(lit("rejected files of "), "rejected_years"),
        )
        if failures := _format_problems(
            latest.filter(~col("status").isin(RELEASED, UNCHANGED)).select(reason)
        ):
            raise ReleaseValidationError(f"Candidates are held back:{failures}")

    def _summarize(
        self, run_number: int, new_archives: DataFrame, members: DataFrame
    ) -> None:
        """Write the cohort counts, extract rows and summaries that later candidates need from these archives."""
        path = self._path(run_number)
        audited = materialize(audit_archives(new_archives))
        valid_archives = audited.filter(
            (col("status") == STATUS_OK) & col("file_year").isin(*self.years)
        )
        csv_files = materialize(
            with_csv_metadata(valid_archives).withColumn(
                "absent_column", first_absent_column()
            )
        )
        cases = read_zipped_cases(
            csv_files.filter("absent_column IS NULL"), ["download"], audited=True
        )
        with scratch_folder(self.spark, "gate") as scratch:
            national, regional = stage_cases(
                cases, members, self.settings, f"{scratch}/national", "download"
            )
            cohorts = cohort_counts(national, "src_file", rules=self.settings.rules)
            for name, df in [
                ("cohorts", cohorts),
                ("regional", regional_extract(regional, members, ["src_file"])),
            ]:
                write_table(
                    df.withColumnRenamed("src_file", "download"), f"{path}/{name}"
                )

        cohorts, extract = (
            self._table(name, [run_number]) for name in ("cohorts", "regional")
        )
        counts = (
            cohorts.selectExpr(
                "download",
                "last_entry",
                "n AS n_records",
                "IF(delay IS NULL, 0, n) AS n_timed",
            )
            .unionByName(
                extract.selectExpr("download", "1 AS n_regional"),
                allowMissingColumns=True,
            )
            .groupBy("download")
            .agg(
                *sum_columns("n_records", "n_timed", "n_regional"),
                F.max("last_entry").alias("last_entry"),
            )
        )
        metadata = audited.join(
            csv_files.select("download", "csv_sha256", "absent_column"),
            "download",
            "left",
        )
        summaries = metadata.join(counts, "download", "left").fillna(
            0, ["n_records", "n_timed", "n_regional"]
        )
        write_table(summaries.withColumn("run", lit(run_number)), f"{path}/downloads")

    def _release(self, run_number: int, changed_folders: DataFrame) -> None:
        """Evaluate each changed folder from its first_day onward and write the outputs of released candidates."""
        path = self._path(run_number)
        downloads = self._downloads(run_number)
        files = deciding.candidate_files(
            downloads.join(changed_folders, "folder_id", "left_semi"), self.years
        )
        files = materialize(
            files.join(changed_folders, "folder_id").filter("run_date >= first_day")
        )
        summaries = materialize(
            deciding.describe_candidates(files, self.settings.snapshot)
        )
        # Skip runs whose downloads have all been superseded.
        required_runs = {
            run_number,
            *(run for (run,) in files.select("run").dropna().distinct().collect()),
        }
        complete_candidates = summaries.filter(deciding.is_complete())
        cohorts = self._table("cohorts", required_runs)
        curves = materialize(
            deciding.candidate_curves(
                complete_candidates, files, cohorts, self.settings.rules
            )
        )
        base_counts = curves.filter("dias = 0").select(
            *CANDIDATE_KEY, col("n_base").alias("own_base")
        )
        candidates = summaries.join(base_counts, CANDIDATE_KEY, "left").withColumn(
            "run", lit(run_number)
        )
        if run_number > 1:
            previous_candidates = self._table("candidates", [run_number - 1])
            candidates = candidates.unionByName(
                previous_candidates.join(summaries, CANDIDATE_KEY, "left_anti")
            )
        write_table(candidates, f"{path}/candidates")

        released = materialize(
            self._decided(run_number).filter(
                (col("status") == RELEASED) & (col("run") == run_number)
            )
        )
        sources = files.select(*CANDIDATE_KEY, "download").join(
            released, CANDIDATE_KEY, "left_semi"
        )
        extracts = sort_by_epi_week(
            self._table("regional", required_runs).join(sources, "download"),
            *CANDIDATE_KEY,
        )
        output_columns = (col(name).alias(name.upper()) for name in EXTRACT_COLUMNS)
        write_csv(
            extracts.select(*CANDIDATE_KEY, *output_columns),
            f"{path}/extracts",
            CANDIDATE_KEY,
        )
        released_curves = curves.join(released, CANDIDATE_KEY, "left_semi").repartition(
            *CANDIDATE_KEY
        )
        write_csv(
            released_curves.sortWithinPartitions(*CANDIDATE_KEY, "dias"),
            f"{path}/curves",
            CANDIDATE_KEY,
        )
        self._warn(self._table("downloads", [run_number]), released)

    def _warn(self, downloads: DataFrame, released: DataFrame) -> None:
        warn_on_undated_files(
            downloads.filter("n_records > 0 AND n_timed = 0").select("path")
        )
        below_min_base = released.filter(col("own_base") < self.settings.rules.min_base)
        message = format_string(
            "folder %d on %s: %d",
            "folder_id",
            col("run_date").cast("string"),
            "own_base",
        )
        if details := _format_problems(below_min_base.select(message)):
            log.warning(
                "These curves rest on fewer than %d mature cases:%s",
                self.settings.rules.min_base,
                details,
            )

    def _checked_terms(self, members: DataFrame, last_run: int) -> str:
        """Serialize the years, settings and members checksum. Raise on a change, which invalidates stored summaries."""
        checksum = (
            members.select("cod6", "cod7", "nome", "uf")
            .distinct()
            .selectExpr("bit_xor(xxhash64(*))")
            .first()[0]
        )
        config = {
            "years": sorted(set(self.years)),
            "settings": asdict(self.settings),
            "members_checksum": checksum,
        }
        config_json = json.dumps(config, default=date.isoformat)
        if last_run and config_json != folders.read_text(
            self.spark, f"{self._path(last_run)}/{TERMS_FILE}"
        ):
            raise SettingsMismatchError(
                f"The releases in {self.folder} have other years, settings or members."
            )
        return config_json

    def _decided(self, run_number: int | None = None) -> DataFrame:
        return deciding.decide_releases(
            self._table("candidates", [run_number or self._finished_run()])
        )

    def _downloads(self, last_run: int) -> DataFrame:
        return self._table("downloads", range(1, last_run + 1))

    def _table(self, name: str, run_numbers: Iterable[int]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self._path(run_number)}/{name}" for run_number in run_numbers)
        )

    def _last_run(self) -> int:
        return int(folders.read_text(self.spark, f"{self.folder}/{LAST_RUN_FILE}") or 0)

    def _finished_run(self) -> int:
        if not (run_number := self._last_run()):
            raise MissingInputError(f"No archive has been judged in {self.folder}.")
        return run_number

    def _path(self, run_number: int) -> str:
        return f"{self.folder}/runs/{run_number}"


def _format_problems(problems: DataFrame) -> str:
    """Format a single-column DataFrame as one message per line, truncating with a count of omitted messages."""
    lines = [
        text
        for (text,) in problems.toDF("text")
        .orderBy("text")
        .take(MAX_REPORTED_PROBLEMS + 1)
    ]
    if len(lines) > MAX_REPORTED_PROBLEMS:
        lines[-1] = f"and {problems.count() - MAX_REPORTED_PROBLEMS} more"
    return "".join(f"\n  {line}" for line in lines)
