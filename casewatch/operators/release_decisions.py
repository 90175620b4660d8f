"""Decide whether the extract and delay curve can be released for each folder and run date.

A release candidate consists of the latest valid download of each year as of the run date. These operators use only
per-download summary rows and cohort counts, so no archive is read twice and every window runs over run dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    expr,
    last,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from casewatch.functions.dates import date_literal, format_iso_date
from casewatch.operators.delay import CurveRules, cumulative_curves
from casewatch.sources.archives import STATUS_OK, download_sort_key

CANDIDATE_KEY = ["folder_id", "run_date"]
RELEASED, UNCHANGED = "released", "unchanged"
DECISION_COLUMNS = [
    *CANDIDATE_KEY,
    *("n_bad", "absent_years", "rejected_years", "undated_years", "status"),
    *("current_since", "n_extract", "n_base", "snapshot"),
]

_SUMMARY_COLUMNS = (
    "download",
    "run",
    "csv_sha256",
    "absent_column",
    "n_records",
    "n_timed",
    "n_regional",
    "last_entry",
)


def candidate_files(downloads: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the latest valid download's summary per folder, run date and expected year, with that date's n_bad."""
    is_valid = col("status") == STATUS_OK
    summary = struct(*_SUMMARY_COLUMNS)
    latest = (
        downloads.filter(is_valid)
        .groupBy(*CANDIDATE_KEY, "file_year")
        .agg(max_by(summary, download_sort_key()).alias("file"))
    )
    forward_fill_window = Window.partitionBy("folder_id", "file_year").orderBy(
        "run_date"
    )
    return (
        downloads.groupBy(CANDIDATE_KEY)
        .agg(count_if(~is_valid).alias("n_bad"))
        .withColumn("file_year", explode(lit(sorted(set(years)))))
        .join(latest, [*CANDIDATE_KEY, "file_year"], "left")
        .withColumn("file", last("file", ignorenulls=True).over(forward_fill_window))
        .select(*CANDIDATE_KEY, "file_year", "n_bad", "file.*")
    )


def describe_candidates(files: DataFrame, snapshot: date | None = None) -> DataFrame:
    """Summarize `candidate_files` per candidate: years failing each check, own_rows, own_snapshot and file digests."""

    def collect_years_where(condition: str) -> Column:
        years = sort_array(collect_list(when(expr(condition), col("file_year"))))
        return nullif(array_join(years.cast("array<string>"), ", "), lit(""))

    return files.groupBy(*CANDIDATE_KEY, "n_bad").agg(
        collect_years_where("download IS NULL").alias("absent_years"),
        collect_years_where("absent_column IS NOT NULL").alias("rejected_years"),
        collect_years_where("n_records > 0 AND n_timed = 0").alias("undated_years"),
        F.sum("n_regional").alias("own_rows"),
        coalesce(date_literal(snapshot), F.max("last_entry")).alias("own_snapshot"),
        expr("sort_array(collect_list((file_year, csv_sha256))) AS digests"),
    )


def is_complete() -> Column:
    """Return whether a candidate summary passes all checks that do not require the delay curve."""
    return expr("absent_years IS NULL AND rejected_years IS NULL AND own_rows > 0")


def candidate_curves(
    candidates: DataFrame, files: DataFrame, cohorts: DataFrame, rules: CurveRules
) -> DataFrame:
    """Compute the delay curve for each candidate with mature cases, using the cohort counts of its downloads."""
    mature_cohorts = (
        candidates.select(*CANDIDATE_KEY, "own_snapshot")
        .join(files.select(*CANDIDATE_KEY, "download"), CANDIDATE_KEY)
        .join(cohorts, "download")
        .filter(datediff("own_snapshot", "onset") >= rules.maturity)
    )
    keys = [*CANDIDATE_KEY, "own_snapshot"]
    curves = cumulative_curves(
        mature_cohorts.groupBy(*keys, "delay").agg(F.sum("n").alias("n")), keys, rules
    )
    return curves.select(
        *CANDIDATE_KEY,
        "dias",
        "f",
        "n_base",
        format_iso_date(col("own_snapshot")).alias("snapshot")
    )


def decide_releases(candidates: DataFrame) -> DataFrame:
    """Add `status` and the resulting current release to candidate summaries, which must include own_base.

    A passing candidate is either released or identical to the current release. Comparing it with the previous
    passing candidate is therefore sufficient, and run dates do not have to be processed sequentially.
    """
    folder_window = Window.partitionBy("folder_id").orderBy("run_date")
    failure_reason = (
        when(col("absent_years").isNotNull(), "incomplete")
        .when(col("rejected_years").isNotNull(), "missing_column")
        .when(col("own_rows") == 0, "empty_extract")
        .when(col("own_base").isNull(), "no_mature_rows")
    )
    last_passing_digests = last(
        when(failure_reason.isNull(), col("digests")), ignorenulls=True
    )
    is_unchanged = col("digests") == last_passing_digests.over(
        folder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    release = struct(
        col("run_date").alias("current_since"),
        col("own_rows").alias("n_extract"),
        col("own_base").alias("n_base"),
        format_iso_date(col("own_snapshot")).alias("snapshot"),
    )
    return (
        candidates.withColumn(
            "status", failure_reason.when(is_unchanged, UNCHANGED).otherwise(RELEASED)
        )
        .withColumn(
            "current",
            last(when(col("status") == RELEASED, release), ignorenulls=True).over(
                folder_window
            ),
        )
        .select(*candidates.columns, "status", "current.*")
    )
