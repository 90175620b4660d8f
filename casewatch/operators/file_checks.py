"""Data quality checks on downloaded and landed files, run before their cases are used. Each takes a file table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
)

from casewatch.columns import unpivot_rows
from casewatch.functions.measures import sum_columns
from casewatch.functions.text import (
    is_yearly_file,
    join_names,
    string_array,
    yearly_file_name,
)
from casewatch.layout import EXPECTED_YEARS, LISTED_COLUMNS, REQUIRED_COLUMNS
from casewatch.operators.delay import DEFAULT_RULES, CurveRules
from casewatch.operators.places import NOTIFIER_COLUMN, RESIDENCE_COLUMN, with_roles
from casewatch.operators.timeline import with_dates, with_delay
from casewatch.sources.archives import (
    STATUS_OK,
    audit_archives,
    read_zipped_cases,
    download_sort_key,
)
from casewatch.sources.csv_text import decode_cases, with_record_stats
from casewatch.sources.files import with_digests
from casewatch.sources.yearly_csv import check_headers, yearly_pieces
from casewatch.workspace import broadcast_if_small, materialize


def download_regressions(archives: DataFrame) -> DataFrame:
    """Compare the latest valid download with all valid downloads for each folder and year.

    A yearly file normally only grows. `regressed` flags a latest download with fewer records or an earlier
    last entry than another. This indicates a valid archive of a truncated export, which checksums cannot detect.
    """
    passed_audits = materialize(
        audit_archives(archives).filter(col("status") == STATUS_OK)
    )
    valid_archives = archives.join(
        broadcast_if_small(passed_audits.select("archive_id")),
        "archive_id",
        "left_semi",
    )
    archive_stats = (
        with_dates(
            read_zipped_cases(
                valid_archives, ["archive_id"], ["dt_digita"], audited=True
            ),
            "entry",
        )
        .groupBy("archive_id")
        .agg(count("*").alias("n_records"), F.max("entry").alias("last_entry"))
    )
    return (
        passed_audits.join(archive_stats, "archive_id", "left")
        .fillna({"n_records": 0})
        .groupBy("folder_id", "file_year")
        .agg(
            count("*").alias("n_good"),
            max_by(
                struct("archive_id", "n_records", "last_entry"), download_sort_key()
            ).alias("latest"),
            F.max("n_records").alias("most_records"),
            F.max("last_entry").alias("furthest_entry"),
        )
        .select(
            "folder_id",
            "file_year",
            "n_good",
            "latest.*",
            "most_records",
            "furthest_entry",
        )
        .withColumn(
            "regressed",
            expr("n_records < most_records OR NOT last_entry <=> furthest_entry"),
        )
    )


def missing_years(files: DataFrame, years: Sequence[int] = EXPECTED_YEARS) -> DataFrame:
    """List the expected yearly files missing from each folder, matching on exact file name and ignoring content."""
    expected_names = _expected_file_names(years)
    found_names = collect_set(
        when(array_contains(expected_names, col("file_name")), col("file_name"))
    )
    return (
        files.groupBy("folder_id")
        .agg(array_except(expected_names, found_names).alias("absent"))
        .select(
            "folder_id",
            size("absent").cast("bigint").alias("n_missing"),
            join_names(col("absent")).alias("missing_files"),
            (size("absent") == 0).alias("complete"),
        )
    )


def stray_files(files: DataFrame, years: Sequence[int] = EXPECTED_YEARS) -> DataFrame:
    """Find files that a run would read but whose names match no expected year, which risks double-counting cases.

    `copy_of` names the byte-identical expected file in the same folder, if there is one.
    """
    is_expected = array_contains(_expected_file_names(years), col("file_name"))
    unexpected_files = with_digests(
        files.filter(is_yearly_file(col("file_name")) & ~is_expected)
    )
    expected_by_digest = with_digests(files.filter(is_expected)).groupBy(
        "folder_id", "sha256"
    )
    return unexpected_files.join(
        expected_by_digest.agg(F.min("file_name").alias("copy_of")),
        ["folder_id", "sha256"],
        "left",
    ).select("folder_id", "file_name", "copy_of")


def schema_drift(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Report missing and unexpected columns in each yearly file's header, relative to `LISTED_COLUMNS`."""
    required_columns = string_array(name.upper() for name in REQUIRED_COLUMNS)
    listed_columns = string_array(name.upper() for name in LISTED_COLUMNS)
    drift_types = {
        "required_absent": {"names": array_except(required_columns, "header")},
        "optional_absent": {
            "names": array_except(
                array_except(listed_columns, required_columns), "header"
            )
        },
        "unlisted": {"names": array_except("header", listed_columns)},
    }
    return (
        check_headers(files)
        .select(key, "file_name", unpivot_rows("kind", drift_types))
        .select(key, explode("names").alias("column_name"), "file_name", "kind")
    )


def record_audit(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Count records that do not match each yearly file's header, which a permissive read silently pads or truncates."""
    stats_by_file = with_record_stats(yearly_pieces(files)).groupBy(key, "n_columns")
    return stats_by_file.agg(
        *sum_columns("n_records", "n_short", "n_long", "n_multiline")
    )


def validate_folders(
    files: DataFrame, members: DataFrame, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether a strict run on each folder alone would publish, warn or fail, and why."""
    header_error = when(
        col("absent_column").isNotNull(), struct("file_name", "absent_column")
    )
    header_checks = (
        check_headers(files)
        .groupBy("folder_id")
        .agg(F.min(header_error).alias("bad"), lit(True).alias("found"))
    )
    is_readable = col("found") & col("bad").isNull()
    status = (
        when(col("found").isNull(), "no_files")
        .when(col("bad").isNotNull(), "missing_column")
        .when(col("n_regional") == 0, "empty_extract")
        .when(col("n_mature") == 0, "no_mature_rows")
        .when(col("n_mature") < rules.min_base, "small_base")
        .otherwise("ok")
    )
    return (
        files.select("folder_id")
        .distinct()
        .join(header_checks, "folder_id", "left")
        .join(_folder_counts(files, members, rules), "folder_id", "left")
        .fillna({"n_regional": 0, "n_mature": 0})
        .select(
            "folder_id",
            status.alias("status"),
            col("bad.file_name").alias("bad_file"),
            col("bad.absent_column").alias("bad_column"),
            *(
                when(is_readable, col(name)).alias(name)
                for name in ("n_regional", "snapshot", "n_mature")
            ),
        )
    )


def _expected_file_names(years: Sequence[int]) -> Column:
    return array(*(yearly_file_name(lit(year)) for year in years))


def _folder_counts(
    files: DataFrame, members: DataFrame, rules: CurveRules
) -> DataFrame:
    """Compute each folder's snapshot and its regional and mature row counts. The window runs over onset days."""
    cases = decode_cases(
        yearly_pieces(files),
        ["folder_id"],
        [NOTIFIER_COLUMN, RESIDENCE_COLUMN, "dt_sin_pri", "dt_digita"],
    )
    return (
        with_delay(with_roles(cases, members))
        .groupBy("folder_id", when(rules.is_timed(), col("onset")).alias("onset"))
        .agg(
            count("*").alias("n"),
            count_if("regional").alias("n_regional"),
            F.max("entry").alias("last_entry"),
        )
        .withColumn(
            "snapshot", F.max("last_entry").over(Window.partitionBy("folder_id"))
        )
        .withColumn(
            "n_mature", when(datediff("snapshot", "onset") >= rules.maturity, col("n"))
        )
        .groupBy("folder_id", "snapshot")
        .agg(*sum_columns("n_regional", "n_mature"))
    )
