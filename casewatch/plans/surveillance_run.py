"""Scheduled pipeline that builds the regional extract, delay curve and run report from yearly files or archives."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from casewatch import folders
from casewatch.functions.text import to_sql_literals
from casewatch.layout import EXPECTED_YEARS, LISTED_COLUMNS
from casewatch.operators import run_report
from casewatch.operators.delay import CHECKPOINT_DAYS, CurveRules, delay_curve
from casewatch.operators.extract import regional_extract
from casewatch.operators.places import with_roles
from casewatch.operators.timeline import with_delay
from casewatch.plans.ingest import Ingestion, ingest_archives
from casewatch.plans.publish import (
    CURVE_FILE,
    CURVE_FOLDER,
    EXTRACT_FOLDER,
    validate_curve,
    validate_extract,
    write_curve,
    write_extract,
)
from casewatch.plans.settings import CurveSettings
from casewatch.sources.stored_tables import read_table, write_table
from casewatch.sources.yearly_csv import YearlyFiles, read_yearly_files
from casewatch.workspace import materialize, scratch_folder

_QUALIFIED_SRC_FILE_EXPR = "concat(folder_id, '/', src_file)"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Input handling options for a run.

    `strict` makes a rejected file or a missing year an error instead of a warning. The `curve`
    settings do not affect the extract, which keeps dates in their source format.
    """

    strict: bool = False
    years: Sequence[int] = EXPECTED_YEARS
    curve: CurveSettings = CurveSettings()


@dataclass(frozen=True)
class Publication:
    """The published `curve` and the run `report`, which has columns metric, item and amount.

    `rejected` and `incomplete` list each file's missing columns, and `silent` lists members with no cases.
    `undated` lists the files that have records but contribute no valid delay to the curve.
    """

    curve: DataFrame
    report: DataFrame
    rejected: DataFrame
    incomplete: DataFrame
    silent: DataFrame
    undated: DataFrame

    def curve_with_totals(self) -> DataFrame:
        """Return the curve with added counts of accepted files, cases read and extract rows."""
        totals = self.report.selectExpr(
            "count_if(metric = 'rows_read') AS n_files",
            "sum(IF(metric = 'rows_read', amount, 0)) AS n_cases",
            "sum(IF(metric = 'extract_rows', amount, 0)) AS n_extract",
        ).first()
        return self.curve.withColumns(
            {name: lit(total).cast("bigint") for name, total in totals.asDict().items()}
        )


def run_from_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    members: DataFrame,
    options: RunOptions = RunOptions(),
) -> Publication:
    """Read a folder of yearly files and publish their extract and curve to `output_folder`.

    Validation and the report both complete before any output is written, so a run that fails on
    bad input leaves the previous outputs intact.
    """
    extract_folder = f"{output_folder}/{EXTRACT_FOLDER}"
    curve_folder = f"{output_folder}/{CURVE_FOLDER}"
    folders.require_safe_overwrite(spark, extract_folder)
    folders.require_safe_overwrite(spark, curve_folder, [CURVE_FILE])
    yearly_files = read_yearly_files(spark, input_folder, options.strict)
    rules = options.curve.rules
    with scratch_folder(spark, "cases") as temp_folder:
        national_df, regional_df = stage_cases(
            yearly_files.cases, members, options.curve, f"{temp_folder}/national"
        )
        extract_df = validate_extract(regional_extract(regional_df, members))
        file_counts_df = materialize(_count_rows_per_file(national_df, rules))
        warn_on_undated_files(
            undated_df := file_counts_df.filter("n_timed = 0").select(
                "src_file", "rows_read"
            )
        )
        curve_df = validate_curve(
            delay_curve(national_df, options.curve.snapshot, rules), rules
        )
        metric_dfs = [
            *_build_file_metrics(yearly_files, file_counts_df, regional_df),
            *_build_run_metrics(file_counts_df, regional_df, members, curve_df),
        ]
        report_df = materialize(reduce(DataFrame.union, metric_dfs))
        write_extract(extract_df, extract_folder)
        write_curve(curve_df, curve_folder)
    options.curve.save(spark, output_folder)
    zero_case_members_df = members.join(
        report_df.filter("metric = 'silent_member'"),
        col("cod6") == col("item"),
        "left_semi",
    )
    return Publication(
        curve_df,
        report_df,
        yearly_files.rejected,
        yearly_files.incomplete,
        zero_case_members_df.select("nome", "cod6"),
        undated_df,
    )


def run_from_archives(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    members: DataFrame,
    options: RunOptions = RunOptions(),
    on_ingested: Callable[[Ingestion], None] | None = None,
) -> Publication:
    """Extract a folder of archives with `landed`, then publish the outputs with `run_from_files`."""
    with landed(spark, archive_folder, options, on_ingested) as landing_folder:
        return run_from_files(spark, landing_folder, output_folder, members, options)


@contextmanager
def landed(
    spark: SparkSession,
    archive_folder: str,
    options: RunOptions,
    on_ingested: Callable[[Ingestion], None] | None,
) -> Iterator[str]:
    """Validate and extract archives into a new temporary folder, to avoid reading stale files from earlier runs.

    `on_ingested` receives the invalid archives and missing years immediately, since a later check may fail.
    """
    with scratch_folder(spark, "landing") as landing_folder:
        ingestion_result = ingest_archives(
            spark, archive_folder, landing_folder, options.years
        )
        if on_ingested:
            on_ingested(ingestion_result)
        ingestion_result.check_complete(options.strict)
        yield landing_folder


def stage_cases(
    cases: DataFrame,
    members: DataFrame,
    settings: CurveSettings,
    path: str,
    src_file_expr: str = _QUALIFIED_SRC_FILE_EXPR,
) -> tuple[DataFrame, DataFrame]:
    """Stage the onset and entry dates of all cases and the full regional records, so the CSV is parsed only once.

    Both returned DataFrames take src_file from the SQL expression `src_file_expr`, by default `<folder_id>/<file name>`.
    """
    projected_df = with_roles(cases, members).selectExpr(
        f"{src_file_expr} AS src_file",
        "dt_sin_pri",
        "dt_digita",
        "regional",
        f"IF(regional, struct({', '.join(LISTED_COLUMNS)}), NULL) AS form",
    )
    write_table(settings.with_iso_dates(projected_df), path)
    national_df = read_table(cases.sparkSession, path, projected_df.schema)
    return national_df.drop("form"), national_df.filter("regional").select(
        "src_file", "form.*"
    )


def warn_on_undated_files(undated_df: DataFrame) -> None:
    """Log each file, named in the first column, that has records but no valid delay."""
    if log.isEnabledFor(logging.WARNING):
        for file_name, *_ in undated_df.toLocalIterator():
            log.warning(
                "%s has records but no valid delay. Are its dates in another format?",
                file_name,
            )


def _count_rows_per_file(national_df: DataFrame, rules: CurveRules) -> DataFrame:
    return (
        with_delay(national_df)
        .groupBy("src_file")
        .agg(
            count("*").alias("rows_read"),
            count_if("regional").alias("rows_regional"),
            count_if(rules.is_timed()).alias("n_timed"),
        )
    )


def _build_file_metrics(
    yearly_files: YearlyFiles, file_counts_df: DataFrame, regional_df: DataFrame
) -> list[DataFrame]:
    src_file_expr = "concat(folder_id, '/', file_name)"
    missing_columns_expr = f"array_except(array({to_sql_literals(name.upper() for name in LISTED_COLUMNS)}), header)"
    accepted_metrics_df = (
        yearly_files.accepted.groupBy(expr(src_file_expr).alias("src_file"))
        .agg(expr(f"max(size({missing_columns_expr})) AS columns_absent"))
        .join(file_counts_df, "src_file", "left")
        .join(run_report.modal_year_mismatch(regional_df), "src_file", "left")
        .withColumnRenamed("n_mismatch", "year_mismatch")
        .unpivot(
            "src_file",
            ["rows_read", "rows_regional", "year_mismatch", "columns_absent"],
            "name",
            "n",
        )
    )
    return [
        _select_metric(accepted_metrics_df, "name", "src_file", "coalesce(n, 0)"),
        _select_metric(yearly_files.rejected, "'file_rejected'", src_file_expr, "1"),
    ]


def _build_run_metrics(
    file_counts_df: DataFrame,
    regional_df: DataFrame,
    members: DataFrame,
    curve_df: DataFrame,
) -> list[DataFrame]:
    day_zero_df = curve_df.filter("dias = 0")
    return [
        _select_metric(file_counts_df, "'extract_rows'", "'all'", "sum(rows_regional)"),
        _select_metric(file_counts_df, "'valid_delays'", "'all'", "sum(n_timed)"),
        _select_metric(day_zero_df, "'mature_rows'", "'all'", "n_base"),
        _select_metric(day_zero_df, "'snapshot'", "snapshot", "NULL"),
        _select_metric(
            run_report.cases_by_epi_year(regional_df), "'epi_year_rows'", "ano_epi", "n"
        ),
        _select_metric(
            curve_df.filter(col("dias").isin(*CHECKPOINT_DAYS)),
            "'entered_pct'",
            "dias",
            "100 * f",
        ),
        _select_metric(
            run_report.silent_members(regional_df, members),
            "'silent_member'",
            "cod6",
            "1",
        ),
    ]


def _select_metric(
    df: DataFrame, metric_expr: str, item_expr: str, amount_expr: str
) -> DataFrame:
    """Select the report columns (metric, item, amount) using the given SQL expressions."""
    return df.selectExpr(
        f"{metric_expr} AS metric",
        f"string({item_expr}) AS item",
        f"double({amount_expr}) AS amount",
    )
