"""The command line. Reports go to standard output as tab-separated text; a failed check gives exit status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from casewatch.dataset import Dataset
from casewatch.errors import CaseDataError
from casewatch.functions.dates import checked_format
from casewatch.functions.measures import mebibytes
from casewatch.layout import EXPECTED_YEARS, FORM_COLUMNS
from casewatch.operators import file_checks
from casewatch.operators.anonymity import MIN_GROUP_SIZE
from casewatch.operators.places import require_unique_codes
from casewatch.plans.dashboard import publish_cube
from casewatch.plans.gate import ReleaseGate
from casewatch.plans.ingest import (
    Ingestion,
    audit_folder,
    bad_archives,
    ingest_archives,
    land_cases,
)
from casewatch.plans.open_data import publish_open_cases
from casewatch.plans.refresh import refresh_outputs
from casewatch.plans.releases import ReleaseHistory
from casewatch.plans.settings import CurveSettings
from casewatch.plans.situation import publish_report_from_archives
from casewatch.plans.surveillance_run import (
    Publication,
    RunOptions,
    run_from_archives,
    run_from_files,
)
from casewatch.queries.catalog import QUERIES
from casewatch.session import build_session
from casewatch.sources.archives import list_archives
from casewatch.sources.dimensions import (
    MEMBER_COLUMNS,
    POPULATION_COLUMNS,
    read_dimension,
)
from casewatch.sources.files import list_files
from casewatch.sources.stored_tables import write_table
from casewatch.streaming.archives import LiveCaseTable
from casewatch.streaming.indicators import (
    start_entry_windows,
    start_spells,
    start_weekly_counts,
)
from casewatch.streaming.outputs import start_curve, start_extract
from casewatch.streaming.redelivery import start_deduplication

STREAMS = {
    "cases": lambda data, path, *rest: LiveCaseTable(path).start(
        data.archive_stream(), *rest
    ),
    "extract": lambda data, *rest: start_extract(
        data.case_stream(), data.members, *rest
    ),
    "curve": lambda data, *rest: start_curve(data.case_stream(), *rest),
    "identities": lambda data, *rest: start_deduplication(data.case_stream(), *rest),
    "weekly-counts": lambda data, *rest: start_weekly_counts(
        data.case_stream(), data.population, *rest
    ),
    "entry-windows": lambda data, *rest: start_entry_windows(
        data.case_stream(), data.population, *rest
    ),
    "spells": lambda data, *rest: start_spells(
        data.case_stream(), data.population, *rest
    ),
}

log = logging.getLogger("casewatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    if arguments.command is queries:
        queries()
        return 0
    try:
        arguments.command(
            SparkSession.getActiveSession() or build_session(dict(arguments.conf)),
            arguments,
        )
    except CaseDataError as error:
        log.error("%s", error)
        return 1
    return 0


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate downloaded archives and land each year's latest good CSV. Fails if a year did not land."""
    ingestion = ingest_archives(
        spark, arguments.archives, arguments.landing, arguments.years
    )
    _report_ingestion(arguments, ingestion)
    ingestion.check_complete()


def check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report absent and stray files, changed layouts, ragged records, and whether each folder could be published."""
    files = list_files(spark, arguments.landing)
    _print_report(
        arguments,
        "Missing years",
        file_checks.missing_years(files, arguments.years).filter("NOT complete"),
    )
    _print_report(
        arguments, "Stray files", file_checks.stray_files(files, arguments.years)
    )
    _print_report(
        arguments,
        "Layout changes",
        file_checks.schema_drift(files, "relative_path").drop("file_name"),
    )
    _print_report(
        arguments, "Records", file_checks.record_audit(files, "relative_path")
    )
    _print_report(
        arguments,
        "Folders",
        file_checks.validate_folders(files, _load_members(spark, arguments)),
    )


def land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Combine yearly CSV files into one Parquet case table, with all the columns that the named queries use."""
    landed = land_cases(
        spark,
        arguments.landing,
        arguments.table,
        columns=FORM_COLUMNS,
        strict=arguments.strict,
    )
    _print_report(arguments, "Rejected files", landed.rejected)


def publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the regional extract and the national delay curve from yearly CSV files."""
    members = _load_members(spark, arguments)
    options = _build_run_options(arguments)
    _report_publication(
        arguments,
        run_from_files(spark, arguments.landing, arguments.output, members, options),
    )


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Do the whole scheduled run, from downloaded archives to the published outputs."""
    members = _load_members(spark, arguments)
    options = _build_run_options(arguments)
    on_ingested = partial(_report_ingestion, arguments)
    publication = run_from_archives(
        spark, arguments.archives, arguments.output, members, options, on_ingested
    )
    _report_publication(arguments, publication)


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Republish both outputs from a landed table of some yearly files, keeping what the other years gave before."""
    download = spark.read.parquet(arguments.table)
    members = _load_members(spark, arguments)
    earlier = CurveSettings.load(spark, arguments.output) or CurveSettings.load(
        spark, arguments.state
    )
    settings = _merge_curve_settings(arguments, earlier or CurveSettings())
    changes = refresh_outputs(
        download, members, arguments.state, arguments.output, settings
    )
    _print_report(arguments, "Extract changes", changes)


def release(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Start a numbered history of releases of both outputs from downloaded archives."""
    history, audited = _load_release_history(spark, arguments)
    log.info(
        "Release %d is current.",
        history.start(
            audited, _load_members(spark, arguments), _merge_curve_settings(arguments)
        ),
    )


def rerelease(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the next release, with the settings of the last, if any archive is newer than the one that it used."""
    history, audited = _load_release_history(spark, arguments)
    log.info("Release %d is current.", history.refresh(audited))


def gate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Judge each folder's new downloads day by day, and release those that pass. Fails if a latest one is held."""
    releases = ReleaseGate(
        spark, arguments.output, arguments.years, _merge_curve_settings(arguments)
    )
    decisions = releases.judge(
        list_archives(spark, arguments.archives), _load_members(spark, arguments)
    )
    _print_report(arguments, "Bad archives", releases.bad_archives())
    _print_report(arguments, "Rejected files", releases.rejected_files())
    _print_report(arguments, "Decisions", decisions)
    releases.check_latest()


def share(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the region's cases of a landed table for open use, coarsened until none stands out."""
    cases = spark.read.parquet(arguments.table)
    members = _load_members(spark, arguments)
    published = publish_open_cases(
        cases, members, arguments.output, arguments.min_group_size
    )
    log.info("%d rows are withheld.", published.n_withheld)


def situation(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the clean cases of downloaded archives, and publish the region's situation report on them."""
    places = _load_members(spark, arguments), _dimension(
        spark, arguments.population, POPULATION_COLUMNS
    )
    options = RunOptions(arguments.strict, arguments.years)
    on_ingested = partial(_report_ingestion, arguments)
    outcome = publish_report_from_archives(
        arguments.archives, arguments.output, *places, options, on_ingested
    )
    _print_report(arguments, "Rejected files", outcome.rejected)


def cube(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the region's counts by place, period, class, sex and age from a landed table."""
    publish_cube(
        spark.read.parquet(arguments.table),
        _load_members(spark, arguments),
        arguments.output,
    )


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep one output current from the files added to a table, until caught up or, with --every, until stopped."""
    data = Dataset(spark, arguments.data)
    STREAMS[arguments.job](
        data, arguments.output, arguments.checkpoint, arguments.every
    ).awaitTermination()


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Free the space of superseded archives in the output of a stopped `stream --job cases`."""
    LiveCaseTable(arguments.output).compact(spark)


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables, and store its result or show the first rows."""
    result = QUERIES[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def queries() -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(function)}")


def _build_parser() -> argparse.ArgumentParser:
    years = argparse.ArgumentParser(add_help=False)
    years.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=EXPECTED_YEARS,
        help="the years expected in each folder",
    )
    region = argparse.ArgumentParser(add_help=False)
    region.add_argument(
        "--members",
        required=True,
        help="CSV or .parquet table with cod7, cod6, nome and uf",
    )
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--strict", action="store_true", help="fail instead of going on without a file"
    )
    curve = argparse.ArgumentParser(add_help=False)
    curve.add_argument("--maturity", type=int, help="days until a cohort counts")
    curve.add_argument("--max-delay", type=int, help="the longest delay, in days")
    curve.add_argument(
        "--snapshot",
        type=date.fromisoformat,
        help="YYYY-MM-DD, in place of the latest entry",
    )
    curve.add_argument(
        "--date-format",
        type=checked_format,
        action="append",
        help="one more, such as DD/MM/YYYY",
    )

    parser = argparse.ArgumentParser(prog="casewatch", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--reports",
        help="store the reports in this folder as Parquet, in place of printing them",
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, paths: Sequence[str], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=options
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path, help=f"the {path} folder")
        return added

    add(ingest, ["archives", "landing"], years)
    add(check, ["landing"], years, region)
    add(land, ["landing", "table"], reading)
    add(publish, ["landing", "output"], region, reading, curve).set_defaults(
        years=EXPECTED_YEARS
    )
    add(run, ["archives", "output"], years, region, reading, curve)
    add(refresh, ["table", "state", "output"], region, curve)
    add(release, ["archives", "output"], years, region, reading, curve)
    add(rerelease, ["archives", "output"], years, reading)
    add(gate, ["archives", "output"], years, region, curve)
    sharing = add(share, ["table", "output"], region)
    sharing.add_argument(
        "--min-group-size",
        type=int,
        default=MIN_GROUP_SIZE,
        help="the cases that must look alike",
    )
    reporting = add(situation, ["archives", "output"], years, region, reading)
    reporting.add_argument(
        "--population",
        required=True,
        help="CSV or .parquet table of all municipalities",
    )
    add(cube, ["table", "output"], region)
    following = add(stream, ["data", "output", "checkpoint"])
    following.add_argument(
        "--job", choices=STREAMS, required=True, help="what to keep current"
    )
    following.add_argument(
        "--every", help='the interval between batches, such as "10 minutes"'
    )
    add(compact, ["output"])
    add(queries, [])
    named = add(query, [])
    named.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that `queries` lists",
    )
    named.add_argument("data", help="the folder that holds the tables")
    named.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _load_members(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _dimension(spark, arguments.members, MEMBER_COLUMNS)


def _dimension(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    places = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_dimension(spark, path, columns)
    )
    require_unique_codes(places, f"table {path}")
    return places


def _load_release_history(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[ReleaseHistory, DataFrame]:
    """The release history, and the audit of the archives, whose bad ones are reported at once."""
    audited = audit_folder(spark, arguments.archives)
    _print_report(arguments, "Bad archives", bad_archives(audited))
    return (
        ReleaseHistory(spark, arguments.output, arguments.years, arguments.strict),
        audited,
    )


def _build_run_options(arguments: argparse.Namespace) -> RunOptions:
    return RunOptions(
        arguments.strict, arguments.years, _merge_curve_settings(arguments)
    )


def _merge_curve_settings(
    arguments: argparse.Namespace, earlier: CurveSettings = CurveSettings()
) -> CurveSettings:
    """The earlier settings, with those changed that the command line gives."""
    days = {
        name: value
        for name in ("maturity", "max_delay")
        if (value := getattr(arguments, name)) is not None
    }
    formats = tuple(arguments.date_format or earlier.date_formats)
    return CurveSettings(
        replace(earlier.rules, **days), arguments.snapshot or earlier.snapshot, formats
    )


def _report_ingestion(arguments: argparse.Namespace, ingestion: Ingestion) -> None:
    _print_report(arguments, "Bad archives", ingestion.bad_archives)
    size = mebibytes(col("csv_bytes")).alias("mebibytes")
    _print_report(
        arguments,
        "Expected years",
        ingestion.years.select("folder_id", "file_year", "csv_name", "status", size),
    )


def _report_publication(
    arguments: argparse.Namespace, publication: Publication
) -> None:
    names = array_join("absent_columns", ", ")
    _print_report(arguments, "Rejected files", publication.rejected)
    _print_report(
        arguments,
        "Absent columns",
        publication.incomplete.withColumn("absent_columns", names),
    )
    _print_report(arguments, "Undated files", publication.undated)
    _print_report(arguments, "Silent members", publication.silent)
    _print_report(arguments, "Run report", publication.report)


def _print_report(arguments: argparse.Namespace, title: str, report: DataFrame) -> None:
    if arguments.reports:
        write_table(report, f"{arguments.reports}/{title.lower().replace(' ', '_')}")
        return
    print(f"# {title}", "\t".join(report.columns), sep="\n")
    for row in report.orderBy(report.columns).toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
    print()
