"""Publish the two outputs that the dashboard reads: the regional extract and the national delay curve."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casewatch import folders
from casewatch.errors import EmptyExtractError, NoMatureCasesError
from casewatch.layout import build_string_schema
from casewatch.operators.delay import (
    CURVE_SCHEMA,
    DEFAULT_RULES,
    CurveRules,
    delay_curve,
)
from casewatch.operators.extract import (
    EXTRACT_COLUMNS,
    regional_extract,
    sort_by_epi_week,
)
from casewatch.sources.published_csv import (
    list_part_files,
    read_csv,
    write_csv,
    write_small_csv,
)
from casewatch.workspace import materialize, new_folder

# Subfolders of a run's output folder.
EXTRACT_FOLDER = "regional_extract"
CURVE_FOLDER = "delay_curve"
# Stable file names in those subfolders: the ordered manifest of extract part files, and the full curve.
PARTS_FILE = "_parts.txt"
CURVE_FILE = "curve.csv"

log = logging.getLogger(__name__)


def publish_extract(cases: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Overwrite the published extract and return it. Raise without overwriting if the new extract is empty."""
    # Stage the extract: sorting samples its input first, which would otherwise scan the national table twice.
    staging_path = new_folder(cases.sparkSession, "extract-rows")
    regional_extract(cases, members).write.parquet(staging_path)
    extract = cases.sparkSession.read.schema(
        build_string_schema(EXTRACT_COLUMNS)
    ).parquet(staging_path)
    write_extract(validate_extract(extract), folder)
    return extract


def publish_curve(
    cases: DataFrame,
    folder: str,
    rules: CurveRules = DEFAULT_RULES,
    snapshot: date | None = None,
) -> DataFrame:
    """Overwrite the published curve and return it. Raise without overwriting if there are no mature cases.

    `snapshot` defaults to the latest entry date. Set it explicitly if a mistyped future date would distort it.
    """
    curve = validate_curve(delay_curve(cases, snapshot, rules), rules)
    write_curve(curve, folder)
    return curve


def validate_extract(extract: DataFrame) -> DataFrame:
    """Return the extract unchanged, or raise if it is empty."""
    if extract.isEmpty():
        raise EmptyExtractError(
            "No case is notified or resident in the region. Are the codes still six digits?"
        )
    return extract


def validate_curve(curve: DataFrame, rules: CurveRules = DEFAULT_RULES) -> DataFrame:
    """Materialize and return the curve. Raise if it has no mature cases; warn if it has fewer than `rules.min_base`."""
    curve = materialize(curve)
    first_row = curve.first()
    if first_row is None:
        raise NoMatureCasesError(
            f"No case with a valid delay had its onset {rules.maturity} days before the snapshot."
        )
    if first_row.n_base < rules.min_base:
        log.warning(
            "The delay curve rests on only %d mature cases and may be unstable.",
            first_row.n_base,
        )
    return curve


def write_extract(extract: DataFrame, folder: str) -> None:
    """Write the extract sorted by epi week with an uppercase header, then write its part file manifest."""
    sorted_extract = sort_by_epi_week(extract.selectExpr(*EXTRACT_COLUMNS))
    write_csv(sorted_extract.toDF(*(name.upper() for name in EXTRACT_COLUMNS)), folder)
    parts = list_part_files(extract.sparkSession, folder)
    folders.write_text(
        extract.sparkSession,
        f"{folder}/{PARTS_FILE}",
        "".join(f"{name}\n" for name in parts),
    )


def write_curve(curve: DataFrame, folder: str) -> None:
    """Write a computed curve, one row per day of delay, as a single file."""
    folders.require_safe_overwrite(curve.sparkSession, folder, [CURVE_FILE])
    write_small_csv(curve, f"{folder}/{CURVE_FILE}")


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published extract."""
    return read_csv(
        spark, folder, build_string_schema(name.upper() for name in EXTRACT_COLUMNS)
    ).toDF(*EXTRACT_COLUMNS)


def read_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published curve."""
    return read_csv(spark, f"{folder}/{CURVE_FILE}", CURVE_SCHEMA)
