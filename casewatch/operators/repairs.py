"""Normalize dates, weeks and municipality codes that are unambiguous but would fail strict format checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    regexp_replace,
    when,
)

from casewatch.columns import with_columns_evaluated_once
from casewatch.functions.dates import (
    ISO_FORMAT,
    format_iso_date,
    matches_iso_format,
    parse_date,
)
from casewatch.functions.epiweeks import is_valid_week
from casewatch.operators.places import NOTIFIER_COLUMN, RESIDENCE_COLUMN

# Alternative date formats found in exports. Slash-separated dates are day-first.
OTHER_DATE_FORMATS = (
    "YYYYMMDD",
    "DD/MM/YYYY",
    "YYYY-MM-DD hh:mm:ss",
    "YYYY-MM-DDThh:mm:ss",
)


def repaired_date(name: str, formats: Sequence[str] = OTHER_DATE_FORMATS) -> Column:
    """Normalize whitespace-padded dates and dates in `formats` to YYYY-MM-DD. Other values are unchanged."""
    raw = col(name)
    return coalesce(
        when(
            ~matches_iso_format(raw),
            format_iso_date(parse_date(raw, [ISO_FORMAT, *formats])),
        ),
        raw,
    )


def repaired_week(name: str) -> Column:
    """Normalize valid weeks that are whitespace-padded or hyphenated to YYYYWW. Other values are unchanged."""
    raw = col(name)
    normalized = regexp_replace(raw, r"(?U)\A\s*([0-9]{4})-?([0-9]{2})\s*\z", "$1$2")
    return when((length(raw) > 6) & is_valid_week(normalized), normalized).otherwise(
        raw
    )


def repaired_place(name: str) -> Column:
    """Strip whitespace, a check digit and a trailing '.0' from six-digit codes. Other values are unchanged."""
    raw = col(name)
    normalized = regexp_replace(raw, r"(?U)\A\s*([0-9]{6})[0-9]?(?:\.0)?\s*\z", "$1")
    return when(length(raw) > 6, normalized).otherwise(raw)


# Columns that determine whether a case is included in the extract, the delay curve and the indicators.
REPAIRS = {
    "dt_notific": repaired_date,
    "dt_sin_pri": repaired_date,
    "dt_digita": repaired_date,
    "dt_encerra": repaired_date,
    "sem_pri": repaired_week,
    NOTIFIER_COLUMN: repaired_place,
    RESIDENCE_COLUMN: repaired_place,
}


def repair_cases(cases: DataFrame) -> DataFrame:
    """Apply `REPAIRS` to every row and record the original value of each changed column in `as_delivered`."""
    with_repairs = cases
    for name, repair in REPAIRS.items():
        with_repairs = with_columns_evaluated_once(
            with_repairs, **{f"repaired_{name}": repair(name)}
        )
    originals = ", ".join(
        f"'{name}', nullif({name}, repaired_{name})" for name in REPAIRS
    )
    return with_repairs.selectExpr(
        *(
            f"repaired_{name} AS {name}" if name in REPAIRS else f"`{name}`"
            for name in cases.columns
        ),
        f"map_filter(map({originals}), (name, text) -> text IS NOT NULL) AS as_delivered",
    )


def repair_counts(repaired: DataFrame) -> DataFrame:
    """Count repaired values per file and column, with the minimum original value as an example."""
    return (
        repaired.select(
            "src_file", explode("as_delivered").alias("column_name", "text")
        )
        .groupBy("src_file", "column_name")
        .agg(count("*").alias("n_repaired"), F.min("text").alias("example"))
    )
