"""Strict date parsing for the notification form."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    last_day,
    lit,
    months_between,
    regexp_replace,
    sequence,
    transform,
    trunc,
    when,
)

# The date range of a nanosecond timestamp. A year outside this range is a data entry error, and
# accepting it could make it the snapshot date.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

ISO_FORMAT = "YYYY-MM-DD"


def matches_iso_format(text: Column) -> Column:
    """Return whether the string matches YYYY-MM-DD, without checking that the date exists."""
    return text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def valid_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, or null if it is invalid or out of range."""
    return when(
        matches_iso_format(text) & text.between(EARLIEST_DATE, LATEST_DATE),
        text.try_cast("date"),
    )


def parse_date(text: Column, formats: Sequence[str], padded: bool = True) -> Column:
    """Parse a date in any of the given formats, or null if invalid. If `padded`, allow surrounding whitespace.

    Formats use the tokens YYYY, MM and DD, as in "DD/MM/YYYY". The time tokens hh, mm and ss are matched but ignored.
    """
    patterns = [
        re.sub("YYYY|MM|DD|hh|mm|ss", _date_part_regex, re.escape(checked_format(fmt)))
        for fmt in formats
    ]
    parts = [part for fmt in formats for part in re.findall("YYYY|MM|DD", fmt)]
    # Only one format can match, and the capture groups of all the others are empty.
    group_refs = (
        "".join(f"${i}" for i, part in enumerate(parts, 1) if part == token)
        for token in ISO_FORMAT.split("-")
    )
    padding = r"\s*" if padded else ""
    combined_pattern = rf"(?sU)\A{padding}(?:{'|'.join(patterns)}){padding}\z|\A.*"
    return valid_date(regexp_replace(text, combined_pattern, "-".join(group_refs)))


def checked_format(spelt: str) -> str:
    """Validate and return a `parse_date` format, which must contain YYYY, MM and DD exactly once each."""
    if sorted(re.findall("YYYY|MM|DD", spelt)) != ["DD", "MM", "YYYY"]:
        raise ValueError(
            f"The date format {spelt} must hold YYYY, MM and DD once each."
        )
    return spelt


def _date_part_regex(part: re.Match) -> str:
    digits = f"[0-9]{{{len(part[0])}}}"
    return f"({digits})" if part[0].isupper() else digits


def date_literal(value: date | None) -> Column:
    """Return a date literal column, or a null date for None."""
    return lit(value and value.isoformat()).cast("date")


def format_iso_date(date_col: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date_col.cast("string")


def month_ends(start_date: Column, end_date: date | None) -> Column:
    """Return an array of the month-end dates from `start_date` to `end_date`, or null if there are none."""
    first_month = trunc(start_date, "month")
    last_month = add_months(trunc(date_add(date_literal(end_date), 1), "month"), -1)
    offsets = sequence(lit(0), months_between(last_month, first_month).cast("int"))
    month_end_dates = transform(
        offsets, lambda offset: last_day(add_months(first_month, offset))
    )
    return when(first_month <= last_month, month_end_dates)
