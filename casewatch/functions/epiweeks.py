"""Epidemiological weeks: Sunday to Saturday, formatted as YYYYWW and assigned to the year of their Wednesday.

They differ from ISO weeks, so Spark's `weekofyear` cannot be used.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    date_add,
    dayofweek,
    dayofyear,
    length,
    lit,
    make_date,
    substring,
    weekday,
    when,
)

from casewatch.functions.text import string_array

# The epi years that fall entirely within the valid date range.
VALID_YEARS = range(1678, 2262)


def epi_year_start(year: int) -> date:
    """Return the start date of week 01, which always contains 4 January."""
    jan_4 = date(year, 1, 4)
    return jan_4 - timedelta(days=jan_4.isoweekday() % 7)


def weeks_of_year(year: int) -> list[str]:
    """Return the 52 or 53 weeks of an epi year, in order."""
    n_weeks = (epi_year_start(year + 1) - epi_year_start(year)).days // 7
    return [f"{year}{week_num:02d}" for week_num in range(1, n_weeks + 1)]


def epi_week_of(day: Column) -> Column:
    """Return the epi week that contains a date."""
    return _epi_week_from_midweek(date_add(day, 4 - dayofweek(day)))


def iso_week_of(day: Column) -> Column:
    """Return the ISO 8601 week that contains a date, as YYYYWW."""
    return _epi_week_from_midweek(date_add(day, 3 - weekday(day)))


def _epi_week_from_midweek(midweek: Column) -> Column:
    return (F.year(midweek) * 100 + ceil(dayofyear(midweek) / 7)).cast("string")


def is_valid_week(week: Column) -> Column:
    """Return whether the string is a valid epi week. For example, 202553 exists but 202453 does not."""
    last_weeks = (weeks_of_year(year)[-1] for year in VALID_YEARS)
    leap_weeks = string_array(
        last_week for last_week in last_weeks if last_week.endswith("53")
    )
    in_range = week.between(f"{VALID_YEARS[0]}01", f"{VALID_YEARS[-1]}53")
    return in_range & (
        week.rlike(r"\A[0-9]{4}(0[1-9]|[1-4][0-9]|5[0-2])\z")
        | array_contains(leap_weeks, week)
    )


def extract_year_text(week: Column) -> Column:
    """Extract the YYYY part of a week string without validating it."""
    return substring(week, 1, 4)


def extract_week_text(week: Column) -> Column:
    """Extract the WW part of a week string without validating it, or null if the string ends before that part."""
    return when(length(week) > 4, substring(week, 5, 2))


def epi_year(week: Column) -> Column:
    """Return the year of a valid epi week as an integer."""
    return extract_year_text(week).try_cast("int")


def week_number(week: Column) -> Column:
    """Return the week number of a valid epi week as an integer."""
    return extract_week_text(week).try_cast("int")


def week_start(week: Column) -> Column:
    """Return the start date (Sunday) of a valid epi week."""
    jan_4 = make_date(epi_year(week), lit(1), lit(4))
    return date_add(jan_4, 7 * week_number(week) - 6 - dayofweek(jan_4))
