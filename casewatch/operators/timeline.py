"""Parsed case dates, the snapshot date and the study period."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import chain, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, floor, lit, posexplode

from casewatch.columns import with_columns_evaluated_once, with_optional_columns
from casewatch.functions.dates import date_literal, valid_date
from casewatch.functions.epiweeks import epi_year_start, weeks_of_year
from casewatch.functions.text import to_sql_literals, string_array
from casewatch.layout import DATE_COLUMNS, EXPECTED_YEARS


def with_dates(cases: DataFrame, *milestones: str) -> DataFrame:
    """Add a parsed date column named after each milestone, such as 'onset' or 'entry'."""
    with_source_columns = with_optional_columns(
        cases, [DATE_COLUMNS[name] for name in milestones]
    )
    return with_columns_evaluated_once(
        with_source_columns,
        **{name: valid_date(col(DATE_COLUMNS[name])) for name in milestones},
    )


def with_delay(cases: DataFrame, *milestones: str) -> DataFrame:
    """Add onset, entry and any extra milestone dates, plus `delay`, the signed days from onset to entry."""
    return with_dates(cases, "onset", "entry", *milestones).withColumn(
        "delay", datediff("entry", "onset")
    )


def snapshot_date(cases: DataFrame) -> date | None:
    """Return the snapshot date: the latest entry date across all rows, before any filtering.

    This scans one column. Using the result as a literal lets later scans filter before they shuffle.
    """
    return with_dates(cases, "entry").agg(F.max("entry")).first()[0]


def cohort_age(snapshot: date | None) -> Column:
    """Return the days from `onset` to the snapshot, which is the maximum observable delay."""
    return datediff(date_literal(snapshot), "onset")


@dataclass(frozen=True)
class StudyPeriod:
    """The epi weeks from week 01 of `first_year` through the snapshot week. Empty if there is no snapshot."""

    snapshot: date | None
    first_year: int = EXPECTED_YEARS[0]

    @property
    def first_day(self) -> date:
        """The Sunday on which the period starts."""
        return epi_year_start(self.first_year)

    @cached_property
    def weeks(self) -> list[str]:
        """The weeks as YYYYWW, in order."""
        n_weeks = (self.snapshot - self.first_day).days // 7 + 1 if self.snapshot else 0
        return list(
            islice(
                chain.from_iterable(map(weeks_of_year, count(self.first_year))),
                max(n_weeks, 0),
            )
        )

    @property
    def last_year(self) -> int:
        """The current epi year, or `first_year - 1` if the period is empty."""
        return int(self.weeks[-1][:4]) if self.weeks else self.first_year - 1

    @property
    def years(self) -> range:
        """The epi years with at least one study week."""
        return range(self.first_year, self.last_year + 1)

    @property
    def current_weeks(self) -> list[str]:
        """The study weeks of the current epi year."""
        return [week for week in self.weeks if week.startswith(str(self.last_year))]

    def holds_case(self) -> Column:
        """Return whether a case is in the period, based on its reported onset week rather than its dates."""
        return onset_week_in(self.weeks)

    def week_index(self, day: Column) -> Column:
        """Return the zero-based study week index of a date, negative for dates before the period."""
        return floor(datediff(day, date_literal(self.first_day)) / 7).cast("int")

    def each_week(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per study week, adding week_index and epi_week."""
        return df.select(
            "*", posexplode(string_array(self.weeks)).alias("week_index", "epi_week")
        )

    def each_year(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per study year, adding epi_year."""
        return df.withColumn(
            "epi_year", explode(string_array(map(str, self.years)).cast("array<int>"))
        )


def onset_week_in(weeks: list[str]) -> Column:
    """Return whether a case's reported onset week is in `weeks`. The predicate is pushed down to the scan."""
    return expr(f"sem_pri IN ({to_sql_literals(weeks)})") if weeks else lit(False)
