"""Outbreak detection by municipality of residence.

Window functions run over weekly or daily aggregates partitioned by municipality, never over individual cases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
)

from casewatch.functions.codes import is_confirmed, is_probable
from casewatch.functions.epiweeks import (
    epi_year,
    week_number,
    week_start,
    weeks_of_year,
)
from casewatch.functions.measures import sum_columns
from casewatch.functions.text import string_array
from casewatch.operators.incidence import probable_cases
from casewatch.operators.places import RESIDENCE_COLUMN
from casewatch.operators.timeline import StudyPeriod, with_dates

SPELL_SCHEMA = (
    "cod6 string, first_onset date, last_onset date, n_cases bigint, n_confirmed bigint"
)


def endemic_channel(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Compare each municipality's current-year weekly counts with the quartiles of the same week in prior years."""
    week = col("epi_week")
    is_current_year = epi_year(col("epi_week")) == period.last_year
    # Use each prior year's last week as its baseline for week 53, even if that year had only 52 weeks.
    year_end_weeks = string_array(weeks_of_year(year)[-1] for year in period.years[:-1])
    week_no = week_number(week)
    comparison_weeks = sequence(
        week_no, when(array_contains(year_end_weeks, week), 53).otherwise(week_no)
    )
    observed = (
        _municipal_weeks(cases, period)
        .withColumn("week_no", explode(comparison_weeks))
        .groupBy("cod6", "week_no")
        .agg(
            F.max(when(is_current_year, col("n_cases"))).alias("n_cases"),
            sort_array(
                collect_list(when(~is_current_year, col("n_cases"))), asc=False
            ).alias("history"),
        )
    )
    n_years = len(period.years[:-1])
    zone = expr(
        "CASE WHEN n_cases > q3 THEN 'epidemic' WHEN n_cases > q2 THEN 'alert'"
        " WHEN n_cases >= q1 THEN 'usual' WHEN n_cases < q1 THEN 'low' END"
    )
    return (
        population.select("cod6")
        .withColumn("epi_week", explode(string_array(period.current_weeks)))
        .withColumn("week_no", week_number(week))
        .join(observed, ["cod6", "week_no"], "left")
        .fillna({"n_cases": 0})
        .select(
            "cod6",
            "epi_week",
            "n_cases",
            *(_quartile(k, n_years).alias(f"q{k}") for k in (1, 2, 3)),
        )
        .withColumn("channel_zone", zone)
    )


def outbreak_episodes(
    cases: DataFrame,
    population: DataFrame,
    period: StudyPeriod,
    baseline_weeks: int = 8,
    factor: float = 2,
    min_cases: int = 3,
) -> DataFrame:
    """Find runs of consecutive weeks with at least `min_cases` and more than `factor` times the trailing mean."""
    week_window = Window.partitionBy("cod6").orderBy("week_index")
    # A range frame treats missing weeks as zero, so there is no need to generate rows for weeks without cases.
    baseline_sum = coalesce(
        F.sum("n_cases").over(week_window.rangeBetween(-baseline_weeks, -1)), lit(0)
    )
    n_cases = col("n_cases")
    return (
        _municipal_weeks(cases, period)
        .join(population.select("cod6"), "cod6")
        .withColumn("week_index", period.week_index(week_start(col("epi_week"))))
        .withColumn(
            "is_high",
            (n_cases >= min_cases) & (n_cases * baseline_weeks > baseline_sum * factor),
        )
        .filter(col("is_high") & (col("week_index") >= baseline_weeks))
        .withColumn("episode", col("week_index") - row_number().over(week_window))
        .groupBy("cod6", "episode")
        .agg(
            F.min("epi_week").alias("first_week"),
            F.max("epi_week").alias("last_week"),
            count("*").alias("n_weeks"),
            F.sum("n_cases").alias("n_cases"),
            expr("min_by(epi_week, (-n_cases, epi_week)) AS peak_week"),
            F.max("n_cases").alias("peak_cases"),
        )
        .drop("episode")
    )


def onset_days(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Count probable cases per known municipality and onset date, returning each date as a one-day spell."""
    return (
        with_dates(cases.filter(is_probable()), "onset")
        .filter("onset IS NOT NULL")
        .groupBy(col(RESIDENCE_COLUMN).alias("cod6"), "onset")
        .agg(count("*").alias("n_cases"), count_if(is_confirmed()).alias("n_confirmed"))
        .join(population.select("cod6"), "cod6")
        .selectExpr(
            "cod6",
            "onset AS first_onset",
            "onset AS last_onset",
            "n_cases",
            "n_confirmed",
        )
    )


def merge_spells(spells: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Merge each municipality's spells (transmission intervals) that are at most `max_gap_days` apart.

    Merging is associative, so stored spells can be merged incrementally with new `onset_days`.
    """
    onset_window = Window.partitionBy("cod6").orderBy("first_onset")
    latest_prior_onset = F.max("last_onset").over(
        onset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "follows_gap", datediff("first_onset", latest_prior_onset) > max_gap_days
        )
        .withColumn("spell", count_if("follows_gap").over(onset_window))
        .groupBy("cod6", "spell")
        .agg(
            F.min("first_onset").alias("first_onset"),
            F.max("last_onset").alias("last_onset"),
            *sum_columns("n_cases", "n_confirmed"),
        )
        .drop("spell")
    )


def _municipal_weeks(cases: DataFrame, period: StudyPeriod) -> DataFrame:
    by_week = probable_cases(cases, period).groupBy(
        col(RESIDENCE_COLUMN).alias("cod6"), "epi_week"
    )
    return by_week.agg(count("*").alias("n_cases"))


def _quartile(quartile: int, n_years: int) -> Column:
    """Interpolate a quartile of `history`, an array of nonzero counts sorted descending. Missing years count as 0."""
    if n_years == 0:
        return lit(None).cast("double")
    rank, remainder = divmod((4 - quartile) * (n_years - 1), 4)
    upper, lower = (
        coalesce(get("history", index), lit(0)) for index in (rank, rank + 1)
    )
    return upper + (lower - upper) * (remainder / 4)
