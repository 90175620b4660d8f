"""Nowcasts that correct recent case counts for reporting delay.

All nowcasts use the national delay curve, because delay is a property of the reporting system and a
region has too few cases to estimate it. A curve has a fixed number of rows, so it is broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    try_divide,
    when,
)

from casewatch.functions.codes import died_of_disease, is_confirmed, is_probable, is_yes
from casewatch.functions.dates import date_literal, month_ends
from casewatch.functions.epiweeks import weeks_of_year
from casewatch.functions.measures import conditional_counts, per_100k, sum_columns
from casewatch.operators.delay import (
    DEFAULT_RULES,
    CurveRules,
    DelayHistory,
    cases_with_valid_delay,
)
from casewatch.operators.places import (
    RESIDENCE_COLUMN,
    distinct_members,
    each_scope,
    regional_cases,
    with_roles,
)
from casewatch.operators.timeline import (
    StudyPeriod,
    cohort_age,
    onset_week_in,
    with_delay,
)
from casewatch.operators.timeliness import curve_as_of

RECENT_DAYS = 28


def regional_daily(
    cases: DataFrame, members: DataFrame, history: DelayHistory
) -> DataFrame:
    """Compute the region's reported and nowcast case counts for each onset date covered by the delay curve."""
    snapshot, rules = history.snapshot, history.rules
    earliest_onset = date_sub(date_literal(snapshot), rules.max_delay)
    # Valid dates sort lexicographically, so this filter is pushed down to skip cohorts older than the curve.
    recent_cases = cases.filter(col("dt_sin_pri") >= earliest_onset.cast("string"))
    reported_counts = (
        cases_with_valid_delay(regional_cases(recent_cases, members), rules)
        .groupBy(cohort_age(snapshot).alias("age_days"))
        .agg(count("*").alias("n_reported"))
    )
    return (
        history.share_by_age()
        .join(
            broadcast(reported_counts), "age_days", "left"
        )  # At most one row per day of the curve.
        .fillna({"n_reported": 0})
        .select(
            date_sub(date_literal(snapshot), "age_days").alias("onset_date"),
            "age_days",
            "n_reported",
            "f",
            try_divide("n_reported", "f").alias("nowcast"),
        )
    )


def municipal_weekly(
    cases: DataFrame, population: DataFrame, history: DelayHistory, n_weeks: int = 12
) -> DataFrame:
    """Compute reported cases and nowcast cases and incidence per municipality of residence for the last `n_weeks`."""
    return (
        cases_with_valid_delay(
            cases.filter(onset_week_in(history.period.weeks[-n_weeks:])), history.rules
        )
        .groupBy(
            col(RESIDENCE_COLUMN).alias("cod6"),
            "sem_pri",
            cohort_age(history.snapshot).alias("age_days"),
        )
        .agg(count("*").alias("n_reported"))
        .join(broadcast(history.share_by_age()), "age_days", "left")
        .groupBy("cod6", col("sem_pri").alias("epi_week"))
        .agg(
            *sum_columns("n_reported"),
            _delay_corrected_sum("n_reported").alias("nowcast"),
        )
        .join(population.select("cod6", "populacao"), "cod6")
        .select(
            "cod6",
            "epi_week",
            "n_reported",
            "nowcast",
            per_100k("nowcast").alias("nowcast_incidence"),
        )
    )


def backtest(
    cases: DataFrame,
    members: DataFrame,
    period: StudyPeriod,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the national and regional four-week nowcasts at past month ends against the final counts.

    The backtest starts once a year of history exists and excludes dates whose cases may still be arriving.
    """
    start = date(period.first_year + 1, 1, 1)
    end = period.snapshot and period.snapshot - timedelta(days=rules.max_delay)
    # No month is shorter than the target window, so a case is a target only at the end of its onset month.
    targets = (
        with_roles(cases_with_valid_delay(cases, rules), members)
        .withColumn("as_of", last_day("onset"))
        .groupBy(
            "as_of", datediff("as_of", "onset").cast("bigint").alias("dias"), "regional"
        )
        .agg(expr("count_if(entry <= as_of) AS n_known"), count("*").alias("n_final"))
        .filter(
            (col("dias") < RECENT_DAYS)
            & col("as_of").between(date_literal(start), date_literal(end))
        )
    )
    curves = curve_as_of(cases, start, end, rules).filter(col("dias") < RECENT_DAYS)
    as_of_dates = cases.sparkSession.range(1).select(
        explode(month_ends(date_literal(start), end)).alias("as_of"),
        lit(True).alias("regional"),
    )
    return (
        each_scope(
            targets.join(curves, ["as_of", "dias"], "left").unionByName(
                as_of_dates, allowMissingColumns=True
            )
        )
        .groupBy("as_of", "scope")
        .agg(
            *sum_columns("n_known"),
            _delay_corrected_sum("n_known").alias("nowcast"),
            *sum_columns("n_final"),
        )
        .withColumn("nowcast_ratio", try_divide("nowcast", "n_final"))
    )


def situation_report(
    cases: DataFrame, members: DataFrame, population: DataFrame, history: DelayHistory
) -> DataFrame:
    """Summarize the current year's probable cases, severity and incidence per member municipality.

    Also includes the prior year-to-date count and a four-week nowcast.
    """
    period = history.period
    is_current_year = col("this_year")
    count_conditions = {
        "n_cases": is_current_year,
        "n_confirmed": is_current_year & is_confirmed(),
        "n_hospitalized": is_current_year & is_yes("hospitaliz"),
        "n_deaths": is_current_year & died_of_disease(),
        "n_last_year": onset_week_in(
            weeks_of_year(period.last_year - 1)[: len(period.current_weeks)]
        ),
        "n_recent": col("age_days").isNotNull(),
    }
    age_days = cohort_age(period.snapshot)
    member_counts = (
        with_delay(
            with_roles(cases, members).filter(is_probable() & col("lives_inside"))
        )
        .withColumn("this_year", onset_week_in(period.current_weeks))
        .withColumn(
            "age_days", when((col("delay") >= 0) & (age_days < RECENT_DAYS), age_days)
        )
        .groupBy(col(RESIDENCE_COLUMN).alias("cod6"), "age_days")
        .agg(*conditional_counts(**count_conditions))
        .join(broadcast(history.share_by_age()), "age_days", "left")
    )
    return (
        distinct_members(members, "nome")
        .join(population.select("cod6", "populacao"), "cod6", "left")
        .join(member_counts, "cod6", "left")
        .groupBy("cod6", "nome", "populacao")
        .agg(
            *sum_columns(*count_conditions),
            _delay_corrected_sum("n_recent").alias("recent_nowcast"),
        )
        .select(
            "cod6",
            "nome",
            "n_cases",
            "n_confirmed",
            "n_hospitalized",
            "n_deaths",
            per_100k("n_cases").alias("incidence"),
            "n_last_year",
            "n_recent",
            "recent_nowcast",
        )
    )


def _delay_corrected_sum(count_column: str) -> Column:
    """Sum counts divided by their expected reported share `f`. Counts without a positive share are not adjusted."""
    return expr(
        f"coalesce(sum(coalesce(try_divide({count_column}, f), {count_column})), 0)"
    )
