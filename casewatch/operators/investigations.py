"""Closure timeliness and backlog of case investigations by notifying state."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    when,
    year,
)

from casewatch.columns import unpivot_rows
from casewatch.functions.dates import date_literal
from casewatch.functions.measures import conditional_counts
from casewatch.operators.places import NOTIFIER_COLUMN, distinct_states, with_state
from casewatch.operators.timeline import StudyPeriod, with_dates

DEADLINE_DAYS = 60


def closure_timeliness(
    cases: DataFrame,
    population: DataFrame,
    snapshot: date | None,
    deadline_days: int = DEADLINE_DAYS,
) -> DataFrame:
    """Count investigations due by the snapshot date per state and notification year, broken down by closure status."""
    days = datediff("closing", "notified")
    outcome_counts = conditional_counts(
        n_on_time=days.between(0, deadline_days),
        n_late=days > deadline_days,
        n_negative=days < 0,
        n_unclosed=days.isNull(),
    )
    return (
        with_dates(
            with_state(cases, population, NOTIFIER_COLUMN), "notified", "closing"
        )
        .filter(datediff(date_literal(snapshot), "notified") >= deadline_days)
        .groupBy("uf", year("notified").alias("notified_year"))
        .agg(count("*").alias("n_due"), *outcome_counts)
        .withColumn("on_time_share", col("n_on_time") / col("n_due"))
    )


def open_backlog(
    cases: DataFrame,
    population: DataFrame,
    period: StudyPeriod,
    deadline_days: int = DEADLINE_DAYS,
) -> DataFrame:
    """Count investigations opened and closed per state and study week, and those open and overdue as of Saturday.

    Each case emits up to four dated events, and the backlog is computed from their running sums.
    The cost per case is therefore independent of how long it stays open.
    """
    notified = col("notified")
    closing = col("closing")
    overdue_from = date_add(notified, deadline_days + 1)
    becomes_overdue = closing.isNull() | (closing > overdue_from)
    events = {
        "n_opened": {"day": notified},
        "n_closed": {"day": closing},
        "n_fell_due": {"day": when(becomes_overdue, overdue_from)},
        "n_closed_late": {"day": when(becomes_overdue, closing)},
    }
    event_counts = (
        with_dates(
            with_state(cases, population, NOTIFIER_COLUMN), "notified", "closing"
        )
        .filter(coalesce(closing, notified) >= notified)
        .select("uf", unpivot_rows("event", events))
        .filter("day IS NOT NULL")
        .groupBy("uf", period.week_index(col("day")).alias("week_index"))
        .agg(*conditional_counts(**{name: col("event") == name for name in events}))
    )
    cumulative_window = Window.partitionBy("uf").orderBy("week_index")
    return (
        period.each_week(distinct_states(population))
        .join(event_counts, ["uf", "week_index"], "full")
        .fillna(dict.fromkeys(events, 0))
        .select(
            "uf",
            "epi_week",
            "n_opened",
            "n_closed",
            F.sum(expr("n_opened - n_closed")).over(cumulative_window).alias("n_open"),
            F.sum(expr("n_fell_due - n_closed_late"))
            .over(cumulative_window)
            .alias("n_overdue"),
        )
        .filter("epi_week IS NOT NULL")
    )
