"""Reporting delays by location and time, showing variation that the pooled national curve hides."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last_day,
    lit,
    product,
    try_divide,
    when,
)

from casewatch.columns import unpivot_rows
from casewatch.functions.dates import date_literal, month_ends
from casewatch.functions.epiweeks import epi_year, week_start
from casewatch.functions.measures import percentile_from_cumulative, sum_columns
from casewatch.operators.delay import (
    DEFAULT_RULES,
    CurveRules,
    cumulative_curves,
    delay_histogram,
    mature_cases,
    cases_with_valid_delay,
)
from casewatch.operators.places import NOTIFIER_COLUMN, with_state
from casewatch.operators.timeline import StudyPeriod, with_dates, with_delay
from casewatch.workspace import prepare_lookup


def reporting_triangle(
    cases: DataFrame, population: DataFrame, period: StudyPeriod, max_lag: int = 28
) -> DataFrame:
    """Count cases per notifying state, onset week and lag in whole weeks from that week's Sunday to entry."""
    cohort_window = Window.partitionBy("uf", "epi_week")
    lag = floor(datediff("entry", week_start(col("sem_pri"))) / 7).cast("int")
    return (
        with_dates(
            with_state(cases.filter(period.holds_case()), population, NOTIFIER_COLUMN),
            "entry",
        )
        .select("uf", col("sem_pri").alias("epi_week"), lag.alias("lag_weeks"))
        .filter(col("lag_weeks").between(0, max_lag))
        .groupBy("uf", "epi_week", "lag_weeks")
        .agg(count("*").alias("n_cases"))
        .withColumn(
            "n_cumulative", F.sum("n_cases").over(cohort_window.orderBy("lag_weeks"))
        )
        .withColumn(
            "share_entered", col("n_cumulative") / F.sum("n_cases").over(cohort_window)
        )
    )


def curves_with_national(
    counts: DataFrame, key: str, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a dense curve per `key` of a histogram, including null, with the pooled curve as `f_national`."""
    delay_window = Window.partitionBy("dias")
    f_national = F.sum("n_entered").over(delay_window) / F.sum("n_base").over(
        delay_window
    )
    return cumulative_curves(counts, [key], rules).withColumn("f_national", f_national)


def curve_by_state(
    cases: DataFrame,
    population: DataFrame,
    snapshot: date | None,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each notifying state's delay curve alongside the national curve, flagging small samples as unstable."""
    states = prepare_lookup(
        population.select("cod6", "uf").withColumnRenamed("cod6", NOTIFIER_COLUMN)
    )
    counts = delay_histogram(
        mature_cases(cases, snapshot, rules).join(states, NOTIFIER_COLUMN, "left"), "uf"
    )
    return (
        curves_with_national(counts, "uf", rules)
        .filter("uf IS NOT NULL")
        .selectExpr(
            "uf",
            "dias",
            "f",
            "n_base",
            "f_national",
            f"n_base < {rules.min_base} AS unstable",
        )
    )


def drift_by_year(
    cases: DataFrame, period: StudyPeriod, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each epi year's mean, median and p90 delay, and its maximum deviation from the pooled curve."""
    year = when(period.holds_case(), epi_year(col("sem_pri")))
    counts = delay_histogram(
        mature_cases(cases, period.snapshot, rules), year.alias("epi_year")
    )
    return (
        curves_with_national(counts, "epi_year", rules)
        .filter("epi_year IS NOT NULL")
        .groupBy("epi_year", "n_base")
        .agg(
            # A case with delay d is pending for d days, so the daily pending counts sum to the total delay.
            expr("sum(n_base - n_entered) / n_base AS mean_delay"),
            percentile_from_cumulative(50, "dias", "n_entered", "n_base")
            .cast("int")
            .alias("median_delay"),
            percentile_from_cumulative(90, "dias", "n_entered", "n_base")
            .cast("int")
            .alias("p90_delay"),
            expr("max(abs(f - f_national)) AS max_gap"),
        )
    )


def curve_as_of(
    cases: DataFrame,
    start_date: date,
    end_date: date | None,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the point-in-time delay curve for each month end (`as_of`) from `start_date` to `end_date`.

    A case stays in the curve's sample once it is both entered and mature. Cases are therefore counted
    once, in the month they become eligible, and only those counts are exploded across months.
    """
    eligible_month_end = last_day(
        greatest(rules.joins_base(), date_literal(start_date))
    )
    counts = (
        delay_histogram(
            cases_with_valid_delay(cases, rules), eligible_month_end.alias("since")
        )
        .withColumn("as_of", explode(month_ends(col("since"), end_date)))
        .groupBy("as_of", "delay")
        .agg(F.sum("n").alias("n"))
    )
    return cumulative_curves(counts, ["as_of"], rules).select(
        "as_of", "dias", "f", "n_base"
    )


def truncation_adjusted_curve(
    cases: DataFrame, snapshot: date | None, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the curve from all cohorts with the reverse-time product-limit estimator (Lagakos et al., 1988).

    A case is at risk on each day from its own delay to its cohort's horizon, so the risk set size is the
    cumulative count of delays minus the cumulative count of horizons already passed.
    """
    days = cases.sparkSession.range(rules.max_delay + 1).toDF("dias")
    cumulative_window = Window.orderBy("dias")
    at_risk = F.sum(col("n_events") - col("n_horizons")).over(cumulative_window) + col(
        "n_horizons"
    )
    factor = 1 - coalesce(try_divide("n_events", "n_at_risk"), lit(0))
    longer_delays_window = Window.orderBy(desc("dias")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        delays_and_horizons(cases_with_valid_delay(cases, rules), snapshot, rules=rules)
        .unionByName(days, allowMissingColumns=True)
        .groupBy("dias")
        .agg(*sum_columns("n_events", "n_horizons"))
        .select("dias", "n_events", at_risk.alias("n_at_risk"))
        .withColumn("f", coalesce(product(factor).over(longer_delays_window), lit(1.0)))
    )


def delays_and_horizons(
    valid_cases: DataFrame,
    snapshot: date | None,
    *keys: str,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Count, per `keys` and `dias`, the cases with that delay (n_events) and with that horizon (n_horizons).

    These two marginal counts are sufficient for estimation under right truncation.
    """
    margins = {
        "delay": {"dias": col("delay")},
        "horizon": {"dias": rules.horizon(snapshot)},
    }
    return (
        valid_cases.select(*keys, unpivot_rows("margin", margins))
        .groupBy(*keys, "dias")
        .agg(
            expr("count_if(margin = 'delay') AS n_events"),
            expr("count_if(margin = 'horizon') AS n_horizons"),
        )
    )


def notifier_timeliness(
    cases: DataFrame, population: DataFrame, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize care-seeking, data entry and total delays per notifying municipality, with exact percentiles."""
    stages = {
        "onset_to_notification": {"delay": datediff("notified", "onset")},
        "notification_to_entry": {"delay": datediff("entry", "notified")},
        "onset_to_entry": {"delay": col("delay")},
    }
    stage_delays = (
        with_delay(cases, "notified")
        .filter(rules.is_timed() & col("notified").between(col("onset"), col("entry")))
        .join(population.select("cod6"), col(NOTIFIER_COLUMN) == col("cod6"))
        .select("cod6", unpivot_rows("stage", stages))
    )
    stage_window = Window.partitionBy("cod6", "stage")
    return (
        delay_histogram(stage_delays, "cod6", "stage")
        .withColumns(
            {
                "running": F.sum("n").over(stage_window.orderBy("delay")),
                "n_rows": F.sum("n").over(stage_window),
            }
        )
        .groupBy("cod6", "stage", "n_rows")
        .agg(
            expr("sum(n * delay) / n_rows AS mean_days"),
            percentile_from_cumulative(50, "delay", "running", "n_rows").alias(
                "median_days"
            ),
            percentile_from_cumulative(90, "delay", "running", "n_rows").alias(
                "p90_days"
            ),
            expr("sum(IF(delay <= 7, n, 0)) / n_rows AS share_within_7"),
        )
    )


def entry_windows(
    cases: DataFrame,
    population: DataFrame,
    window_days: int = 7,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute entry counts and mean delay per notifying state over windows that slide by a day. Supports streaming."""
    # Use timestamp_ntz so every day is 24 hours long, regardless of the session time zone.
    window = F.window(
        col("entry").cast("timestamp_ntz"), f"{window_days} days", "1 day"
    )
    valid_delay = when(rules.is_timed(), col("delay"))
    return (
        with_delay(with_state(cases, population, NOTIFIER_COLUMN))
        .groupBy("uf", window)
        .agg(
            count("*").alias("n_entered"),
            count(valid_delay).alias("n_timed"),
            avg(valid_delay).alias("mean_delay"),
        )
        .select(
            "uf",
            _window_last_day(col("window")).alias("window_end"),
            "n_entered",
            "n_timed",
            "mean_delay",
        )
    )


def _window_last_day(window: Column) -> Column:
    return date_sub(window["end"].cast("date"), 1)
