"""The reporting-delay curve F(d): the share of cases entered within d days of symptom onset.

Cases are pre-aggregated to daily counts within each task, so shuffle size depends on the date range.
Window functions run over days or yearly files, never over individual cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)

from casewatch.columns import unpivot_rows
from casewatch.functions.dates import date_literal, format_iso_date
from casewatch.functions.measures import conditional_counts, percent
from casewatch.operators.timeline import StudyPeriod, cohort_age, with_delay
from casewatch.workspace import materialize

CHECKPOINT_DAYS = (7, 14, 21, 28, 42)
CURVE_SCHEMA = "dias bigint, f double, n_base bigint, snapshot string"


@dataclass(frozen=True)
class CurveRules:
    """Inclusion criteria for the curve's base, the cases used to estimate it.

    Cohorts younger than `maturity` days are excluded because their late-arriving cases are still
    missing. Delays outside 0 to `max_delay` are dropped, not clamped. A base below `min_base` is unstable.
    """

    maturity: int = 120
    max_delay: int = 200
    min_base: int = 1000

    def __post_init__(self) -> None:
        if min(self.maturity, self.max_delay) < 0:
            raise ValueError("The maturity and the longest delay cannot be negative.")

    def is_timed(self) -> Column:
        """Check whether a row from `with_delay` has a delay in the valid range."""
        return col("delay").between(0, self.max_delay)

    def is_mature(self, snapshot: date | None) -> Column:
        """Check whether a row from `with_delay` has a valid delay and belongs to a mature cohort."""
        return self.is_timed() & (cohort_age(snapshot) >= self.maturity)

    def joins_base(self) -> Column:
        """Return the first date on which a row with a valid delay is both entered and mature."""
        return greatest("entry", date_add("onset", self.maturity))

    def horizon(self, snapshot: date | None) -> Column:
        """Return the maximum valid delay observable for a row's cohort as of the snapshot."""
        return least(cohort_age(snapshot), lit(self.max_delay))


DEFAULT_RULES = CurveRules()


def cases_with_valid_delay(
    cases: DataFrame, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Return cases with a valid delay, adding the onset, entry and delay columns."""
    return with_delay(cases).filter(rules.is_timed())


def mature_cases(
    cases: DataFrame, snapshot: date | None, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Return cases with a valid delay whose cohort is mature as of the snapshot."""
    return with_delay(cases).filter(rules.is_mature(snapshot))


def delay_histogram(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count `n` grouped by `keys` and delay."""
    return df.groupBy(*keys, "delay").agg(count("*").alias("n"))


def cumulative_curves(
    histogram: DataFrame, keys: Sequence[str] = (), rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Convert a `delay_histogram` to dense cumulative curves: keys, dias, n_entered, n_base and f per day of delay."""
    cumulative_window = Window.partitionBy(*keys).orderBy("dias")
    return (
        histogram.groupBy(*keys)
        .agg(
            expr("map_from_entries(collect_list((bigint(delay), n))) AS by_day"),
            F.sum("n").alias("n_base"),
        )
        .filter("n_base > 0")
        .withColumn("dias", expr(f"explode(sequence(0L, {rules.max_delay}L))"))
        .withColumn(
            "n_entered",
            F.sum(expr("coalesce(by_day[dias], 0)")).over(cumulative_window),
        )
        .selectExpr(*keys, "dias", "n_entered", "n_base", "n_entered / n_base AS f")
    )


def delay_curve(
    cases: DataFrame, snapshot: date | None = None, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the published curve: dias, f, n_base and snapshot. The result is empty if no case is mature.

    The snapshot defaults to the latest entry date, computed in the same pass over the cases.
    """
    return delay_curve_from_cohorts(cohort_counts(cases, rules=rules), rules, snapshot)


def cohort_counts(
    cases: DataFrame, *keys: str, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate cases to `n` and last_entry by `keys`, onset and delay, which is enough to build any later curve.

    Rows without a valid delay are grouped into one null cohort, since they can still advance the snapshot.
    Output size depends on the date range, not the case count. Supports streaming DataFrames.
    """
    cohort_columns = [
        when(rules.is_timed(), col(name)).alias(name) for name in ("onset", "delay")
    ]
    return (
        with_delay(cases)
        .groupBy(*keys, *cohort_columns)
        .agg(count("*").alias("n"), F.max("entry").alias("last_entry"))
    )


def delay_curve_from_cohorts(
    cohorts: DataFrame, rules: CurveRules = DEFAULT_RULES, snapshot: date | None = None
) -> DataFrame:
    """Compute the `delay_curve` from the output of `cohort_counts`."""
    curve = _mature_cohort_curve(cohorts, rules, snapshot)
    return curve.select(
        "dias", "f", "n_base", format_iso_date(col("snapshot")).alias("snapshot")
    )


class DelayHistory:
    """The snapshot, study period and delay curve of a case table, computed from a single scan."""

    def __init__(self, cases: DataFrame, rules: CurveRules = DEFAULT_RULES):
        self.rules = rules
        self._cohorts = materialize(cohort_counts(cases, rules=rules))

    @cached_property
    def snapshot(self) -> date | None:
        """The latest entry date."""
        return self._cohorts.agg(F.max("last_entry")).first()[0]

    @cached_property
    def period(self) -> StudyPeriod:
        """The epi weeks up to the snapshot."""
        return StudyPeriod(self.snapshot)

    def share_by_age(self) -> DataFrame:
        """Return `f`, the share of a cohort entered by each age_days. The rules determine the output size."""
        mature_cohorts = self._cohorts.filter(self.rules.is_mature(self.snapshot))
        histogram = mature_cohorts.groupBy("delay").agg(F.sum("n").alias("n"))
        return cumulative_curves(histogram, rules=self.rules).selectExpr(
            "int(dias) AS age_days", "f"
        )


def completeness_at_checkpoints(
    cases: DataFrame,
    snapshot: date | None = None,
    days: Sequence[int] = CHECKPOINT_DAYS,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the percentage of mature cases entered within each delay in `days`."""
    curve = _mature_cohort_curve(cohort_counts(cases, rules=rules), rules, snapshot)
    pct_entered = percent(col("n_entered"), col("n_base"))
    return curve.filter(col("dias").isin(*days)).select(
        "dias", "n_entered", "n_base", pct_entered.alias("pct")
    )


def base_funnel(
    cases: DataFrame, snapshot: date | None, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Count each yearly file's rows in the curve's base and its exclusions by reason, and check the total base size."""
    file_counts = (
        with_delay(cases)
        .groupBy("src_file")
        .agg(
            count("*").alias("n_rows"),
            *conditional_counts(
                n_undated=col("delay").isNull(),
                n_negative=col("delay") < 0,
                n_too_long=col("delay") > rules.max_delay,
                n_immature=rules.is_timed() & (cohort_age(snapshot) < rules.maturity),
                n_mature=rules.is_mature(snapshot),
            ),
        )
    )
    n_base = F.sum("n_mature").over(Window.partitionBy())
    status = (
        when(n_base == 0, "none").when(n_base < rules.min_base, "small").otherwise("ok")
    )
    return file_counts.withColumns(
        {"snapshot": date_literal(snapshot), "base_status": status}
    )


def snapshot_candidates(
    cases: DataFrame, rules: CurveRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each entry date as a snapshot: its entry count, days since the previous entry date, and base size.

    A single mistyped future entry date makes immature cohorts look mature. It appears here as a final date
    with few entries, a long gap and a jump in n_base. The window runs over calendar days.
    """
    inclusion_date = when(rules.is_timed(), rules.joins_base())
    events = unpivot_rows(
        "event", {"entered": {"day": col("entry")}, "matured": {"day": inclusion_date}}
    )
    day_window = Window.orderBy("day")
    return (
        with_delay(cases)
        .select(events)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count_if(event = 'entered') AS n_entered"),
            expr("count_if(event = 'matured') AS n_matured"),
        )
        .withColumn("n_base", F.sum("n_matured").over(day_window))
        .filter("n_entered > 0")
        .withColumn("gap_days", datediff("day", lag("day").over(day_window)))
        .selectExpr("day AS entry_date", "n_entered", "gap_days", "n_base")
    )


def _mature_cohort_curve(
    cohorts: DataFrame, rules: CurveRules, snapshot: date | None
) -> DataFrame:
    """Return the cumulative curve of mature cohorts with its snapshot. The snapshot window has one row per onset day."""
    snapshot_expr = (
        date_literal(snapshot)
        if snapshot
        else F.max("last_entry").over(Window.partitionBy())
    )
    histogram = (
        cohorts.groupBy("onset", "delay")
        .agg(expr("sum(n) AS n"), expr("max(last_entry) AS last_entry"))
        .groupBy("onset")
        .agg(
            expr("collect_list((delay, n)) AS delays"),
            expr("max(last_entry) AS last_entry"),
        )
        .withColumn("snapshot", snapshot_expr)
        .filter(f"datediff(snapshot, onset) >= {rules.maturity}")
        .selectExpr("snapshot", "inline(delays)")
        .groupBy("snapshot", "delay")
        .agg(expr("sum(n) AS n"))
    )
    return cumulative_curves(histogram, ["snapshot"], rules)
