"""Weekly nowcasts with prediction intervals, based on each state's reporting delay distribution.

The latest week is so incomplete that scaling up its count alone gives a very noisy estimate. Each week's level
is therefore a precision-weighted average of its own scaled count and the level of the preceding weeks. The
number of unreported cases is modelled as gamma distributed around its expected value.
"""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from casewatch.functions.dates import date_literal
from casewatch.functions.measures import sum_columns
from casewatch.operators.delay import (
    DEFAULT_RULES,
    CurveRules,
    delay_histogram,
    cases_with_valid_delay,
)
from casewatch.operators.places import NOTIFIER_COLUMN, distinct_states, with_state
from casewatch.operators.timeline import cohort_age
from casewatch.operators.timeliness import curves_with_national
from casewatch.workspace import materialize

# Delay curves are estimated from all mature cohorts, with weights that decay by cohort age at this half-life.
HALF_LIFE_DAYS = 365
# Pseudo-count used to shrink each state's curve towards the national curve.
PRIOR_CASES = 20
# Number of preceding weeks in the prior for a week's level, and their per-week discount factor.
WARMUP_WEEKS = 3
DISCOUNT = 0.3
# Relative standard deviations: a week's level vs. the preceding weeks, and current vs. historical reporting speed.
LEVEL_DRIFT = 0.35
PACE_DRIFT = 0.2


def nowcast_with_intervals(
    cases: DataFrame,
    population: DataFrame,
    cut_off: date,
    n_weeks: int = 8,
    coverage: float = 0.9,
    rules: CurveRules = DEFAULT_RULES,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return known and final counts, a nowcast and its interval per notifying state and week up to `cut_off`.

    Cases entered after the cut-off are included only in n_final.
    """
    eligible_cases = cases.filter(col("dt_sin_pri") <= cut_off.isoformat())
    valid_cases = cases_with_valid_delay(
        with_state(eligible_cases, population, NOTIFIER_COLUMN), rules
    )
    cohorts = materialize(
        delay_histogram(valid_cases, "uf", cohort_age(cut_off).alias("age"))
    )
    reported_df = cohorts.filter("delay <= age")
    counts = (
        cohorts.selectExpr(
            "uf",
            "int(age div 7) AS weeks_back",
            "IF(delay <= age, n, 0) AS n_known",
            "n AS n_final",
        )
        .groupBy("uf", "weeks_back")
        .agg(*sum_columns("n_known", "n_final"))
    )
    weekly_df = (
        distinct_states(population)
        .withColumn(
            "weeks_back", explode(sequence(lit(0), lit(n_weeks + WARMUP_WEEKS - 1)))
        )
        .join(counts, ["uf", "weeks_back"], "left")
        .join(
            _weekly_completeness(reported_df, rules, half_life_days),
            ["uf", "weeks_back"],
            "left",
        )
        .join(_estimate_dispersion(reported_df), "uf", "left")
        .fillna({"n_known": 0, "n_final": 0, "share": 1.0, "dispersion": 1.0})
    )
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    unreported_upper = greatest("unreported", _unreported_quantile(z))
    return (
        _with_unreported(weekly_df)
        .filter(col("weeks_back") < n_weeks)
        .select(
            "uf",
            date_sub(date_literal(cut_off), 7 * col("weeks_back") + 6).alias(
                "week_start"
            ),
            "n_known",
            "n_final",
            (col("n_known") + col("unreported")).alias("estimate"),
            (col("n_known") + floor(_unreported_quantile(-z)))
            .cast("double")
            .alias("band_low"),
            (col("n_known") + ceil(unreported_upper)).cast("double").alias("band_high"),
        )
    )


def _weekly_completeness(
    reported_df: DataFrame, rules: CurveRules, half_life_days: float
) -> DataFrame:
    """Estimate reporting completeness (`share`) for each state and `weeks_back`."""
    weighted_n = col("n") * F.pow(
        lit(0.5), (col("age") - rules.maturity) / half_life_days
    )
    mature_df = (
        reported_df.filter(col("age") >= rules.maturity)
        .groupBy("uf", "delay")
        .agg(F.sum(weighted_n).alias("n"))
    )
    return (
        curves_with_national(mature_df, "uf", rules)
        .groupBy("uf", expr("int(dias div 7) AS weeks_back"))
        .agg(
            expr(
                f"avg((n_entered + {PRIOR_CASES} * f_national) / (n_base + {PRIOR_CASES})) AS share"
            )
        )
    )


def _estimate_dispersion(reported_df: DataFrame) -> DataFrame:
    """Estimate each state's overdispersion relative to Poisson from count differences between adjacent onset days."""
    return (
        reported_df.groupBy("uf", expr("age div 2"))
        .agg(expr("pow(sum(IF(age % 2 = 0, n, -n)), 2) / sum(n) AS contrast"))
        .groupBy("uf")
        .agg(expr("greatest(avg(contrast), 1) AS dispersion"))
    )


def _with_unreported(weekly_df: DataFrame) -> DataFrame:
    """Add the expected number of `unreported` cases and its relative variance, `spread`."""
    lookback_window = (
        Window.partitionBy("uf").orderBy("weeks_back").rowsBetween(1, WARMUP_WEEKS)
    )
    weight = F.pow(lit(DISCOUNT), "weeks_back")
    share = col("share")
    dispersion = col("dispersion")
    lookback_cases = (
        F.sum(col("n_known") * weight).over(lookback_window) / (weight * DISCOUNT) + 0.5
    )
    lookback_share = F.sum(share * weight).over(lookback_window) / (weight * DISCOUNT)
    prior_df = weekly_df.withColumns(
        {
            "prior": coalesce(
                try_divide(lookback_cases, lookback_share), lookback_cases
            ),
            "prior_precision": 1 / (dispersion / lookback_cases + LEVEL_DRIFT**2),
        }
    )
    prior = col("prior")
    prior_precision = col("prior_precision")
    precision_per_case = 1 / (
        dispersion + prior * share * (PACE_DRIFT * (1 - share)) ** 2
    )
    precision = prior_precision + precision_per_case * prior * share
    level = prior * (prior_precision + precision_per_case * col("n_known")) / precision
    return prior_df.withColumn("unreported", level * (1 - share)).withColumn(
        "spread", 1 / precision + PACE_DRIFT**2 + try_divide(dispersion, "unreported")
    )


def _unreported_quantile(z: float) -> Column:
    """Return the gamma quantile of unreported cases for a z-score, using the Wilson-Hilferty approximation."""
    cube_root = 1 - col("spread") / 9 + z * sqrt("spread") / 3
    return col("unreported") * greatest(cube_root, lit(0.0)) ** 3
