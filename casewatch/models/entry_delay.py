"""Predict the typical data entry delay of a case from its notifying location and onset month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, log1p, month, substring

from casewatch.functions.dates import date_literal
from casewatch.functions.text import normalize_code
from casewatch.operators.delay import (
    DEFAULT_RULES,
    CurveRules,
    delay_histogram,
    mature_cases,
)
from casewatch.operators.places import NOTIFIER_COLUMN
from casewatch.workspace import broadcast_if_small, materialize

# Shrinkage strength: the case count at which a location's or month's own mean gets half the weight.
PRIOR_CASES = 20


def predict_delays(
    cases: DataFrame,
    snapshot: date | None,
    from_onset: date,
    rules: CurveRules = DEFAULT_RULES,
) -> DataFrame:
    """Return actual and predicted delays for mature cases from `from_onset` onward, training on earlier cases.

    On the log scale, a prediction is the national median plus effects for the notifying state, the
    municipality and the onset month. Each effect is fitted to the residuals of the previous ones and
    shrunk towards zero, so a small or unseen municipality falls back to its state's estimate.
    """
    municipality = coalesce(normalize_code(col(NOTIFIER_COLUMN)), lit(""))
    factors = {
        "state": substring(municipality, 1, 2),
        "municipality": municipality,
        "month": month("onset"),
    }
    features_df = mature_cases(cases, snapshot, rules).withColumns(factors)
    is_scored = col("onset") >= date_literal(from_onset)

    histogram = materialize(delay_histogram(features_df.filter(~is_scored), *factors))
    median, mean_log = histogram.selectExpr(
        "percentile(delay, 0.5, n)", "sum(n * log1p(delay)) / sum(n)"
    ).first()
    histogram = histogram.withColumn("residual", log1p("delay") - (mean_log or 0.0))
    scored_df = features_df.filter(is_scored).withColumn(
        "log_days", log1p(lit(median or 0.0))
    )
    for factor in factors:
        shrunk_mean = expr(f"sum(n * residual) / (sum(n) + {PRIOR_CASES}) AS effect")
        effects = broadcast_if_small(
            materialize(histogram.groupBy(factor).agg(shrunk_mean))
        )
        histogram = (
            histogram.join(effects, factor)
            .withColumn("residual", expr("residual - effect"))
            .drop("effect")
        )
        scored_df = scored_df.join(effects, factor, "left")
        scored_df = scored_df.withColumn(
            "log_days", expr("log_days + coalesce(effect, 0)")
        ).drop("effect")
    return scored_df.selectExpr(
        NOTIFIER_COLUMN,
        "onset AS onset_date",
        "delay AS delay_days",
        f"least(greatest(expm1(log_days), 0), {rules.max_delay}) AS predicted_days",
    )
