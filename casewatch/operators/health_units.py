"""Activity metrics for notifying health units. Unit cardinality grows with the cases, so units are never collected."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
)

from casewatch.functions.dates import date_literal
from casewatch.functions.epiweeks import extract_year_text
from casewatch.functions.text import present
from casewatch.operators.places import NOTIFIER_COLUMN, with_state
from casewatch.operators.timeline import StudyPeriod, with_dates

UNIT_COLUMN = "id_unidade"


def reporting_gaps(cases: DataFrame, snapshot: date | None) -> DataFrame:
    """Compute each unit's active day count, longest gap between active days, and days since its last notification."""
    next_active_day = lead("notified").over(
        Window.partitionBy(UNIT_COLUMN).orderBy("notified")
    )
    return (
        with_dates(_filter_has_unit(cases), "notified")
        .filter(col("notified") <= date_literal(snapshot))
        .select(UNIT_COLUMN, "notified")
        .distinct()
        .withColumn("gap", datediff(next_active_day, "notified"))
        .groupBy(UNIT_COLUMN)
        .agg(
            count("*").alias("n_active_days"),
            F.max("gap").alias("longest_gap_days"),
            expr(
                "min_by(notified, (-gap, notified)) FILTER (WHERE gap IS NOT NULL) AS gap_start"
            ),
            datediff(date_literal(snapshot), F.max("notified")).alias("days_silent"),
        )
    )


def entry_delay_quantiles(cases: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of days from notification to entry, per unit and nationally, with rank error up to 1/`accuracy`."""
    percentiles = (50, 90, 99)
    delay_percentiles = percentile_approx(
        datediff("entry", "notified"), [p / 100 for p in percentiles], accuracy
    )
    return (
        with_dates(_filter_has_unit(cases), "notified", "entry")
        .filter("entry >= notified")
        .rollup(UNIT_COLUMN)
        .agg(count("*").alias("n_rows"), delay_percentiles.alias("waits"))
        .selectExpr(
            f"IF({UNIT_COLUMN} IS NULL, 'nation', 'unit') AS area_level",
            f"coalesce({UNIT_COLUMN}, 'all') AS {UNIT_COLUMN}",
            "n_rows",
            *(f"waits[{index}] AS p{p}" for index, p in enumerate(percentiles)),
        )
    )


def reporting_units(
    cases: DataFrame, population: DataFrame, period: StudyPeriod, precision: int = 14
) -> DataFrame:
    """Estimate the distinct unit count per notifying state by week, by epi year and overall ('all').

    Weekly HyperLogLog sketches are merged into the longer time spans. With 2^14 buckets the standard
    error is 0.8%.
    """
    time_spans = array("sem_pri", extract_year_text(col("sem_pri")), lit("all"))
    return (
        with_state(
            _filter_has_unit(cases).filter(period.holds_case()),
            population,
            NOTIFIER_COLUMN,
        )
        .groupBy("uf", "sem_pri")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(UNIT_COLUMN, precision).alias("units"),
        )
        .withColumn("time_span", explode(time_spans))
        .groupBy("uf", "time_span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("units")).alias("n_units"),
        )
    )


def _filter_has_unit(cases: DataFrame) -> DataFrame:
    return cases.filter(present(UNIT_COLUMN).isNotNull())
