"""Case counts and incidence by place of residence and epi week or year.

Cases are aggregated first. Grids, window functions and rankings then operate on places and weeks,
whose cardinality does not grow with case volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lag,
    row_number,
    try_divide,
    when,
)

from casewatch.functions.codes import (
    case_class,
    died_of_disease,
    is_confirmed,
    is_probable,
)
from casewatch.functions.epiweeks import epi_year, is_valid_week
from casewatch.functions.measures import (
    conditional_counts,
    percentile_from_cumulative,
    per_100k,
    sum_columns,
)
from casewatch.layout import LAB_CRITERION
from casewatch.operators.places import (
    RESIDENCE_COLUMN,
    distinct_members,
    distinct_states,
    with_state,
)
from casewatch.operators.timeline import StudyPeriod, with_dates


def study_cases(cases: DataFrame, period: StudyPeriod) -> DataFrame:
    """Filter cases to the study period and add epi_week and epi_year."""
    week = col("sem_pri")
    return cases.filter(period.holds_case()).withColumns(
        {"epi_week": week, "epi_year": epi_year(week)}
    )


def probable_cases(cases: DataFrame, period: StudyPeriod) -> DataFrame:
    """Return the non-discarded `study_cases`. Indicators count these because recent cases are still open."""
    return study_cases(cases, period).filter(is_probable())


def case_definition_counts(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Count notified and probable cases per state of residence and epi year, broken down by classification."""
    classification = col("case_class")
    has_lab_criterion = col("criterio").eqNullSafe(LAB_CRITERION)
    class_counts = conditional_counts(
        n_probable=is_probable(),
        n_lab_confirmed=is_confirmed() & has_lab_criterion,
        n_other_confirmed=is_confirmed() & ~has_lab_criterion,
        n_discarded=classification == "discarded",
        n_inconclusive=classification == "inconclusive",
        n_open=classification == "open",
        n_bad_code=classification == "other",
    )
    return (
        with_state(
            study_cases(cases, period), population, RESIDENCE_COLUMN, unknown="unknown"
        )
        .withColumn("case_class", case_class())
        .groupBy("uf", "epi_year")
        .agg(count("*").alias("n_notified"), *class_counts)
    )


def weekly_counts(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute counts, incidence and latest entry date per known municipality and valid week. Supports streaming."""
    return (
        with_dates(cases.filter(is_valid_week(col("sem_pri"))), "entry")
        .join(
            population.select("cod6", "populacao"), col(RESIDENCE_COLUMN) == col("cod6")
        )
        .groupBy("cod6", col("sem_pri").alias("epi_week"))
        .agg(
            count("*").alias("n_notified"),
            *conditional_counts(n_probable=is_probable(), n_confirmed=is_confirmed()),
            F.max("populacao").alias("populacao"),
            F.max("entry").alias("last_entry"),
        )
        .withColumn("incidence", per_100k("n_probable"))
        .select(
            "cod6",
            "epi_week",
            "n_notified",
            "n_probable",
            "n_confirmed",
            "incidence",
            "last_entry",
        )
    )


def weekly_incidence(
    cases: DataFrame, members: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Compute case counts, incidence and year-to-date incidence for every member municipality and study week."""
    counts = (
        study_cases(cases, period)
        .join(distinct_members(members), col(RESIDENCE_COLUMN) == col("cod6"))
        .groupBy("cod6", "epi_week")
        .agg(*conditional_counts(n_probable=is_probable(), n_confirmed=is_confirmed()))
    )
    ytd_window = Window.partitionBy("cod6", epi_year(col("epi_week"))).orderBy(
        "epi_week"
    )
    return (
        period.each_week(
            distinct_members(members, "nome").join(
                population.select("cod6", "populacao"), "cod6", "left"
            )
        )
        .join(counts, ["cod6", "epi_week"], "left")
        .fillna({"n_probable": 0, "n_confirmed": 0})
        .withColumn("n_so_far", F.sum("n_probable").over(ytd_window))
        .withColumns(
            {
                "incidence": per_100k("n_probable"),
                "cumulative_incidence": per_100k("n_so_far"),
            }
        )
        .select(
            "cod6",
            "epi_week",
            "nome",
            "n_probable",
            "n_confirmed",
            "incidence",
            "cumulative_incidence",
        )
    )


def municipal_years(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Count probable cases and deaths for every known municipality and study year, filling gaps with zero."""
    counts = (
        probable_cases(cases, period)
        .groupBy(col(RESIDENCE_COLUMN).alias("cod6"), "epi_year")
        .agg(count("*").alias("n_cases"), count_if(died_of_disease()).alias("n_deaths"))
    )
    grid = period.each_year(population.select("cod6", "nome", "uf", "populacao"))
    return grid.join(counts, ["cod6", "epi_year"], "left").fillna(
        {"n_cases": 0, "n_deaths": 0}
    )


def incidence_rollup(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Roll up yearly cases, deaths and incidence at the municipality, state and national levels."""
    level = (
        when(grouping("uf") == 1, "nation")
        .when(grouping("cod6") == 1, "state")
        .otherwise("municipality")
    )
    return (
        municipal_years(cases, population, period)
        .groupingSets(
            [["epi_year", "uf", "cod6"], ["epi_year", "uf"], ["epi_year"]],
            "epi_year",
            "uf",
            "cod6",
        )
        .agg(
            level.alias("area_level"), *sum_columns("populacao", "n_cases", "n_deaths")
        )
        .selectExpr(
            "area_level",
            "coalesce(cod6, uf, 'all') AS area",
            "epi_year",
            "populacao",
            "n_cases",
            "n_deaths",
        )
        .withColumn("incidence", per_100k("n_cases"))
    )


def top_incidence(
    cases: DataFrame, population: DataFrame, period: StudyPeriod, top_n: int = 10
) -> DataFrame:
    """Return the top municipalities by incidence per state and year. Break ties by most cases, then lowest code."""
    rank_window = Window.partitionBy("uf", "epi_year").orderBy(
        desc("incidence"), desc("n_cases"), "cod6"
    )
    return (
        municipal_years(cases, population, period)
        .filter("n_cases > 0 AND populacao > 0")
        .withColumn("incidence", per_100k("n_cases"))
        .withColumn("ranking", row_number().over(rank_window))
        .filter(col("ranking") <= top_n)
        .select("uf", "epi_year", "ranking", "cod6", "nome", "n_cases", "incidence")
    )


def state_weeks(
    cases: DataFrame,
    population: DataFrame,
    period: StudyPeriod,
    calendar: StudyPeriod | None = None,
) -> DataFrame:
    """Count probable cases for every state and week of `calendar` (default: `period`), filling gaps with zero."""
    counts = (
        with_state(probable_cases(cases, period), population, RESIDENCE_COLUMN)
        .groupBy("uf", "epi_week")
        .agg(count("*").alias("n_cases"))
    )
    grid = (calendar or period).each_week(distinct_states(population))
    return grid.join(counts, ["uf", "epi_week"], "left").fillna({"n_cases": 0})


def weekly_trend(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Compute weekly cases per state with a four-week moving average, four-week growth ratio and prior-year count."""
    # Week codes are YYYYWW integers, so the same week in consecutive years differs by exactly 100.
    state_window = Window.partitionBy("uf").orderBy("week_code")
    four_week_sum = when(
        col("week_index") >= 3, F.sum("n_cases").over(state_window.rowsBetween(-3, 0))
    )
    return (
        state_weeks(cases, population, period)
        .withColumn("week_code", col("epi_week").cast("int"))
        .withColumn("four_weeks", four_week_sum)
        .select(
            "uf",
            "epi_week",
            "n_cases",
            (col("four_weeks") / 4).alias("mean_4w"),
            try_divide("four_weeks", lag("four_weeks", 4).over(state_window)).alias(
                "growth_ratio"
            ),
            F.max("n_cases")
            .over(state_window.rangeBetween(-100, -100))
            .alias("n_last_year"),
        )
    )


def season_summary(
    cases: DataFrame, population: DataFrame, period: StudyPeriod
) -> DataFrame:
    """Summarize probable cases per state of residence and epi year.

    Reports total cases, the number of affected municipalities, the peak, and the weeks in which
    cumulative cases reached 10%, 50% and 90% of the total.
    """
    keys = ["uf", "epi_year"]
    season_window = Window.partitionBy(*keys)
    percentiles = {"start_week": 10, "middle_week": 50, "end_week": 90}
    return (
        with_state(probable_cases(cases, period), population, RESIDENCE_COLUMN)
        .groupingSets(
            [[*keys, "epi_week"], [*keys, RESIDENCE_COLUMN]],
            *keys,
            "epi_week",
            RESIDENCE_COLUMN,
        )
        .agg(
            when(grouping("epi_week") == 0, count("*")).otherwise(0).alias("n_in_week")
        )
        .withColumn(
            "running", F.sum("n_in_week").over(season_window.orderBy("epi_week"))
        )
        .withColumn("n_cases", F.sum("n_in_week").over(season_window))
        .groupBy(*keys, "n_cases")
        .agg(
            count(RESIDENCE_COLUMN).alias("n_municipalities"),
            expr("min_by(epi_week, (-n_in_week, epi_week)) AS peak_week"),
            F.max("n_in_week").alias("peak_cases"),
            *(
                percentile_from_cumulative(pct, "epi_week", "running", "n_cases").alias(
                    name
                )
                for name, pct in percentiles.items()
            ),
        )
    )
