"""Short-term forecasts of weekly case counts by state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p

from casewatch.functions.epiweeks import epi_year_start, week_number
from casewatch.models.fitting import fit_regression, seasonal_features
from casewatch.operators.incidence import state_weeks
from casewatch.operators.timeline import StudyPeriod
from casewatch.workspace import materialize

# Window sizes, in weeks, of the rolling case count features. Each window ends at the latest known week.
SPANS = (1, 2, 4, 8, 16)


def forecast_year(
    cases: DataFrame,
    population: DataFrame,
    period: StudyPeriod,
    year: int,
    lead: int = 2,
) -> DataFrame:
    """Forecast each week of an epi year `lead` weeks ahead, alongside the actual count and a naive baseline.

    A single Poisson regression is pooled across states. Its features are a state's lagged rolling counts,
    its cumulative share of national cases, seasonality, and interactions that let the effect of a recent
    rise vary by season. It is trained only on weeks that were known when the year's first forecast was due.
    """
    calendar = StudyPeriod(
        epi_year_start(year + 1) - timedelta(days=1), period.first_year
    )
    state_window = Window.partitionBy("uf").orderBy("week_index")

    def sum_known_cases(start_offset: int) -> Column:
        return coalesce(
            F.sum("n_cases").over(state_window.rowsBetween(start_offset, -lead)), lit(0)
        )

    weekly_df = materialize(
        state_weeks(cases, population, period, calendar)
        .withColumns(
            {f"latest_{span}": sum_known_cases(1 - lead - span) for span in SPANS}
        )
        .withColumns(
            {
                "so_far": sum_known_cases(Window.unboundedPreceding),
                "week_no": week_number(col("epi_week")),
            }
        )
        .withColumn(
            "log_share",
            log1p("so_far")
            - log1p(F.sum("so_far").over(Window.partitionBy("week_index"))),
        )
    )
    fourier_terms = seasonal_features("week_no", harmonics=3)
    features = [
        *(f"log1p(latest_{span})" for span in SPANS),
        "log_share",
        *fourier_terms,
        *(
            f"{term} * (log1p(latest_{span}) - log_share)"
            for term in fourier_terms[:2]
            for span in (2, 8)
        ),
    ]
    training_df = weekly_df.filter(
        col("week_index").between(lead + 4, calendar.weeks.index(f"{year}01") - lead)
    )
    mean = fit_regression(
        training_df.selectExpr("*", "n_cases AS label", "1 AS weight"),
        features,
        "poisson",
    )
    # The median minimizes absolute error, and the Poisson median is approximately floor(mean + 1/3).
    median = col("latest_1") if mean is None else floor(mean + 1 / 3)
    return weekly_df.filter(col("epi_week").startswith(str(year))).select(
        "uf",
        "epi_week",
        col("n_cases").alias("n_actual"),
        col("latest_1").alias("n_naive"),
        median.cast("double").alias("forecast"),
    )
