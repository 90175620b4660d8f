"""Counts, rates and unit conversions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count_if, expr, when

BYTES_PER_MEBIBYTE = 1024 * 1024


def conditional_counts(**conditions: Column) -> list[Column]:
    """Return one `count_if` aggregate per condition, aliased to its keyword."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return one sum aggregate per column, aliased to the column name, with null sums coalesced to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def per_100k(cases_col: str, population_col: str = "populacao") -> Column:
    """Return cases per 100,000 population, or null unless the population is positive."""
    return when(
        col(population_col) > 0, col(cases_col) * 100_000.0 / col(population_col)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to one decimal place.

    Uses decimal division because floating point cannot represent a tie such as 0.15 exactly.
    """
    percentage = (numerator * 100).cast("decimal(18,0)") / denominator.cast(
        "decimal(18,0)"
    )
    return bround(percentage, 1).cast("double")


def mebibytes(n_bytes: Column) -> Column:
    """Convert bytes to MiB, rounded to one decimal place."""
    return bround(n_bytes / BYTES_PER_MEBIBYTE, 1)


def percentile_from_cumulative(
    percentile: int, value_col: str, cumulative_col: str, total_col: str
) -> Column:
    """Return an aggregate for the smallest value whose cumulative count reaches `percentile` percent of the total."""
    return F.min(
        when(col(cumulative_col) * 100 >= col(total_col) * percentile, col(value_col))
    )
