"""A cube of regional counts by location, period, case class, sex and age, used instead of the full extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from casewatch import folders
from casewatch.columns import unpivot_rows, require_columns, with_optional_columns
from casewatch.functions import codes
from casewatch.functions.epiweeks import is_valid_week, extract_year_text
from casewatch.functions.measures import conditional_counts, sum_columns
from casewatch.functions.text import crosses_municipalities, string_array
from casewatch.layout import LISTED_COLUMNS
from casewatch.operators.places import NOTIFIER_COLUMN, RESIDENCE_COLUMN, regional_cases
from casewatch.plans.publish import validate_extract
from casewatch.sources.stored_tables import rebalance_by, read_table, write_table
from casewatch.workspace import materialize

ALL = "all"

_DIMENSIONS = ("place_role", "area", "period", "case_class", "sex", "age_band")
_COUNTS = ("n_cases", "n_hospitalized", "n_deaths", "n_cross")
_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _DIMENSIONS),
        *(f"{name} bigint" for name in _COUNTS),
    ]
)


def publish_cube(cases: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Replace the cube in `folder` and return it. Nothing is written if there are no regional cases.

    A case is counted under each role in which its municipality is a member, and roles are never summed together.
    Every other dimension has an 'all' rollup. A period is an epi week, an epi year or 'unknown'.

    Writes alternate between two subfolders. `current.txt` points to the active one and is updated after each write.
    """
    spark = cases.sparkSession
    cells = _roll_up(
        validate_extract(materialize(_aggregate_base_cells(cases, members)))
    )
    with folders.next_version(spark, folder) as target:
        write_table(
            rebalance_by(cells, "place_role", "area"), target, ["place_role", "area"]
        )
    return read_cube(spark, folder)


def read_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current cube. Filters on place_role and area benefit from partition pruning."""
    return read_table(spark, folders.get_current_version_path(spark, folder), _SCHEMA)


def _aggregate_base_cells(cases: DataFrame, members: DataFrame) -> DataFrame:
    require_columns(cases)
    roles = {
        "notifier": {"area": when(col("notified_inside"), col(NOTIFIER_COLUMN))},
        "residence": {"area": when(col("lives_inside"), col(RESIDENCE_COLUMN))},
    }
    counts = conditional_counts(
        n_hospitalized=codes.is_yes("hospitaliz"),
        n_deaths=codes.died_of_disease(),
        n_cross=crosses_municipalities(col(NOTIFIER_COLUMN), col(RESIDENCE_COLUMN)),
    )
    return (
        regional_cases(with_optional_columns(cases, LISTED_COLUMNS), members)
        .select("*", unpivot_rows("place_role", roles))
        .filter("area IS NOT NULL")
        .groupBy(
            "place_role",
            "area",
            when(is_valid_week(col("sem_pri")), col("sem_pri")).alias("period"),
            codes.case_class().alias("case_class"),
            coalesce(codes.sex(), lit("unknown")).alias("sex"),
            codes.age_decade(codes.age_years()).alias("age_band"),
        )
        .agg(count("*").alias("n_cases"), *counts)
        .withColumn("age_band", codes.age_band(col("age_band")))
    )


def _roll_up(cells: DataFrame) -> DataFrame:
    """Roll up each base cell into at most 48 cube cells. Exploding aggregates rather than cases bounds the cost."""
    week = col("period")
    known_periods = array(week, extract_year_text(week), lit(ALL))
    periods = when(week.isNull(), string_array(["unknown", ALL])).otherwise(
        known_periods
    )
    cells = (
        cells.withColumn("period", explode(periods))
        .groupBy(*_DIMENSIONS)
        .agg(*sum_columns(*_COUNTS))
    )
    for dimension in ("area", "case_class", "sex", "age_band"):
        cells = cells.withColumn(dimension, explode(array(dimension, lit(ALL))))
    return cells.groupBy(*_DIMENSIONS).agg(*sum_columns(*_COUNTS))
