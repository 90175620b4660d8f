"""Make the regional extract k-anonymous (Sweeney 2002) by progressively generalizing location, time, age and sex.

Cases are aggregated once by their finest-grained quasi-identifiers. Generalization levels are assigned on this
aggregate, whose size depends on the member municipalities and the calendar, and then joined back to the cases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from casewatch.functions import codes
from casewatch.functions.epiweeks import is_valid_week, extract_year_text
from casewatch.layout import COMORBIDITIES, SYMPTOMS
from casewatch.operators.extract import EXTRACT_COLUMNS
from casewatch.operators.places import RESIDENCE_COLUMN
from casewatch.workspace import broadcast_if_small

MIN_GROUP_SIZE = 5
QUASI_IDENTIFIERS = ("area", "period", "age_band", "sex")
# Extract columns that are released unchanged.
CLINICAL_COLUMNS = (
    "classi_fin",
    "criterio",
    "evolucao",
    "hospitaliz",
    *SYMPTOMS,
    *COMORBIDITIES,
)
# Quasi-identifiers at each level, as SQL expressions over the finest-grained values.
GENERALIZATION_LEVELS = (
    ("home", "week", "age", "sex"),
    ("home", "year", "age", "sex"),
    ("state", "year", "age", "sex"),
    ("state", "year", "'all'", "'all'"),
)


def build_generalization_map(
    extract: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Map each `finest` quasi-identifier combination to its n_rows and its released level and values (`shared`).

    At each level, rows not yet released are grouped by that level's quasi-identifiers, and a group is released if it
    has at least `min_group_size` distinct rows. Duplicate rows add no anonymity, so they count once. `shared` is null
    for combinations that remain after the last level, which are suppressed.
    """
    if min_group_size < 1:
        raise ValueError("A group must have at least one case.")
    counts = count("*").alias("n_rows"), count_distinct(array(*EXTRACT_COLUMNS)).alias(
        "n_cases"
    )
    groups_df = extract.groupBy(_finest_labels()).agg(*counts).select("*", "finest.*")
    released = lit(None)
    for level, expressions in enumerate(GENERALIZATION_LEVELS):
        group_keys = [expr(expression) for expression in expressions]
        group_size = F.sum(when(released.isNull(), col("n_cases"))).over(
            Window.partitionBy(*group_keys)
        )
        aliased_keys = (
            key.alias(name) for key, name in zip(group_keys, QUASI_IDENTIFIERS)
        )
        generalized = struct(lit(level).alias("coarse_level"), *aliased_keys)
        groups_df = groups_df.withColumn(
            "shared",
            coalesce(released, when(group_size >= min_group_size, generalized)),
        )
        released = col("shared")
    return groups_df.select("finest", "n_rows", "shared")


def anonymize_cases(extract: DataFrame, generalization_map: DataFrame) -> DataFrame:
    """Apply a materialized `build_generalization_map` result, dropping suppressed rows and keeping duplicates.

    Returns coarse_level, the `QUASI_IDENTIFIERS` and the clinical columns.
    """
    lookup = broadcast_if_small(
        generalization_map.select("finest", "shared").filter("shared IS NOT NULL")
    )
    keyed_df = extract.select(_finest_labels(), *CLINICAL_COLUMNS)
    return keyed_df.join(lookup, "finest").select("shared.*", *CLINICAL_COLUMNS)


def _finest_labels() -> Column:
    week = when(is_valid_week(col("sem_pri")), col("sem_pri"))
    state = col("mun_resi_uf")
    quasi_identifiers = {
        "home": when(state.isNotNull(), col(RESIDENCE_COLUMN)).otherwise("other"),
        "state": coalesce(state, lit("other")),
        "week": coalesce(week, lit("unknown")),
        "year": coalesce(extract_year_text(week), lit("unknown")),
        "age": codes.age_band(codes.age_decade(codes.age_years())),
        "sex": coalesce(codes.sex(), lit("unknown")),
    }
    return struct(
        *(column.alias(name) for name, column in quasi_identifiers.items())
    ).alias("finest")
