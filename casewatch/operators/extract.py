"""Regional extracts: the cases notified in or resident in a region, labelled for its dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    expr,
    spark_partition_id,
    when,
)

from casewatch.columns import (
    blank_missing,
    unpivot_rows,
    require_columns,
    with_optional_columns,
)
from casewatch.functions.epiweeks import extract_week_text, extract_year_text
from casewatch.functions.measures import sum_columns
from casewatch.functions.text import crosses_municipalities
from casewatch.layout import LISTED_COLUMNS
from casewatch.operators.places import (
    NOTIFIER_COLUMN,
    RESIDENCE_COLUMN,
    distinct_members,
    regional_cases,
)
from casewatch.workspace import prepare_lookup

LABEL_COLUMNS = (
    "ano_epi",
    "se",
    "mun_notif_nome",
    "mun_resi_nome",
    "mun_resi_uf",
    "fora_do_mun",
)
EXTRACT_COLUMNS = LISTED_COLUMNS + LABEL_COLUMNS


def regional_extract(
    cases: DataFrame, members: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the region's cases with the `keep` columns and `EXTRACT_COLUMNS`. Supports streaming DataFrames.

    Municipality codes must match exactly, and no date or classification filter is applied. The epi year
    comes from the supplied onset week, because the notification year would misassign cases around New Year.
    """
    require_columns(cases)
    municipality_lookup = prepare_lookup(distinct_members(members, "nome", "uf"))
    notifier_lookup = municipality_lookup.toDF(
        "notifier", "mun_notif_nome", "mun_notif_uf"
    )
    residence_lookup = municipality_lookup.toDF(
        "residence", "mun_resi_nome", "mun_resi_uf"
    )
    label_exprs = {
        "ano_epi": extract_year_text(col("sem_pri")),
        "se": extract_week_text(col("sem_pri")),
        "fora_do_mun": when(
            crosses_municipalities(col(NOTIFIER_COLUMN), col(RESIDENCE_COLUMN)), "1"
        ).otherwise("0"),
    }
    return (
        with_optional_columns(cases, LISTED_COLUMNS)
        .selectExpr(*keep, *LISTED_COLUMNS)
        .transform(regional_cases, members)
        .join(notifier_lookup, col(NOTIFIER_COLUMN) == col("notifier"), "left")
        .join(residence_lookup, col(RESIDENCE_COLUMN) == col("residence"), "left")
        .transform(blank_missing, LISTED_COLUMNS)
        .withColumns(label_exprs)
        .selectExpr(*keep, *EXTRACT_COLUMNS)
    )


def sort_by_epi_week(extract: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort by `leading_columns`, then by epi year and week as strings, nulls last.

    Ties are broken by source partition ID, so a skewed week is spread across tasks.
    """
    return (
        extract.withColumn("origin", spark_partition_id())
        .orderBy(
            *leading_columns, asc_nulls_last("ano_epi"), asc_nulls_last("se"), "origin"
        )
        .drop("origin")
    )


def catalog_extracts(cases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each case's `LISTED_COLUMNS` once per catalog region (`regiao`) matching its notifier or residence."""
    require_columns(cases)
    region_lookup = prepare_lookup(catalog.groupBy("cod6").agg(collect_set("regiao")))
    matched_regions_sql = (
        "array_union(coalesce(notified_in, lives_in), coalesce(lives_in, notified_in))"
    )
    return (
        with_optional_columns(cases, LISTED_COLUMNS)
        .join(
            region_lookup.toDF(NOTIFIER_COLUMN, "notified_in"), NOTIFIER_COLUMN, "left"
        )
        .join(
            region_lookup.toDF(RESIDENCE_COLUMN, "lives_in"), RESIDENCE_COLUMN, "left"
        )
        .transform(blank_missing, LISTED_COLUMNS)
        .selectExpr(f"explode({matched_regions_sql}) AS regiao", *LISTED_COLUMNS)
    )


def catalog_summary(extracts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count member municipalities, rows by role, and members with no cases for each catalog region."""
    is_cross_municipality = crosses_municipalities(
        col(NOTIFIER_COLUMN), col(RESIDENCE_COLUMN)
    )
    roles = {
        "notifier": {"cod6": col(NOTIFIER_COLUMN)},
        "residence": {"cod6": col(RESIDENCE_COLUMN)},
    }
    municipality_counts = (
        extracts.select(
            "regiao",
            is_cross_municipality.alias("crossing"),
            unpivot_rows("role", roles),
        )
        .groupBy("regiao", "cod6")
        .agg(
            expr("count_if(role = 'notifier') AS n_rows"),
            expr("count_if(role = 'residence') AS n_living"),
            expr("count_if(role = 'notifier' AND crossing) AS n_cross"),
        )
    )
    members = catalog.selectExpr("regiao", "cod6", "1 AS n_members").distinct()
    return (
        members.join(municipality_counts, ["regiao", "cod6"], "full")
        .selectExpr(
            "*",
            "n_members * n_rows AS n_notified",
            "n_members * n_living AS n_resident",
            "IF(n_rows IS NULL, 1, 0) AS n_silent",
        )
        .groupBy("regiao")
        .agg(
            *sum_columns(
                "n_members", "n_rows", "n_notified", "n_resident", "n_cross", "n_silent"
            )
        )
    )
