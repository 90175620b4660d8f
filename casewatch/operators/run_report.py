"""Reconciliation counts for checking that a run read and retained the expected rows.

Unpartitioned windows only run over aggregated reports, with one row per epi year or member municipality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr

from casewatch.columns import unpivot_rows
from casewatch.functions.epiweeks import extract_year_text
from casewatch.functions.measures import conditional_counts
from casewatch.functions.text import join_names, present
from casewatch.operators.places import (
    count_codes_by_role,
    regional_cases,
    with_membership,
    with_roles,
)


def file_funnel(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Count total and regional rows per yearly file, splitting regional rows by the role that matched."""
    notified_inside = col("notified_inside")
    lives_inside = col("lives_inside")
    regional_counts = conditional_counts(
        n_region=notified_inside | lives_inside,
        n_both=notified_inside & lives_inside,
        n_notifier_only=notified_inside & ~lives_inside,
        n_residence_only=lives_inside & ~notified_inside,
    )
    return (
        with_roles(cases, members)
        .groupBy("src_file")
        .agg(count("*").alias("n_national"), *regional_counts)
    )


def modal_year_mismatch(regional: DataFrame) -> DataFrame:
    """Return each yearly file's most frequent notification year and the number of rows in a different epi year.

    Each row is unpivoted and counted under both its notification year and its epi year. The modal year's
    aggregate then already includes its number of matching rows, which avoids a second pass over the cases.
    """
    year_columns = {
        "notified": {"year": present("nu_ano")},
        "onset": {"year": extract_year_text(present("sem_pri"))},
    }
    candidate = expr(
        "IF(year IS NOT NULL AND n_notified > 0, struct(-n_notified AS rank, year, n_onset), NULL)"
    )
    return (
        regional.select("src_file", unpivot_rows("vote", year_columns))
        .groupBy("src_file", "year")
        .agg(
            expr("count_if(vote = 'notified') AS n_notified"),
            expr("count_if(vote = 'onset') AS n_onset"),
        )
        .groupBy("src_file")
        .agg(F.min(candidate).alias("modal"), F.sum("n_notified").alias("n_region"))
        .filter("modal IS NOT NULL")
        .selectExpr(
            "src_file",
            "modal.year AS modal_year",
            "n_region",
            "n_region - modal.n_onset AS n_mismatch",
        )
    )


def cases_by_epi_year(regional: DataFrame) -> DataFrame:
    """Count rows per epi year, taken from the raw onset week, with a total that includes rows without a week."""
    return (
        regional.groupBy(extract_year_text(present("sem_pri")).alias("ano_epi"))
        .agg(count("*").alias("n"))
        .withColumn("n_extract", F.sum("n").over(Window.partitionBy()))
        .filter("ano_epi IS NOT NULL")
        .sortWithinPartitions("ano_epi")
    )


def observed_codes(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Count each municipality code in the regional cases by role, including non-member codes."""
    code_counts = with_membership(
        count_codes_by_role(regional_cases(cases, members)),
        members,
        "code",
        "is_member",
    )
    return code_counts.select("code", "is_member", "n_as_notifier", "n_as_residence")


def silent_members(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Return members with no cases in either role. Each row includes the count and names of all such members."""
    global_window = Window.partitionBy()
    return members.join(
        count_codes_by_role(cases), col("cod6") == col("code"), "left_anti"
    ).select(
        "cod6",
        "nome",
        count("*").over(global_window).alias("n_silent"),
        join_names(collect_list("nome").over(global_window)).alias("all_names"),
    )
