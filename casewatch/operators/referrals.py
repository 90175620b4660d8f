"""Patient flows from the municipality of residence to the notifying municipality.

Cases are first aggregated to one row per pair of known municipalities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from casewatch.functions.measures import sum_columns
from casewatch.operators.graphs import connected_components, page_rank
from casewatch.operators.places import NOTIFIER_COLUMN, RESIDENCE_COLUMN, with_roles
from casewatch.workspace import materialize


def flow_matrix(
    cases: DataFrame, population: DataFrame, members: DataFrame
) -> DataFrame:
    """Count cases per residence and notifier, with their share of each and the flow type relative to the region."""
    flow_kind = (
        when(col(RESIDENCE_COLUMN) == col(NOTIFIER_COLUMN), "local")
        .when(col("notified_inside") & col("lives_inside"), "within_region")
        .when(col("notified_inside"), "into_region")
        .when(col("lives_inside"), "out_of_region")
        .otherwise("elsewhere")
    )
    return with_roles(_flows(cases, population), members).select(
        col(RESIDENCE_COLUMN).alias("residence"),
        col(NOTIFIER_COLUMN).alias("notifier"),
        "n_rows",
        (
            col("n_rows") / F.sum("n_rows").over(Window.partitionBy(RESIDENCE_COLUMN))
        ).alias("share_of_residence"),
        (
            col("n_rows") / F.sum("n_rows").over(Window.partitionBy(NOTIFIER_COLUMN))
        ).alias("share_of_notifier"),
        flow_kind.alias("flow_kind"),
    )


def catchments(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Find catchment areas: connected components of the graph linking each municipality to its top destination."""
    main_destinations = materialize(
        _referral_edges(cases, population)
        .groupBy(col("origin").alias("cod6"))
        .agg(
            F.sum("weight").alias("n_trips"),
            expr("min_by(destination, (-weight, destination)) AS main_destination"),
        )
    )
    components = connected_components(
        main_destinations.selectExpr("cod6 AS a", "main_destination AS b")
    ).toDF("cod6", "component")
    return (
        population.select("cod6")
        .join(main_destinations, "cod6", "left")
        .join(components, "cod6", "left")
        .fillna({"n_trips": 0})
        .selectExpr(
            "cod6",
            "n_trips",
            "main_destination",
            "coalesce(component, cod6) AS catchment",
        )
        .withColumn("catchment_size", count("*").over(Window.partitionBy("catchment")))
    )


def hub_rank(
    cases: DataFrame, population: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return each municipality's incoming and outgoing patient counts and its PageRank in the referral graph."""
    edges = materialize(_referral_edges(cases, population))
    scores = page_rank(population.select("cod6").toDF("node"), edges, damping).toDF(
        "cod6", "hub_score"
    )
    return (
        edges.selectExpr(
            "stack(2, destination, weight, 0L, origin, 0L, weight) AS (cod6, n_in, n_out)"
        )
        .unionByName(scores, allowMissingColumns=True)
        .groupBy("cod6")
        .agg(*sum_columns("n_in", "n_out", "hub_score"))
    )


def _flows(cases: DataFrame, population: DataFrame) -> DataFrame:
    known_codes = population.select("cod6")
    counts = cases.groupBy(RESIDENCE_COLUMN, NOTIFIER_COLUMN).agg(
        count("*").alias("n_rows")
    )
    return counts.join(known_codes.toDF(RESIDENCE_COLUMN), RESIDENCE_COLUMN).join(
        known_codes.toDF(NOTIFIER_COLUMN), NOTIFIER_COLUMN
    )


def _referral_edges(cases: DataFrame, population: DataFrame) -> DataFrame:
    referrals = _flows(
        cases.filter(col(RESIDENCE_COLUMN) != col(NOTIFIER_COLUMN)), population
    )
    return referrals.select(RESIDENCE_COLUMN, NOTIFIER_COLUMN, "n_rows").toDF(
        "origin", "destination", "weight"
    )
