"""Publish regional cases as open data, generalizing location, time, age and sex for k-anonymity."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from casewatch import folders
from casewatch.functions.measures import sum_columns
from casewatch.operators.anonymity import (
    CLINICAL_COLUMNS,
    QUASI_IDENTIFIERS,
    MIN_GROUP_SIZE,
    build_generalization_map,
    anonymize_cases,
)
from casewatch.operators.extract import regional_extract
from casewatch.plans.publish import validate_extract
from casewatch.sources.published_csv import read_csv, write_csv
from casewatch.workspace import materialize

_SCHEMA = ", ".join(
    [
        "coarse_level int",
        *(f"{name} string" for name in QUASI_IDENTIFIERS + CLINICAL_COLUMNS),
    ]
)


class OpenCasesResult(NamedTuple):
    """The published rows and the number of rows suppressed because no generalization level could anonymize them."""

    rows: DataFrame
    n_withheld: int


def publish_open_cases(
    cases: DataFrame,
    members: DataFrame,
    folder: str,
    min_group_size: int = MIN_GROUP_SIZE,
) -> OpenCasesResult:
    """Replace the CSV dataset in `folder` once the new version is fully written. Raise if no case is in the region.

    Each published combination of quasi-identifiers is shared by at least `min_group_size` distinct cases. Rows are
    sorted by their published values, because the source order could leak information about the original values.
    """
    spark = cases.sparkSession
    extract = regional_extract(cases, members)
    generalization_map = validate_extract(
        materialize(build_generalization_map(extract, min_group_size))
    )
    n_withheld = (
        generalization_map.filter("shared IS NULL")
        .agg(*sum_columns("n_rows"))
        .first()[0]
    )
    # Salt the sort key with the partition ID so that heavily duplicated rows are spread across tasks.
    anonymized = materialize(anonymize_cases(extract, generalization_map)).withColumn(
        "origin", spark_partition_id()
    )
    with folders.next_version(spark, folder) as version_path:
        write_csv(anonymized.orderBy(anonymized.columns).drop("origin"), version_path)
    return OpenCasesResult(read_open_cases(spark, folder), n_withheld)


def read_open_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the open dataset."""
    return read_csv(spark, folders.get_current_version_path(spark, folder), _SCHEMA)
