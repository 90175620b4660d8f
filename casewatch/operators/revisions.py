"""Detect changes between two downloads. Case files have no primary key, so a download replaces the entire file."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, when, xxhash64

from casewatch.columns import (
    PACKED_RECORD_COLUMNS,
    to_record_array,
    pack_record,
    record_field_exprs,
    unpack_record,
)
from casewatch.functions.codes import is_confirmed, is_probable
from casewatch.functions.epiweeks import is_valid_week
from casewatch.functions.measures import sum_columns
from casewatch.layout import LISTED_COLUMNS
from casewatch.operators.extract import EXTRACT_COLUMNS
from casewatch.operators.places import RESIDENCE_COLUMN, with_state
from casewatch.operators.timeline import with_dates
from casewatch.workspace import broadcast_if_small, materialize

MAX_NAMES_IN_FILTER = 100
# Target rows per task when counting records, regardless of download size.
ROWS_PER_TASK = 500_000
# Number of hash buckets used to detect skew: records with too many duplicates for one task.
N_SLOTS = 4096


def distinct_source_files(download: DataFrame) -> DataFrame:
    """Return a download's distinct `src_file` names, materialized and with a broadcast hint if small enough."""
    return broadcast_if_small(materialize(download.select("src_file").distinct()))


def filter_superseded_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows from the given files. Short file lists use an IN filter so the scan can skip other years."""
    file_names = [row.src_file for row in files.take(MAX_NAMES_IN_FILTER + 1)]
    if len(file_names) > MAX_NAMES_IN_FILTER:
        return rows.join(files, "src_file", "left_semi")
    return rows.filter(col("src_file").isin(file_names))


def occurrences(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct `key` and `record` (the values of `columns`) in both inputs, as n_old and n_new.

    A task keeps aggregation state for every distinct record, and nearly all records are distinct, so they are packed
    and repartitioned before aggregation. An extra pass over both inputs first counts rows per hash bucket. Skewed
    buckets are pre-aggregated map-side so that the duplicates of one record cannot overload a task.
    """
    bucket = pmod(xxhash64(key, *columns), N_SLOTS).alias("slot")
    old, new = (
        pack_record(df.select(key, bucket, to_record_array(columns)))
        for df in (old, new)
    )
    combined = old.selectExpr("*", "1 AS n_old", "0 AS n_new").union(
        new.selectExpr("*", "0", "1")
    )
    bucket_counts = dict(combined.groupBy("slot").count().collect())
    n_rows = sum(bucket_counts.values())
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_counts.items()
        if size > n_rows / N_SLOTS + ROWS_PER_TASK
    ]:
        is_skewed = col("slot").isin(skewed_buckets)
        combined = _count_record_occurrences(
            combined.filter(is_skewed), key
        ).unionByName(combined.filter(~is_skewed).drop("slot"))
    n_partitions = max(
        combined.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )
    counts = _count_record_occurrences(
        combined.drop("slot").repartition(n_partitions, key, *PACKED_RECORD_COLUMNS),
        key,
    )
    return unpack_record(counts).select(key, "record", "n_old", "n_new")


def _count_record_occurrences(records: DataFrame, key: str) -> DataFrame:
    return records.groupBy(key, *PACKED_RECORD_COLUMNS).agg(
        *sum_columns("n_old", "n_new")
    )


def refresh_diff(cases: DataFrame, refresh: DataFrame) -> DataFrame:
    """Return the change feed: records whose occurrence count differs between the old and new downloads."""
    return (
        occurrences(
            filter_superseded_rows(cases, distinct_source_files(refresh)),
            refresh,
            "src_file",
            LISTED_COLUMNS,
        )
        .filter("n_old <> n_new")
        .selectExpr("src_file", *record_field_exprs(LISTED_COLUMNS), "n_old", "n_new")
    )


def weekly_revisions(
    cases: DataFrame, refresh: DataFrame, population: DataFrame
) -> DataFrame:
    """Return the weekly probable case counts per state of residence that the new download changes."""
    required_columns = (RESIDENCE_COLUMN, "sem_pri", "classi_fin")
    replaced_files = distinct_source_files(refresh).withColumn("replaced", lit(True))
    old = cases.join(replaced_files, "src_file", "left").selectExpr(
        *required_columns, "1 AS n_before", "IF(replaced, 0, 1) AS n_after"
    )
    return (
        old.union(refresh.selectExpr(*required_columns, "0", "1"))
        .filter(is_probable() & is_valid_week(col("sem_pri")))
        .transform(with_state, population, RESIDENCE_COLUMN)
        .groupBy("uf", col("sem_pri").alias("epi_week"))
        .agg(*sum_columns("n_before", "n_after"))
        .withColumn("revision", col("n_after") - col("n_before"))
        .filter("revision <> 0")
    )


def store_summary(stored: DataFrame, replaced_files: DataFrame) -> DataFrame:
    """Summarize rows, confirmed cases and latest entry date per stored file and epi week, flagging replaced files."""
    week = when(is_valid_week(col("sem_pri")), col("sem_pri")).otherwise("unknown")
    return (
        with_dates(stored, "entry")
        .groupBy("src_file", week.alias("epi_week"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_confirmed()).alias("n_confirmed"),
            F.max("entry").alias("last_entry"),
        )
        .join(replaced_files.withColumn("replaced", lit(True)), "src_file", "left")
        .fillna({"replaced": False})
        .select(
            "src_file", "epi_week", "replaced", "n_rows", "n_confirmed", "last_entry"
        )
    )


def extract_changes(
    stored: DataFrame, incoming: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the extract rows removed and added per epi year when `incoming` replaces the given files.

    Rows from other files are the same before and after, so only the replaced files are compared.
    """
    changes = occurrences(
        filter_superseded_rows(stored, files), incoming, "ano_epi", EXTRACT_COLUMNS
    ).selectExpr(
        "ano_epi",
        "greatest(n_old - n_new, 0) AS n_removed",
        "greatest(n_new - n_old, 0) AS n_added",
    )
    return (
        stored.selectExpr("ano_epi", "1 AS n_before")
        .unionByName(changes, allowMissingColumns=True)
        .fillna({"ano_epi": "unknown"})
        .groupBy("ano_epi")
        .agg(*sum_columns("n_before", "n_removed", "n_added"))
        .withColumn("n_after", expr("n_before - n_removed + n_added"))
    )
