"""Build the regional extract and the national delay curve from an append-only stream of notifications."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewatch import folders
from casewatch.errors import NoMatureCasesError
from casewatch.layout import build_string_schema
from casewatch.operators.delay import (
    CURVE_SCHEMA,
    DEFAULT_RULES,
    CurveRules,
    cohort_counts,
    delay_curve_from_cohorts,
)
from casewatch.operators.extract import EXTRACT_COLUMNS, regional_extract
from casewatch.plans.publish import CURVE_FILE, validate_curve, read_curve, write_curve
from casewatch.sources.stored_tables import read_table
from casewatch.streaming.sinks import start

log = logging.getLogger(__name__)


def start_extract(
    cases: DataFrame,
    members: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming regional cases to a Parquet extract. The query is stateless."""
    writer = (
        regional_extract(cases, members)
        .writeStream.format("parquet")
        .option("path", str(path))
    )
    return start(writer, checkpoint, trigger_interval)


def current_extract(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows committed by `start_extract`."""
    return read_table(spark, path, build_string_schema(EXTRACT_COLUMNS))


def start_curve(
    cases: DataFrame,
    folder: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    rules: CurveRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Republish the curve after every micro-batch. The state is one count per onset day and delay."""

    def publish_curve(cohorts: DataFrame, batch_id: int) -> None:
        try:
            write_curve(
                validate_curve(delay_curve_from_cohorts(cohorts, rules), rules), folder
            )
        except NoMatureCasesError:
            log.info(
                "No case is mature after batch %d, so there is no curve yet.", batch_id
            )

    writer = cohort_counts(cases, rules=rules).writeStream.outputMode("complete")
    return start(writer.foreachBatch(publish_curve), checkpoint, trigger_interval)


def current_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest curve published by `start_curve`, or an empty DataFrame if there is none yet."""
    is_published = folders.exists(spark, f"{folder}/{CURVE_FILE}")
    return (
        read_curve(spark, folder)
        if is_published
        else spark.createDataFrame([], CURVE_SCHEMA)
    )
