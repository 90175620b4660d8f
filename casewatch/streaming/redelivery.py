"""Deduplicate cases across downloads, each of which redelivers its entire year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, substring, when
from pyspark.sql.streaming import StreamingQuery

from casewatch.layout import build_string_schema
from casewatch.operators.duplicates import IDENTITY_KEY, case_identities
from casewatch.sources.stored_tables import rebalance_by, read_table
from casewatch.streaming.sinks import start

_YEAR = "notified_year"


def start_deduplication(
    cases: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each case identity to a table when it is first seen.

    Duplicates can arrive arbitrarily late, so the deduplication state is unbounded. The output table is
    therefore used instead of executor state: each batch is compared with the year partitions it affects.
    This also makes replays idempotent, as they append only the rows that the first attempt did not write.
    """

    def append_new_identities(batch_df: DataFrame, _: int) -> None:
        year = when(
            col("dt_notific").rlike(r"\A20[0-9]{2}-"), substring("dt_notific", 1, 4)
        ).otherwise("other")
        incoming_df = case_identities(batch_df).withColumn(_YEAR, year)
        affected_years = batch_df.agg(collect_set(year)).first()[0]
        existing_df = _stored(batch_df.sparkSession, path).filter(
            col(_YEAR).isin(affected_years)
        )
        rebalance_by(incoming_df.subtract(existing_df), _YEAR).write.parquet(
            str(path), mode="append", partitionBy=_YEAR
        )

    return start(
        cases.select(*IDENTITY_KEY).writeStream.foreachBatch(append_new_identities),
        checkpoint,
        trigger_interval,
    )


def seen_identities(spark: SparkSession, path: str) -> DataFrame:
    """Return all case identities written so far."""
    return _stored(spark, path).drop(_YEAR)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, build_string_schema([*IDENTITY_KEY, _YEAR]))
