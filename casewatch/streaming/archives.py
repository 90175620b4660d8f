"""A national case table that is updated incrementally as archives arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casewatch import folders
from casewatch.errors import UnsafeOverwriteError
from casewatch.layout import LISTED_COLUMNS
from casewatch.operators.timeline import with_dates
from casewatch.sources import stored_tables
from casewatch.sources.archives import (
    STATUS_OK,
    audit_archives,
    read_zipped_cases,
    download_sort_key,
)
from casewatch.sources.files import estimate_task_count
from casewatch.streaming.sinks import MergedTable, start
from casewatch.workspace import broadcast_if_small, materialize

FOLDER_YEAR_KEYS = ["folder_id", "file_year"]
_ARCHIVE_SCHEMA = "folder_id bigint, file_year int, archive_id bigint"
_STORED_SCHEMA = ", ".join(
    [_ARCHIVE_SCHEMA, *(f"{name} string" for name in LISTED_COLUMNS), "batch_id bigint"]
)
_DELIVERY_KEYS = ["archive_id", "batch_id"]


@dataclass(frozen=True)
class LiveCaseTable:
    """Three tables under `path`: `cases`, `held` (the current archive per folder and year) and `quarantine`.

    An archive's records are written once, in the batch that delivered it, and `held` tracks which are current.
    The cost of a batch therefore scales with its input. Run `compact` later to remove superseded records.
    """

    path: str

    def start(
        self, archives: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a streaming file table of archives, which may arrive out of order."""
        spark = archives.sparkSession
        # A new checkpoint restarts batch IDs at 0, which would overwrite existing partitions.
        if folders.exists(spark, f"{self.path}/cases") and not folders.exists(
            spark, f"{checkpoint}/offsets"
        ):
            raise UnsafeOverwriteError(
                f"{self.path} was filled by a stream with another checkpoint."
            )
        writer = archives.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, batch_id, checkpoint)
        )
        return start(writer, checkpoint, trigger_interval)

    def apply(self, archives: DataFrame, batch_id: int, checkpoint: str) -> None:
        """Process one micro-batch: a valid archive replaces its folder and year's data unless a newer one is stored.

        Cases are written before `held` references them, so readers never miss any. A replay selects the same archives.
        """
        audited_df = materialize(audit_archives(archives)).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        is_valid = col("status") == STATUS_OK
        metadata_columns = [*FOLDER_YEAR_KEYS, "archive_id", "fetched_at", "batch_id"]
        valid_df = audited_df.filter(is_valid).select(*metadata_columns)
        invalid_df = audited_df.filter(~is_valid).select(*metadata_columns, "status")
        stored_tables.replace_partitions(
            invalid_df, f"{self.path}/quarantine", ["batch_id"]
        )

        latest_df = _get_latest_archives(
            self._held.read(archives.sparkSession), valid_df
        )
        selected_metadata = materialize(
            audited_df.join(latest_df, _DELIVERY_KEYS, "left_semi").select(
                "archive_id", "zip_bytes"
            )
        )
        selected_archives = archives.join(
            broadcast_if_small(selected_metadata), "archive_id", "left_semi"
        )
        # Repartition the archives while they are still compressed.
        repartitioned_df = selected_archives.repartition(
            estimate_task_count(selected_metadata, "zip_bytes"), "archive_id"
        )
        cases = read_zipped_cases(
            repartitioned_df, [*FOLDER_YEAR_KEYS, "archive_id"], audited=True
        ).withColumn("batch_id", lit(batch_id))
        stored_tables.replace_partitions(cases, f"{self.path}/cases", ["batch_id"])
        self._held.apply(valid_df, batch_id, f"{checkpoint}/held")

    def cases(self, spark: SparkSession) -> DataFrame:
        """Return the records from the current archives."""
        return (
            self._stored(spark)
            .join(self._current(spark), _DELIVERY_KEYS, "left_semi")
            .drop("batch_id")
        )

    def compact(self, spark: SparkSession) -> None:
        """Remove superseded records by rewriting their batch partitions. Run only while the stream is stopped."""
        stored_df = self._stored(spark)
        current_keys = self._current(spark)
        stale_batches = materialize(
            stored_df.join(current_keys, _DELIVERY_KEYS, "left_anti")
            .select("batch_id")
            .distinct()
        )
        retained_df = stored_df.join(
            broadcast_if_small(stale_batches), "batch_id", "left_semi"
        ).join(current_keys, _DELIVERY_KEYS, "left_semi")
        compacted_df = stored_tables.with_placeholders(
            materialize(retained_df), stale_batches
        )
        stored_tables.replace_partitions(
            compacted_df, f"{self.path}/cases", ["batch_id"]
        )

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the archives that failed the audit, with their status."""
        schema = f"{_ARCHIVE_SCHEMA}, fetched_at timestamp_ntz, status string"
        return stored_tables.read_table(spark, f"{self.path}/quarantine", schema)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the current archive, its record count and its latest entry date for each folder and year."""
        case_stats = (
            with_dates(self.cases(spark), "entry")
            .groupBy(*FOLDER_YEAR_KEYS)
            .agg(count("*").alias("n_records"), F.max("entry").alias("last_entry"))
        )
        current_archives = self._held.read(spark).select(
            *FOLDER_YEAR_KEYS, "archive_id"
        )
        return current_archives.join(case_stats, FOLDER_YEAR_KEYS, "left").fillna(
            {"n_records": 0}
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return stored_tables.read_without_placeholders(
            spark, f"{self.path}/cases", StructType.fromDDL(_STORED_SCHEMA)
        )

    def _current(self, spark: SparkSession) -> DataFrame:
        return broadcast_if_small(self._held.read(spark).select(*_DELIVERY_KEYS))

    @property
    def _held(self) -> MergedTable:
        schema = f"{_ARCHIVE_SCHEMA}, fetched_at timestamp_ntz, batch_id bigint"
        return MergedTable(
            f"{self.path}/held", schema, "file_year", _get_latest_archives
        )


def _get_latest_archives(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the latest archive for each folder and year. A redelivered archive keeps its original batch ID."""
    latest = max_by(
        struct("fetched_at", *_DELIVERY_KEYS),
        struct(download_sort_key(), -col("batch_id")),
    )
    return (
        held.unionByName(arrived)
        .groupBy(*FOLDER_YEAR_KEYS)
        .agg(latest.alias("latest"))
        .select(*FOLDER_YEAR_KEYS, "latest.*")
    )
