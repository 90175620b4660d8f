"""Start streaming queries and merge their micro-batches into a plain Parquet table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casewatch import folders
from casewatch.functions.text import string_array
from casewatch.sources.stored_tables import (
    rebalance_by,
    read_table,
    replace_partitions,
    write_table,
)
from casewatch.workspace import cached

Merge = Callable[[DataFrame, DataFrame], DataFrame]

PARTITION_COLUMN = "part"


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a `processingTime` trigger, or with `availableNow` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def upsert_on(keys: Sequence[str]) -> Merge:
    """Return a merge function that upserts rows on `keys`."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


@dataclass(frozen=True)
class MergedTable:
    """A Parquet table that merges micro-batches by rewriting only the affected partitions.

    `partition` is a SQL expression for a row's partition value, which must not be null or empty. Merged
    partitions are first staged in the checkpoint directory. A batch replayed after a restart copies the
    staged partitions again instead of merging into a table that it may already have modified.
    """

    path: str
    schema: str
    partition: str
    merge: Merge

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        return read_table(spark, self.path, self.schema)

    def apply(self, updates_df: DataFrame, batch_id: int, checkpoint: str) -> None:
        """Merge one micro-batch of updates into the table."""
        spark = updates_df.sparkSession
        staging_path = folders.qualify_path(spark, f"{checkpoint}/pending")
        marker_path = f"{staging_path}/_batch-{batch_id}"
        partition_expr = expr(self.partition).cast("string")
        with cached(updates_df):
            # This also runs on replay, because consuming the batch is what commits the query's state.
            affected_partitions = updates_df.agg(collect_set(partition_expr)).first()[0]
            if not folders.exists(spark, marker_path):
                is_affected = array_contains(
                    string_array(affected_partitions), col(PARTITION_COLUMN)
                )
                existing_df = (
                    self._with_part(spark, self.path)
                    .filter(is_affected)
                    .drop(PARTITION_COLUMN)
                )
                write_table(
                    rebalance_by(
                        self.merge(existing_df, updates_df).withColumn(
                            PARTITION_COLUMN, partition_expr
                        ),
                        PARTITION_COLUMN,
                    ),
                    staging_path,
                )
                folders.touch(spark, marker_path)
        replace_partitions(
            self._with_part(spark, staging_path), self.path, [PARTITION_COLUMN]
        )

    def follow(
        self, updates_df: DataFrame, checkpoint: str, trigger_interval: str | None
    ) -> StreamingQuery:
        """Start a query that merges the updated rows of a streaming aggregation into the table."""
        writer = updates_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, batch_id, checkpoint)
        )
        return start(writer.outputMode("update"), checkpoint, trigger_interval)

    def _with_part(self, spark: SparkSession, path: str) -> DataFrame:
        return read_table(spark, path, f"{self.schema}, {PARTITION_COLUMN} string")
