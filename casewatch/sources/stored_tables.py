"""Read and write partitioned Parquet tables that are updated by partition overwrite."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from casewatch import folders

PLACEHOLDER_COLUMN = "is_placeholder"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for one partition per year. A task that exceeds this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

_running_writes: Counter[SparkSession] = Counter()
_setting_lock = threading.Lock()


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `rows` as a Parquet table, overwriting any existing table."""
    folders.require_safe_overwrite(rows.sparkSession, path)
    _overwrite(rows, path, partition_by, "static")


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

    Spark stages the new partitions and commits them once all are complete, so retrying an interrupted
    write neither loses nor duplicates rows.
    """
    _overwrite(rows, path, partition_by, "dynamic")


def rebalance_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files. Spark splits skewed partitions."""
    return rows.hint("rebalance", *columns)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with its columns in schema order, or return an empty DataFrame if it does not exist yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [str(path)] if folders.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).selectExpr(*schema.names)


def with_placeholders(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Add a flagged, otherwise null row per partition, so that partitions that are now empty are also overwritten."""
    return rows.unionByName(
        partitions.withColumn(PLACEHOLDER_COLUMN, lit(True)), allowMissingColumns=True
    )


def without_placeholders(rows: DataFrame) -> DataFrame:
    """Drop the placeholder rows and their flag column."""
    return rows.filter(col(PLACEHOLDER_COLUMN).isNull()).drop(PLACEHOLDER_COLUMN)


def read_without_placeholders(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table, excluding the rows added by `with_placeholders`."""
    return without_placeholders(
        read_table(
            spark, path, StructType(list(schema)).add(PLACEHOLDER_COLUMN, "boolean")
        )
    )


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    with _concurrent_output_writers(rows.sparkSession):
        rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            str(path), "overwrite", list(partition_by) or None
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures them.

    By default, a task sorts all its rows by partition before writing. Case rows are about 30 times larger in
    that sort than in Parquet, so large tasks spill. Spark reads the setting during both planning and execution,
    so it stays set until the last concurrent write finishes. Applications that run their own partitioned
    writes in other threads should set it for the whole session.
    """
    with _setting_lock:
        if (
            owns_setting := spark in _running_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        with _setting_lock:
            if owns_setting:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
