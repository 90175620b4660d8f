"""Load a surveillance system's Parquet tables by name from a data folder."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casewatch.layout import CASE_SCHEMA
from casewatch.operators.delay import DelayHistory
from casewatch.operators.timeline import StudyPeriod, snapshot_date
from casewatch.sources.dimensions import (
    CATALOG_COLUMNS,
    MEMBER_COLUMNS,
    POPULATION_COLUMNS,
)

PACKED_FILE_SCHEMA = (
    "file_id bigint, folder_id bigint, file_name string, csv_text string"
)
PACKED_ARCHIVE_SCHEMA = "archive_id bigint, folder_id bigint, file_year int, file_name string, fetched_at timestamp_ntz, zip_data binary"
# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 16 * 1024**3


class Dataset:
    """Lazily loaded tables, each stored as the file or folder `<data_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def cases(self) -> DataFrame:
        """The national case table, with all columns as strings."""
        return self.spark.read.parquet(self._path("notifications"))

    @cached_property
    def refresh(self) -> DataFrame:
        """Cases from a re-downloaded subset of the yearly files."""
        return self.spark.read.parquet(self._path("notifications_refresh"))

    @cached_property
    def members(self) -> DataFrame:
        """The municipalities of the region."""
        return self._dimension("region_members", MEMBER_COLUMNS)

    @cached_property
    def population(self) -> DataFrame:
        """Every known municipality, with its state and population."""
        return self._dimension("municipal_population", POPULATION_COLUMNS)

    @cached_property
    def catalog(self) -> DataFrame:
        """The member municipalities of multiple, possibly overlapping, regions."""
        return self._dimension("region_catalog", CATALOG_COLUMNS)

    @cached_property
    def files(self) -> DataFrame:
        """A file table with one row per extracted file."""
        files_df = self.spark.read.schema(PACKED_FILE_SCHEMA).parquet(
            self._path("yearly_files")
        )
        return files_df.withColumn("content", col("csv_text").cast("binary")).drop(
            "csv_text"
        )

    @cached_property
    def archives(self) -> DataFrame:
        """A file table with one row per downloaded archive."""
        archives_df = self.spark.read.schema(PACKED_ARCHIVE_SCHEMA).parquet(
            self._path("yearly_archives")
        )
        return archives_df.withColumnRenamed("zip_data", "content")

    @cached_property
    def snapshot(self) -> date | None:
        """The latest entry date in the case table."""
        return snapshot_date(self.cases)

    @cached_property
    def period(self) -> StudyPeriod:
        """The epi weeks from the start of surveillance to the snapshot."""
        return StudyPeriod(self.snapshot)

    @cached_property
    def history(self) -> DelayHistory:
        """The case table's snapshot and delay curve, for jobs that need both."""
        return DelayHistory(self.cases)

    def case_stream(
        self, table_name: str = "notifications", batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Read a case table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(CASE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._pattern(table_name))

    def archive_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the packed archives as a streaming file table."""
        reader = self.spark.readStream.schema(PACKED_ARCHIVE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._pattern("yearly_archives")).withColumnRenamed(
            "zip_data", "content"
        )

    def _dimension(self, table_name: str, columns: dict[str, str]) -> DataFrame:
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _pattern(self, table_name: str) -> str:
        """Return the table's path as a glob, since a streaming file source only accepts a single file in that form."""
        return self._path(f"{{{table_name}}}")
