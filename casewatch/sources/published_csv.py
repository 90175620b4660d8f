"""Read and write CSV outputs: UTF-8 with a header, nulls as empty fields, and values that round-trip unchanged."""

import csv
import io
import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.types import StructType

from casewatch import folders
from casewatch.sources import storage

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# With a null marker that never occurs in the data, an empty field reads as null and a quoted one as an empty string.
NULL_MARKER = "\uffff"
# The characters Spark escapes in partition directory names, and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a folder with one CSV part file per partition. Part numbers preserve the row order.

    With `partition_by`, part files go in `name=value` subdirectories. Each becomes visible once it is complete,
    and `_SUCCESS` is written last.
    """
    folders.require_safe_overwrite(df.sparkSession, folder)
    if partition_by:
        _write_partitions(
            df, folders.qualify_path(df.sparkSession, folder), partition_by
        )
    else:
        df.write.csv(str(folder), mode="overwrite", **_CSV_OPTIONS, **_NO_TRIM_OPTIONS)


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the part files written by `write_csv`, in row order."""
    return sorted(
        folders.names(spark, folder, "part-*"), key=lambda name: int(name.split("-")[1])
    )


def write_small_csv(df: DataFrame, path: str) -> None:
    """Atomically overwrite one file with a small DataFrame (one row per day or member), sorted by its first column."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [df.columns, *sorted(df.collect(), key=lambda row: row[0])]
    )
    folders.write_text(df.sparkSession, path, buffer.getvalue())


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema. The read fails if the header does not match it."""
    reader = spark.read.options(
        multiLine=True, nullValue=NULL_MARKER, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema=schema, **_CSV_OPTIONS)


def _write_partitions(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Format CSV lines with Spark and have each task commit its own part files. Task retries overwrite them.

    Spark's partitioned writer is slow for thousands of small files: the driver moves them sequentially, and on a
    mounted disk Hadoop spawns a process for every file and directory to set its permissions.
    """
    data_columns = [name for name in df.columns if name not in partition_by]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(data_columns)
    header = buffer.getvalue().encode()

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}-c000.csv"
        for key, chunks in groupby(
            chain.from_iterable(map(_group_lines_by_key, batches)), itemgetter(0)
        ):
            with storage.open_to_replace(
                f"{root}/{_partition_path(partition_by, key)}/{name}", staging
            ) as part_file:
                part_file.write(header)
                part_file.writelines(content for _, content in chunks)
        yield from ()

    partition_values = array(*(col(name).cast("string") for name in partition_by))
    line = concat(
        to_csv(struct(*data_columns), _CSV_OPTIONS | _NO_TRIM_OPTIONS), lit("\n")
    ).cast("binary")
    lines_df = (
        df.select(to_json(partition_values), line, monotonically_increasing_id())
        .toDF("key", "line", "position")
        .sortWithinPartitions("key", "position")
    )
    with folders.temporary_folder(
        df.sparkSession, posixpath.dirname(root), "_staging"
    ) as staging:
        # This writer receives no rows. It only clears the old output before the tasks run and writes `_SUCCESS` after.
        written_df = lines_df.mapInArrow(write_part_files, "key string, line string")
        written_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "key"
        ).csv(root, mode="overwrite")


def _partition_path(partition_by: Sequence[str], key: str) -> str:
    """Build the Hive-style partition path for the values in the JSON array `key`, as Spark would."""
    values = (
        _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", raw_value or _HIVE_DEFAULT_PARTITION
        )
        for raw_value in json.loads(key)
    )
    return "/".join(f"{name}={value}" for name, value in zip(partition_by, values))


def _group_lines_by_key(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Yield each key of a sorted batch with its concatenated lines."""
    runs = pc.run_end_encode(batch["key"])
    lines = batch["line"].to_pylist()
    ends = runs.run_ends.to_pylist()
    for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
        yield key, b"".join(lines[start:end])
