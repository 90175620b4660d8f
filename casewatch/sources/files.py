"""File tables: DataFrames with one row per file, whose contents are read on executors.

A file table either references files by `path` and `size` or stores them inline in a `content` column,
as a table of downloads does. Every function that takes a file table accepts both forms. With `start` and
`prefix` columns, a path-based row is a file split: the prefix followed by `size` bytes from offset `start`.
"""

import hashlib
import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    regexp_extract,
    sha2,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from casewatch import folders
from casewatch.errors import MissingInputError
from casewatch.functions.measures import sum_columns
from casewatch.sources import storage
from casewatch.workspace import materialize, scratch_folder

# Used for files outside any folder_id=<n> partition directory.
DEFAULT_FOLDER_ID = 0
BYTES_PER_TASK = 128 * 1024 * 1024
MAX_TASKS = 200_000
# Up to this many subdirectories, deleting on the driver is faster than launching tasks.
MAX_SEQUENTIAL_DELETES = 200

# Directory entries have a null size.
_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files with path, relative_path, file_name, folder_id, size and modified_at.

    Partition directories (`name=value`) are listed recursively on executors; other subdirectories,
    such as backups, are skipped. Unlike Spark's `binaryFile` source, this keeps zero-byte files.
    The listing is materialized, so files that arrive later do not change it.
    """
    root = folders.qualify_path(spark, folder)
    if not folders.exists(spark, root):
        raise MissingInputError(f"The input folder {folder} does not exist.")

    def list_entries(prefix: str) -> list[dict]:
        return [
            {
                "relative_path": prefix + entry.base_name,
                "size": entry.size,
                "modified_at": entry.mtime,
            }
            for entry in storage.children(f"{root}/{prefix}")
            if entry.is_file or "=" in entry.base_name
        ]

    def walk_files(entries: list[dict]) -> Iterator[dict]:
        for entry in entries:
            yield from (
                walk_files(list_entries(entry["relative_path"] + "/"))
                if entry["size"] is None
                else [entry]
            )

    def expand_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(walk_files(batch.to_pylist())), _FILE_ENTRY_SCHEMA
            )

    top_level_df = spark.createDataFrame(
        pa.Table.from_pylist(list_entries(""), _FILE_ENTRY_SCHEMA),
        from_arrow_schema(_FILE_ENTRY_SCHEMA, True),
    )
    return materialize(
        top_level_df.mapInArrow(expand_directories, top_level_df.schema)
    ).select(
        concat(lit(f"{root}/"), "relative_path").alias("path"),
        "relative_path",
        substring_index("relative_path", "/", -1).alias("file_name"),
        coalesce(
            extract_partition_value("folder_id").try_cast("bigint"),
            lit(DEFAULT_FOLDER_ID),
        ).alias("folder_id"),
        "size",
        "modified_at",
    )


def extract_partition_value(name: str) -> Column:
    """Extract a `name=value` partition value from a listed file's path, or an empty string if absent.

    A directory name may contain several pairs separated by `&`.
    """
    return regexp_extract("relative_path", f"(?:^|[/&]){name}=([^/&]*)[/&]", 1)


def has_inline_content(files: DataFrame) -> bool:
    """Return whether a file table stores its files' bytes in a `content` column."""
    return "content" in files.columns


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a path-based file table according to its total file `size`.

    Spark only sees the small metadata rows and would otherwise assign every file to one task.
    """
    return (
        files
        if has_inline_content(files)
        else files.repartition(estimate_task_count(files, "size"))
    )


def estimate_task_count(files: DataFrame, size: str) -> int:
    """Return a task count that uses every core and keeps tasks short, capped by the file count and `MAX_TASKS`."""
    n_files, n_bytes = files.agg(count("*"), *sum_columns(size)).first()
    target_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK
    )
    return max(1, min(target_tasks, n_files, MAX_TASKS))


def iter_file_streams(batch: pa.RecordBatch) -> Iterator[BinaryIO]:
    """Yield a stream for each file in a file table batch, keeping one open at a time. Runs on executors."""
    sources = batch.select(source_columns(batch.schema.names))
    for index in range(batch.num_rows):
        with _open(**sources.slice(index, 1).to_pylist()[0]) as stream:
            yield stream


def source_columns(columns: list[str]) -> list[str]:
    """Return the file table columns needed to open a file."""
    return [
        name
        for name in columns
        if name in ("content", "path", "size", "start", "prefix")
    ]


def _open(
    content: bytes | None = None,
    path: str = "",
    size: int = 0,
    start: int | None = None,
    prefix: bytes = b"",
) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    if start is None:
        return storage.open_to_read(path)
    with storage.open_to_read(path) as stream:
        stream.seek(start)
        return io.BytesIO(prefix + stream.read(size))


def inspect_files(
    files: DataFrame, inspect: Callable[[BinaryIO], dict], result_schema: pa.Schema
) -> DataFrame:
    """Apply `inspect` to each file's stream, add its results as the `result_schema` columns, and drop `content`."""
    passthrough_fields = [field for field in files.schema if field.name != "content"]
    schema = StructType(passthrough_fields + from_arrow_schema(result_schema).fields)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [inspect(stream) for stream in iter_file_streams(batch)], result_schema
            )
            yield pa.record_batch(
                [batch[field.name] for field in passthrough_fields] + results.columns,
                names=schema.names,
            )

    return repartition_by_size(files).mapInArrow(inspect_batches, schema)


def with_digests(files: DataFrame) -> DataFrame:
    """Add `sha256`, the lowercase hex digest of each file's contents, and drop `content`."""
    if has_inline_content(files):
        return files.withColumn("sha256", sha2("content", 256)).drop("content")
    digest_schema = pa.schema({"sha256": pa.string()})
    return inspect_files(
        files,
        lambda stream: {"sha256": hashlib.file_digest(stream, "sha256").hexdigest()},
        digest_schema,
    )


def unpack_files(files: DataFrame, folder: str, sub_folder: Column) -> None:
    """Write each row's `content` to `<folder>/<sub_folder>/<file_name>`."""
    root = folders.qualify_path(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parent, name, content in zip(*batch.columns):
                if "/" in name.as_py():
                    raise ValueError(f"{name} is a path, not a file name.")
                with storage.open_to_replace(
                    f"{root}/{parent}/{name}", staging
                ) as output_stream:
                    output_stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    with folders.temporary_folder(files.sparkSession, root, "_staging") as staging:
        written_df = files.select(sub_folder, "file_name", "content").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()


@contextmanager
def unpacking_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new `scratch_folder` for a large number of files.

    Large cleanups run in parallel on executors, since the driver would delete one file at a time.
    """

    def delete_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = storage.resolve_filesystem(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with suppress(FileNotFoundError):
                    filesystem.delete_dir(f"{path}/{name}")
            yield batch

    with scratch_folder(spark, label) as folder:
        yield folder
        subdirs = [
            entry.base_name for entry in storage.children(folder) if not entry.is_file
        ]
        if len(subdirs) > MAX_SEQUENTIAL_DELETES:
            deleted_df = spark.createDataFrame(pa.table({"name": subdirs})).mapInArrow(
                delete_subdirs, "name string"
            )
            deleted_df.write.format("noop").mode("append").save()
