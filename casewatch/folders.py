"""File system utilities that use the same Hadoop file systems and credentials as Spark."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from casewatch.errors import MissingInputError, UnsafeOverwriteError

CURRENT_FILE = "current.txt"

# Everything that Spark writes to an output folder: part files, partition folders, checksums and markers.
_OUTPUT_FILE_PATTERNS = ("part-*", "*=*", ".*", "_*")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with the scheme Spark would use, so that tasks resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder entries that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{_escape_glob(qualify_path(spark, folder))}/{pattern}"
    )
    return sorted(status.getPath().getName() for status in fs.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file using `write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path and then rename it, so that readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_name = f"_{uuid.uuid4().hex}"
    temp_path = hadoop.Path(hadoop_path.getParent(), temp_name)
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop_path, rename_options)
    # On a local file system, this rename leaves the temporary file's checksum behind.
    fs.delete(hadoop.Path(hadoop_path.getParent(), f".{temp_name}.crc"), False)


def require_safe_overwrite(
    spark: SparkSession, path: str, allowed_names: Sequence[str] = ()
) -> None:
    """Raise unless the path is new or contains only Spark output and `allowed_names`, so a typo cannot destroy data."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    allowed_glob = f"{{{','.join([*_OUTPUT_FILE_PATTERNS, *allowed_names])}}}"
    if fs.exists(hadoop_path) and (
        fs.isFile(hadoop_path)
        or _has_unexpected_files(spark, hadoop_path.toString(), allowed_glob)
    ):
        raise UnsafeOverwriteError(
            f"{path} holds something other than an earlier output."
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it on exit."""
    folder = qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the version that `next_version` last committed in a folder."""
    if (version := read_text(spark, f"{folder}/{CURRENT_FILE}")) is None:
        raise MissingInputError(f"Nothing has been published in {folder}.")
    return f"{folder}/{version}"


@contextmanager
def next_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a folder's next version, and commit it as current only if the block succeeds.

    Writes alternate between two subfolders, and `CURRENT_FILE` points to the one to read.
    """
    version = "b" if read_text(spark, f"{folder}/{CURRENT_FILE}") == "a" else "a"
    yield f"{folder}/{version}"
    write_text(spark, f"{folder}/{CURRENT_FILE}", version)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _has_unexpected_files(spark: SparkSession, folder: str, allowed_glob: str) -> bool:
    def count_matches(pattern: str) -> int:
        fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
        return len(fs.globStatus(hadoop_path))

    parent_glob = _escape_glob(folder)
    while n_entries := count_matches(f"{parent_glob}/*"):
        if count_matches(f"{parent_glob}/{allowed_glob}") < n_entries:
            return True
        parent_glob += "/*=*"
    return False
