"""Read and validate downloaded ZIP archives, each expected to contain one yearly CSV file.

Compressed data is not splittable, so each archive is decompressed by a single task. Members are
streamed in blocks and never fully loaded into memory.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    min_by,
    regexp_extract,
    translate,
    xxhash64,
)

from casewatch.functions.text import yearly_file_name
from casewatch.layout import FILE_PREFIX, LISTED_COLUMNS
from casewatch.sources import storage
from casewatch.sources.csv_text import split_into_blocks, decode_cases, read_header
from casewatch.sources.files import (
    inspect_files,
    has_inline_content,
    list_files,
    iter_file_streams,
    extract_partition_value,
    repartition_by_size,
    unpack_files,
)

STATUS_OK = "ok"
SPLIT_ABOVE_BYTES = 4 * 1024 * 1024

_ARCHIVE_NAME_PATTERN = rf"\A{FILE_PREFIX}([0-9]{{2}})\.csv\.zip\z"
_AUDIT_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "zip_bytes": pa.int64(),
        "n_csv": pa.int64(),
        "csv_member": pa.string(),
        "csv_bytes": pa.int64(),
    }
)
# Exceptions raised when decompressing corrupt, encrypted or unsupported archives.
_UNPACKING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's yearly archives with archive_id, folder_id, file_year, fetched_at, path and size.

    The first four columns come from `name=value` partition directories when present. Otherwise the
    id is a hash of the path, the year comes from the file name, and the time is the modification time.
    """
    year_in_name = 2000 + regexp_extract(
        "file_name", _ARCHIVE_NAME_PATTERN, 1
    ).try_cast("int")
    fetched_at = translate(extract_partition_value("fetched_at"), "_", ":").try_cast(
        "timestamp_ntz"
    )
    return (
        list_files(spark, folder)
        .filter(col("file_name").rlike(_ARCHIVE_NAME_PATTERN))
        .select(
            coalesce(
                extract_partition_value("archive_id").try_cast("bigint"),
                xxhash64("relative_path"),
            ).alias("archive_id"),
            "folder_id",
            coalesce(
                extract_partition_value("file_year").try_cast("int"), year_in_name
            ).alias("file_year"),
            coalesce(fetched_at, "modified_at").alias("fetched_at"),
            "path",
            "size",
        )
    )


def unpack_archives(archives: DataFrame, folder: str) -> None:
    """Write archives with inline content to the directory layout that `list_archives` reads."""
    partition_dir = format_string(
        "folder_id=%d/file_year=%d&fetched_at=%s&archive_id=%d",
        "folder_id",
        "file_year",
        translate(col("fetched_at").cast("string"), " :", "T_"),
        "archive_id",
    )
    named_df = archives.withColumn(
        "file_name", yearly_file_name(col("file_year"), zipped=True)
    )
    unpack_files(named_df, folder, partition_dir)


def audit_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive and add status, zip_bytes, n_csv, csv_member and csv_bytes.

    The status is the first match among 'empty_archive', 'corrupt' (not a ZIP, or any member
    fails decompression or its checksum), 'wrong_csv_count', 'empty_csv' and 'ok'.
    """
    return inspect_files(archives, _audit_archive, _AUDIT_SCHEMA)


def with_csv_metadata(valid_archives: DataFrame) -> DataFrame:
    """Add the `header` and csv_sha256 of the CSV in each archive, without extracting it."""

    def read_metadata(stream: BinaryIO) -> dict:
        with _open_csv(stream) as csv_stream:
            header = read_header(csv_stream)
            csv_stream.seek(0)
            return {
                "header": header,
                "csv_sha256": hashlib.file_digest(csv_stream, "sha256").hexdigest(),
            }

    metadata_schema = pa.schema(
        {"header": pa.list_(pa.string()), "csv_sha256": pa.string()}
    )
    return inspect_files(valid_archives, read_metadata, metadata_schema)


def download_sort_key() -> Column:
    """Return the sort key for downloads within a folder and year: fetch time, then archive id."""
    return F.struct("fetched_at", "archive_id")


def get_earliest_downloads(audited: DataFrame) -> DataFrame:
    """Return the earliest archive that passed the audit for each folder and year."""
    valid_groups = audited.filter(col("status") == STATUS_OK).groupBy(
        "folder_id", "file_year"
    )
    return valid_groups.agg(
        min_by(F.struct(*audited.columns), download_sort_key()).alias("first")
    ).select("first.*")


def read_zipped_cases(
    archives: DataFrame,
    keys: Sequence[str] = ("archive_id", "src_file"),
    columns: Sequence[str] = LISTED_COLUMNS,
    audited: bool = False,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Read the case records of every archive that passes the audit, along with the archive's `keys`.

    Set `audited` if all archives are known to be valid, to avoid decompressing them twice. An archive
    larger than `split_above` bytes is decompressed by one task and parsed in parallel by others.
    """
    named_df = archives.withColumn("src_file", yearly_file_name(col("file_year")))
    is_large = (
        length("content") if has_inline_content(archives) else col("size")
    ) > split_above
    small_df = named_df.filter(~is_large)
    large_df = named_df.filter(is_large)
    opener = _open_csv if audited else _open_csv_if_valid
    cases_df = decode_cases(small_df, keys, columns, opener)
    return (
        cases_df
        if large_df.isEmpty()
        else cases_df.union(
            decode_cases(split_into_blocks(large_df, keys, opener), keys, columns)
        )
    )


def extract_archives(archives: DataFrame, staging: str) -> DataFrame:
    """Extract each audited archive's CSV to its `target` and return target, csv_bytes and csv_sha256.

    Extraction is lazy: files are written when an action runs on the result. Task retries are idempotent.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = batch["target"].to_pylist()
            results = [
                _copy_csv(stream, target, staging)
                for stream, target in zip(iter_file_streams(batch), targets)
            ]
            yield pa.RecordBatch.from_pylist(results)

    return repartition_by_size(archives).mapInArrow(
        extract_batches, "target string, csv_bytes bigint, csv_sha256 string"
    )


def _audit_archive(stream: BinaryIO) -> dict:
    size = stream.seek(0, io.SEEK_END)
    if size == 0:
        return {"status": "empty_archive", "zip_bytes": 0}
    try:
        with zipfile.ZipFile(stream) as archive:
            member_sizes = [
                (member, _unpacked_size(archive, member))
                for member in archive.infolist()
            ]
    except _UNPACKING_ERRORS:
        return {"status": "corrupt", "zip_bytes": size}
    csv_members = [
        (member.filename, n_bytes)
        for member, n_bytes in member_sizes
        if _is_csv(member)
    ]
    if len(csv_members) != 1:
        return {
            "status": "wrong_csv_count",
            "zip_bytes": size,
            "n_csv": len(csv_members),
        }
    [(name, n_bytes)] = csv_members
    status = STATUS_OK if n_bytes else "empty_csv"
    return {
        "status": status,
        "zip_bytes": size,
        "n_csv": 1,
        "csv_member": name,
        "csv_bytes": n_bytes,
    }


def _unpacked_size(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> int:
    """Return a member's uncompressed size by reading it in full, which also verifies its checksum."""
    with archive.open(member) as stream:
        return sum(map(len, _iter_blocks(stream)))


def _is_csv(member: zipfile.ZipInfo) -> bool:
    return member.filename[-4:].lower() == ".csv"


def _iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: stream.read(storage.BLOCK_BYTES), b"")


@contextmanager
def _open_csv(stream: BinaryIO) -> Iterator[BinaryIO]:
    with zipfile.ZipFile(stream) as archive, archive.open(
        next(filter(_is_csv, archive.infolist()))
    ) as csv_stream:
        yield csv_stream


@contextmanager
def _open_csv_if_valid(stream: BinaryIO) -> Iterator[BinaryIO]:
    """Open the archive's CSV, or an empty stream if the archive fails the audit.

    A checksum can only be verified at the end of a member, so the audit must finish before any row is emitted.
    """
    with (
        _open_csv(stream)
        if _audit_archive(stream)["status"] == STATUS_OK
        else io.BytesIO()
    ) as csv_stream:
        yield csv_stream


def _copy_csv(stream: BinaryIO, target: str, staging: str) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    with _open_csv(stream) as csv_stream, storage.open_to_replace(
        target, staging
    ) as output_stream:
        for block in _iter_blocks(csv_stream):
            digest.update(block)
            n_bytes += output_stream.write(block)
    return {"target": target, "csv_bytes": n_bytes, "csv_sha256": digest.hexdigest()}
