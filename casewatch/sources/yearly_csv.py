"""Read a folder of yearly CSV files with differing schemas into a single case table.

Spark maps the columns of a multi-file CSV scan by position, which silently swaps values when the column
order changes between years, and it cannot split a file with multiline fields. Tasks therefore parse each
file using its own header, with the same parser for all file sizes. Large files are split across tasks.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    format_string,
    get,
    length,
    size,
    sort_array,
    struct,
    when,
)

from casewatch.errors import MissingColumnError, MissingInputError
from casewatch.functions.text import is_yearly_file, string_array
from casewatch.layout import FILE_PREFIX, FILE_SUFFIX, LISTED_COLUMNS, REQUIRED_COLUMNS
from casewatch.sources.csv_pieces import compute_file_splits
from casewatch.sources.csv_text import split_into_blocks, decode_cases, with_headers
from casewatch.sources.files import has_inline_content, list_files, unpack_files
from casewatch.workspace import materialize

FILE_PATTERN = f"{FILE_PREFIX}*{FILE_SUFFIX}"
SPLIT_ABOVE_BYTES = 16 * 1024 * 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearlyFiles:
    """`files` has one row per file, as returned by `check_headers`; `cases` has the accepted files' records."""

    files: DataFrame
    cases: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Files that have all required columns."""
        return self.files.filter(col("absent_column").isNull())

    @property
    def rejected(self) -> DataFrame:
        """Files missing a required column: folder_id, file_name and the first absent_column."""
        return self.files.filter(col("absent_column").isNotNull()).select(
            "folder_id", "file_name", "absent_column"
        )

    @property
    def incomplete(self) -> DataFrame:
        """Accepted files missing any of `LISTED_COLUMNS`: folder_id, file_name and the sorted absent_columns."""
        missing_columns = sort_array(
            array_except(
                string_array(name.upper() for name in LISTED_COLUMNS), "header"
            )
        )
        return self.accepted.filter(size(missing_columns) > 0).select(
            "folder_id", "file_name", missing_columns.alias("absent_columns")
        )


def check_headers(files: DataFrame) -> DataFrame:
    """Filter a file table to yearly files and add `header` and `absent_column`, the first missing required column."""
    headers_df = with_headers(files.filter(is_yearly_file(col("file_name"))))
    return headers_df.withColumn("absent_column", first_absent_column())


def first_absent_column() -> Column:
    """Return the first required column missing from a file's `header`, or null if none is missing."""
    return get(
        array_except(string_array(name.upper() for name in REQUIRED_COLUMNS), "header"),
        0,
    )


def yearly_pieces(files: DataFrame, piece_bytes: int = SPLIT_ABOVE_BYTES) -> DataFrame:
    """Return the yearly files in a file table, dividing those larger than `piece_bytes` into task-sized splits."""
    if not has_inline_content(files):
        return compute_file_splits(materialize(check_headers(files)), piece_bytes)
    yearly_files = files.filter(is_yearly_file(col("file_name")))
    is_large = length("content") > piece_bytes
    return yearly_files.filter(~is_large).unionByName(
        split_into_blocks(yearly_files.filter(is_large), files.drop("content").columns)
    )


def read_yearly_files(
    spark: SparkSession,
    folder: str,
    strict: bool = False,
    columns: Sequence[str] = LISTED_COLUMNS,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> YearlyFiles:
    """Read every yearly file in a folder into folder_id, src_file and `columns`, all as strings.

    A file missing a required column is skipped, or fails the read if `strict` is set. Files larger
    than `split_above` bytes are read in splits of that size, which does not affect the resulting rows.
    """
    files = materialize(check_headers(list_files(spark, folder)))
    is_accepted = col("absent_column").isNull()
    is_large = col("size") > split_above
    file_stats = files.agg(
        count("*").alias("n_files"),
        count("absent_column").alias("n_rejected"),
        F.min(when(~is_accepted, struct("relative_path", "absent_column"))).alias(
            "first_rejected"
        ),
        count_if(is_accepted & is_large).alias("n_large"),
    ).first()
    if file_stats.n_files == 0:
        raise MissingInputError(f"No file in {folder} matches {FILE_PATTERN}.")
    if file_stats.n_rejected:
        message = "{} lacks the required column {}".format(*file_stats.first_rejected)
        if strict:
            raise MissingColumnError(f"{message}.")
        log.warning(
            "%d of %d files are rejected; for one, %s.",
            file_stats.n_rejected,
            file_stats.n_files,
            message,
        )

    splits = files.filter(is_accepted).withColumn("src_file", col("file_name"))
    if file_stats.n_large:
        large_file_splits = compute_file_splits(splits.filter(is_large), split_above)
        splits = splits.filter(~is_large).unionByName(
            large_file_splits, allowMissingColumns=True
        )
    return YearlyFiles(files, decode_cases(splits, ["folder_id", "src_file"], columns))


def unpack_yearly_files(files: DataFrame, folder: str) -> None:
    """Write the yearly files in a packed table to a directory tree that `read_yearly_files` can read."""
    yearly_files = files.filter(is_yearly_file(col("file_name")))
    unpack_files(
        yearly_files,
        folder,
        format_string("folder_id=%d/file_id=%d", "folder_id", "file_id"),
    )
