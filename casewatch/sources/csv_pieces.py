"""Split very large CSV files on record boundaries, without any single task reading a whole file.

Spark does not split multiline CSV files, because an arbitrary line may either start a record or
continue a quoted field. This module scans blocks of lines in parallel for both possible starting
states, unquoted and quoted. A window over the blocks then resolves each block's actual state.
"""

import codecs
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, lead
from pyspark.sql.pandas.types import from_arrow_schema

from casewatch.errors import UnclosedQuoteError
from casewatch.sources import storage
from casewatch.sources.csv_text import (
    MAX_RECORD_BYTES,
    ends_inside_quotes,
    first_record_length,
)
from casewatch.sources.files import repartition_by_size
from casewatch.workspace import materialize

_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "has_text": pa.bool_(),
        "start_if_plain": pa.int64(),
        "start_if_quoted": pa.int64(),
        "ends_quoted_if_plain": pa.bool_(),
        "ends_quoted_if_quoted": pa.bool_(),
    }
)


def compute_file_splits(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Return one row per independently readable split of each file, given its `path`, `size` and `header`.

    A split consists of a `prefix` that repeats the header, followed by `size` bytes from offset `start`.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    block | _scan_block_boundaries(**block)
                    for block in batch.to_pylist()
                ],
                _BLOCK_SCHEMA,
            )

    offsets_expr = f"sequence(0L, greatest(size - 1, 0), {piece_bytes}L)"
    blocks_df = files.selectExpr(
        "path", f"explode({offsets_expr}) AS offset", f"{piece_bytes}L AS size"
    )
    offset_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block with the same end state for both starting states determines the quote state. After it, each
    # block that would end quoted from an unquoted start toggles the state, and all others preserve it.
    toggle_count = count_if("ends_quoted_if_plain").over(
        Window.partitionBy("path", "settled").orderBy("offset")
    )
    boundaries_df = (
        repartition_by_size(blocks_df)
        .mapInArrow(scan_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .withColumn(
            "settled",
            count_if(expr("ends_quoted_if_plain = ends_quoted_if_quoted")).over(
                offset_window
            ),
        )
        .withColumn("ends_quoted", toggle_count % 2 == 1)
        .withColumn("starts_quoted", lag("ends_quoted").over(offset_window))
        .withColumn("start", expr("IF(starts_quoted, start_if_quoted, start_if_plain)"))
        # The header must stay in the first split, even when empty lines precede it.
        .withColumn("after_header", count_if("has_text").over(preceding_window) > 0)
        .where("start = 0 OR start IS NOT NULL AND after_header")
        .select("path", "start", lead("start").over(offset_window).alias("end"))
    )
    header_expr = """concat('"', array_join(transform(header, name -> replace(name, '"', '""')), '","'), '"\\n')"""
    splits_df = materialize(files.join(boundaries_df, "path")).withColumns(
        {
            "size": expr("coalesce(end, size) - start"),
            "prefix": expr(f"binary(IF(start = 0, '', {header_expr}))"),
        }
    )
    if (
        oversized_split := splits_df.where(col("size") > piece_bytes + MAX_RECORD_BYTES)
        .select("path", "start")
        .first()
    ):
        raise UnclosedQuoteError(
            f"A record of {oversized_split.path} after byte {oversized_split.start} has no end in sight."
        )
    return splits_df


def _scan_block_boundaries(path: str, offset: int, size: int) -> dict:
    """Scan the lines that start in a block for their first record offset and final quote state, per starting state."""
    with storage.open_to_read(path) as stream:
        end = _seek_next_line_start(stream, offset + size)
        start = _seek_next_line_start(stream, offset)
        lines = stream.read(end - start)
    unquoted = lines.removeprefix(codecs.BOM_UTF8) if start == 0 else lines
    quoted = b'"' + lines
    continuation_length = first_record_length(quoted)
    return {
        "has_text": _EMPTY_LINES.fullmatch(unquoted) is None,
        "start_if_plain": start,
        "start_if_quoted": continuation_length and start + continuation_length - 1,
        "ends_quoted_if_plain": ends_inside_quotes(unquoted),
        "ends_quoted_if_quoted": ends_inside_quotes(quoted),
    }


def _seek_next_line_start(stream: BinaryIO, offset: int) -> int:
    """Seek to the first line starting at or after `offset`, or to EOF if there is none, and return the position."""
    if offset == 0:
        return stream.seek(0)
    stream.seek(min(offset - 1, stream.seek(0, io.SEEK_END)))
    stream.readline()
    return stream.tell()
