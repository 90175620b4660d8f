"""Streaming CSV parsing on executors, for cases that Spark's CSV reader does not support.

Spark cannot read a CSV file inside an archive or a binary column, does not expose per-file headers,
and does not distinguish an empty trailing field from a missing one.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from casewatch.errors import UnclosedQuoteError
from casewatch.layout import LISTED_COLUMNS, MISSING_TOKENS
from casewatch.sources.files import (
    inspect_files,
    iter_file_streams,
    source_columns,
    repartition_by_size,
)

StreamOpener = Callable[[BinaryIO], AbstractContextManager[BinaryIO]]

BLOCK_BYTES = 2 * 1024 * 1024
RECORDS_PER_BATCH = 5_000
MAX_RECORD_BYTES = 256 * 1024 * 1024

# A quote is literal unless it starts a field, in which case quoting lasts until the next quote that is not doubled.
_QUOTING = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"'
_UP_TO_UNCLOSED_QUOTE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTING)
_FIRST_RECORD = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTING)
# Lines end in LF or CRLF, so a lone CR is data. The second pattern matches quoted fields and fields with a lone CR.
_LONE_CR = re.compile(rb"\r(?!\n)")
_SPECIAL_FIELD = re.compile(
    rb'(?<![^,\n])(?="|[^,\r\n]*+\r(?!\n))(?:"(?P<quoted>(?:[^"]++|"")*+)"?)?(?P<plain>(?:[^,\r\n]++|\r(?!\n))*+)'
)

_HEADER_BYTES = 1024
_RECORD_STAT_COLUMNS = ("n_columns", "n_records", "n_short", "n_long", "n_multiline")


def with_headers(files: DataFrame) -> DataFrame:
    """Add `header`, the column names in each file's first record. Only the start of each file is read."""
    header_schema = pa.schema({"header": pa.list_(pa.string())})
    return inspect_files(
        files, lambda stream: {"header": read_header(stream)}, header_schema
    )


def read_header(stream: BinaryIO) -> list[str]:
    """Return the column names in a file's first record. Runs on executors."""
    return _parse_header(_split_header_and_body(stream, _HEADER_BYTES)[0])


def with_record_stats(files: DataFrame) -> DataFrame:
    """Add n_columns, n_records, and counts of records with too few fields, too many fields or multiple lines."""

    def compute_stats(stream: BinaryIO) -> dict:
        header_line, blocks = _split_header_and_body(stream, BLOCK_BYTES)
        names = [str(index) for index, _ in enumerate(_parse_header(header_line))]
        convert_options = arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.binary())
        )
        counts = dict.fromkeys(_RECORD_STAT_COLUMNS, 0) | {"n_columns": len(names)}
        for block in filter(None, blocks):
            table, invalid_rows = _parse_records(block, names, convert_options)
            counts["n_records"] += len(table) + len(invalid_rows)
            if b'"' in block:
                has_newline = reduce(
                    pc.or_,
                    (pc.match_substring(column, "\n") for column in table.columns),
                )
                counts["n_multiline"] += pc.sum(has_newline, min_count=0).as_py()
            for row in invalid_rows:
                counts["n_short" if row.actual_columns < len(names) else "n_long"] += 1
                counts["n_multiline"] += "\n" in row.text
        return counts

    return inspect_files(
        files, compute_stats, pa.schema(dict.fromkeys(_RECORD_STAT_COLUMNS, pa.int64()))
    )


def decode_cases(
    files: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = LISTED_COLUMNS,
    opener: StreamOpener = nullcontext,
) -> DataFrame:
    """Return one row per CSV record with the file's `keys`, then `columns` resolved against that file's header.

    Missing fields and missing-value tokens become null. `opener` opens the CSV from a file's raw stream.
    """
    source_df = files.select(*keys, *source_columns(files.columns))
    record_schema = pa.schema(dict.fromkeys(columns, pa.string()))

    def iter_tables(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for index, stream in enumerate(iter_file_streams(batch)):
            with opener(stream) as csv_stream:
                for table in filter(len, _iter_arrow_tables(csv_stream, record_schema)):
                    key_arrays = [
                        pa.repeat(batch[key][index], len(table)) for key in keys
                    ]
                    yield pa.table(
                        key_arrays + table.columns, names=[*keys, *record_schema.names]
                    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(chain.from_iterable(map(iter_tables, batches)))

    schema = StructType(
        source_df.schema.fields[: len(keys)] + from_arrow_schema(record_schema).fields
    )
    return repartition_by_size(source_df).mapInArrow(decode_batches, schema)


def split_into_blocks(
    files: DataFrame, keys: Sequence[str], opener: StreamOpener = nullcontext
) -> DataFrame:
    """Stream each CSV into small inline blocks that repeat its header, and shuffle them for parallel parsing."""
    source_df = files.select(*keys, *source_columns(files.columns))
    schema = (
        StructType(source_df.schema.fields[: len(keys)])
        .add("block_no", "long")
        .add("content", "binary")
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, stream in enumerate(iter_file_streams(batch)):
                key_arrays = batch.select(keys).slice(index, 1).columns
                with opener(stream) as csv_stream:
                    header_line, blocks = _split_header_and_body(
                        csv_stream, BLOCK_BYTES
                    )
                    for block_no, block in enumerate(blocks):
                        yield pa.record_batch(
                            [*key_arrays, [block_no], [header_line + block]],
                            names=schema.names,
                        )

    return (
        repartition_by_size(files)
        .mapInArrow(split_files, schema)
        .repartition(*keys, "block_no")
        .drop("block_no")
    )


def ends_inside_quotes(lines: bytes) -> bool:
    """Return whether `lines`, starting at a record boundary, end inside a quoted field."""
    return b'"' in lines and _UP_TO_UNCLOSED_QUOTE.match(lines).end() < len(lines)


def first_record_length(lines: bytes) -> int | None:
    """Return the number of bytes through the first unquoted line ending, or None if there is none."""
    record = _FIRST_RECORD.match(lines)
    return record and record.end()


def _parse_header(header_line: bytes) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([header_line.decode()]))


def _iter_record_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks of complete records, stripping the BOM, replacing invalid UTF-8 and quoting lone CRs."""
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    while block := stream.read(block_bytes) + stream.readline():
        continuation = bytearray()
        in_quotes = ends_inside_quotes(block)
        while in_quotes and (line := stream.readline()):
            continuation += line
            in_quotes = ends_inside_quotes(b'"' + line)
            if len(continuation) > MAX_RECORD_BYTES:
                raise UnclosedQuoteError(
                    f"A quoted field is still open after {MAX_RECORD_BYTES} bytes."
                )
        block = (block + continuation).decode(errors="replace").encode()
        yield (
            _SPECIAL_FIELD.sub(_quote_lone_cr, block)
            if _LONE_CR.search(block)
            else block
        )


def _quote_lone_cr(field: re.Match) -> bytes:
    """Quote a field that contains an unquoted CR, which Arrow would treat as a record terminator."""
    quoted, unquoted = field.groups(b"")
    return (
        b'"%s%s"' % (quoted, unquoted.replace(b'"', b'""'))
        if b"\r" in unquoted
        else field[0]
    )


def _split_header_and_body(
    stream: BinaryIO, block_bytes: int
) -> tuple[bytes, Iterator[bytes]]:
    blocks = _iter_record_blocks(stream, block_bytes)
    first_block = next(filter(None, (block.lstrip(b"\r\n") for block in blocks)), b"")
    header_length = first_record_length(first_block) or len(first_block)
    return first_block[:header_length], chain([first_block[header_length:]], blocks)


def _parse_records(
    records: bytes, names: list[str], convert_options: arrow_csv.ConvertOptions
) -> tuple[pa.Table, list]:
    """Return a table of the records with the expected field count, and an `InvalidRow` for each other record."""
    invalid_rows = []

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    read_options = arrow_csv.ReadOptions(
        column_names=names, block_size=len(records) + 2, use_threads=False
    )
    parse_options = arrow_csv.ParseOptions(
        newlines_in_values=True, invalid_row_handler=collect_invalid_row
    )
    return (
        arrow_csv.read_csv(
            pa.BufferReader(b"\n" + records),
            read_options,
            parse_options,
            convert_options,
        ),
        invalid_rows,
    )


def _iter_arrow_tables(stream: BinaryIO, schema: pa.Schema) -> Iterator[pa.Table]:
    """Yield tables of the `schema` columns. Records with the wrong field count are padded or truncated and reparsed."""
    header_line, blocks = _split_header_and_body(stream, BLOCK_BYTES)
    header = _parse_header(header_line)
    types = {field.name.upper(): field.type for field in schema}
    convert_options = arrow_csv.ConvertOptions(
        column_types=types,
        include_columns=list(types),
        include_missing_columns=True,
        null_values=MISSING_TOKENS,
        strings_can_be_null=True,
    )
    for block in filter(None, blocks):
        table, invalid_rows = _parse_records(block, header, convert_options)
        yield table
        if invalid_rows:
            yield _parse_records(
                _pad_or_truncate_records(
                    [row.text for row in invalid_rows], len(header)
                ),
                header,
                convert_options,
            )[0]


def _pad_or_truncate_records(records: list[str], n_fields: int) -> bytes:
    """Return the records as CSV bytes, each padded or truncated to `n_fields` fields."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (fields + [""] * n_fields)[:n_fields] for fields in csv.reader(records)
    )
    return buffer.getvalue().encode()


def _coalesce_batches(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Concatenate small tables into larger batches to reduce Spark's per-batch overhead."""
    for first in tables:
        buffered, n_records = [first], len(first)
        while n_records < RECORDS_PER_BATCH and (table := next(tables, None)):
            buffered.append(table)
            n_records += len(table)
        yield from pa.concat_tables(buffered).combine_chunks().to_batches()
