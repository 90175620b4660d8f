"""Helpers for applying Python functions to document text in Arrow batches and adding the results as columns."""

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

Tool = TypeVar("Tool")


def text() -> Column:
    """Return the `text` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text().cast("binary")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct(col("doc_id").alias("doc_id"), xxhash64(text()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = temp_column_name()
    struct_df = docs.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def map_texts(func: Callable[[bytes], Any], return_type: pa.DataType) -> Column:
    """Apply `func` to each document's UTF-8 bytes with an Arrow UDF."""

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on its result.
    return arrow_udf(apply_batch, from_arrow_type(return_type)).asNondeterministic()(
        text_bytes()
    )


def map_text_batches(
    func: Callable[[list[bytes]], Iterable], return_type: pa.DataType, slice_bytes: int
) -> Column:
    """Like `map_texts`, but call `func` on batches of about `slice_bytes` bytes of text."""

    def apply_batch(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], slice_bytes
        )
        return pa.array(
            [value for batch in batches for value in func(batch["text"].to_pylist())],
            return_type,
        )

    return arrow_udf(apply_batch, from_arrow_type(return_type)).asNondeterministic()(
        text_bytes()
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Return a getter that lazily calls `factory(*args)` once per worker, whose tasks share the object and its caches.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        state = broadcast.value
        if "tool" not in state:
            # Workers are reused across jobs, so free the caches of earlier resources before they accumulate.
            gc.collect()
            pa.default_memory_pool().release_unused()
            state["tool"] = factory(*state["arguments"])
        return state["tool"]

    return get_resource


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, count in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, count)


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as one flat `dtype` array, along with their start offsets and the final end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run: index 0 and every index where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
