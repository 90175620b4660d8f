"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

A folder contains shards of consecutive documents, each stored as three little-endian files:

- `<shard>.tokens`: the token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- `<shard>.offsets`: each document's start offset in the shard, followed by the final end offset, as uint64;
- `<shard>.doc_ids`: the document ids as int64. Documents with a null id come last and have no entry.

The Parquet table `index` lists the shards with their `position` in the corpus, `dtype`, `n_docs`, `n_tokens`
and `base`, the number of tokens in all earlier shards. It is written last and references only files from
successful task attempts, so readers never see partial output from a lost executor.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from casewatch import folders
from casewatch.errors import UnsafeOverwriteError
from casewatch.llm.encoding import SLICE_BYTES, Encoder, broadcast_encoder
from casewatch.llm.texts import (
    run_starts,
    split_batches_by_bytes,
    text_bytes,
    to_binary_array,
)
from casewatch.sources import storage

_TOKENS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "position int, shard string, dtype string, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    n_shards: int | None = None,
) -> None:
    """Tokenize every row, append `eos_token_id`, and write the token ids in ascending doc_id order.

    Without `n_shards`, shards are sized like shuffle partitions. Rows with the same doc_id are ordered by text
    hash, duplicate rows are kept, and null ids sort last. A null or empty text is encoded as just `eos_token_id`,
    and long texts are never truncated or split across shards. An empty DataFrame produces a corpus with no shards.
    Columns other than doc_id and text are ignored. The folder must not already contain a completed corpus.
    """
    spark = docs.sparkSession
    root = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{root}/index/_SUCCESS"):
        raise UnsafeOverwriteError(f"{folder} already holds a tokenized corpus.")
    get_encoder = broadcast_encoder(spark, tokenizer_file, eos_token_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_bytes(batches, SLICE_BYTES)
        for first_chunk in chunks:
            entry = _write_shard(
                chain([first_chunk], chunks),
                root,
                first_chunk["position"][0].as_py(),
                get_encoder(),
            )
            yield pa.RecordBatch.from_pylist([entry]).add_column(
                0, "position", first_chunk["position"][:1]
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    # Hashing spreads a skewed doc_id across shards without collecting full texts to sample the range boundaries.
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sharded_df = (
        texts_df.repartitionByRange(n_shards, *sort_keys)
        if n_shards
        else texts_df.repartitionByRange(*sort_keys)
    )
    sorted_df = sharded_df.sortWithinPartitions(*sort_keys).withColumn(
        "position", spark_partition_id()
    )
    base = F.sum("n_tokens").over(Window.orderBy("position")) - col("n_tokens")
    sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).withColumn(
        "base", base
    ).write.parquet(f"{root}/index", mode="append")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, `start` offset in the corpus, n_tokens, token_ids (little-endian uint32)."""
    root = folders.qualify_path(spark, folder)
    index_df = spark.read.parquet(f"{root}/index")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from Shard(root, entry["shard"], entry["dtype"]).batches(
                entry["base"]
            )

    return index_df.repartition(max(1, index_df.count())).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class Shard:
    """Reader for one shard under the qualified path `root`. `shard[i]` returns the token ids of its i-th document."""

    def __init__(self, root: str, name: str, dtype: str):
        self._dtype = np.dtype(dtype)
        self._tokens = _open_input_file(f"{root}/{name}.tokens")
        self.offsets = np.frombuffer(
            _open_input_file(f"{root}/{name}.offsets").read_buffer(), "<u8"
        ).view(np.int64)
        self.doc_ids = np.frombuffer(
            _open_input_file(f"{root}/{name}.doc_ids").read_buffer(), "<i8"
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids between two offsets in the shard."""
        self._tokens.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * self._dtype.itemsize), self._dtype
        )

    def batches(self, base: int) -> Iterator[pa.RecordBatch]:
        """Yield record batches in the `read_token_files` schema, given the shard's corpus offset `base`."""
        doc_ids = pa.concat_arrays(
            [
                pa.array(self.doc_ids),
                pa.nulls(len(self) - len(self.doc_ids), pa.int64()),
            ]
        )
        for start, end in pairwise(
            [*run_starts(self.offsets[:-1] // _TOKENS_PER_BATCH), len(self)]
        ):
            offsets = self.offsets[start : end + 1]
            token_ids = to_binary_array(
                self.tokens(offsets[0], offsets[-1]).astype("<u4"), offsets - offsets[0]
            )
            columns = [
                doc_ids[start:end],
                base + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )


def _open_input_file(uri: str) -> pa.NativeFile:
    """Open a file, using a memory map on the local filesystem and range reads on any other."""
    filesystem, path = storage.resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _write_shard(
    parts: Iterator[pa.RecordBatch], root: str, position: int, encoder: Encoder
) -> dict:
    name = f"shard-{position:06d}-{uuid.uuid4().hex}"
    filesystem, path_prefix = storage.resolve_filesystem(f"{root}/{name}")
    filesystem.create_dir(posixpath.dirname(path_prefix))
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path_prefix}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in parts:
            token_ids, offsets = encoder.encode(batch["text"])
            tokens_file.write(token_ids)
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    return {
        "shard": name,
        "dtype": encoder.dtype.str,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
