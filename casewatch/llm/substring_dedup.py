"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

1. `shared_passages` filters out text that is guaranteed unique, and labels the rest so that identical
   windows share a label.
2. Passages are deduplicated and hash-partitioned into shards by label. Passages with a skewed label,
   such as one from a huge group of near-duplicates, are first split into smaller passages.
3. Each shard is streamed through an external-memory suffix sort. Suffixes that share a full window end up
   adjacent, which identifies the earliest document containing each window.
4. Windows that occur in an earlier document are removed from each document.
"""

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from casewatch.llm import relays, shared_passages
from casewatch.llm.shard_search import MAX_DOC_ID, ORIGINS_SCHEMA, find_origins
from casewatch.llm.spill import SpillConfig
from casewatch.llm.texts import flatten, text_bytes, to_binary_array
from casewatch.workspace import (
    broadcast_if_small,
    materialize,
    new_folder,
    scratch_folder,
)

WINDOW_BYTES = 50
# Each bundle sends one request row to each slot. Both counts scale with the square root of the input size, giving one
# request row per this many bytes of text, until bundles reach the per-task size limit at 2 TB of input.
# Above that slot count, requests are routed through `relays`, whose two hops each maintain this rate up to 32 PB.
BYTES_PER_REQUEST_ROW = 8 * 1024
MAX_BUNDLE_BYTES = 128 * 1024 * 1024
MAX_DIRECT_SLOTS = MAX_BUNDLE_BYTES // BYTES_PER_REQUEST_ROW
SHARD_BYTES = 1024 * 1024
MAX_LABEL_BYTES = 4 * 1024 * 1024
SORT_MEMORY_BYTES = 96 * 1024 * 1024

# With SHA-256 truncated to this length, the probability of any collision among a trillion passages is about 10^-15.
_DIGEST_BYTES = 16
_BUNDLE_SCHEMA = "row long, doc_id long, text binary, bundle long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bundle_bytes: int | None = None,
    max_label_bytes: int = MAX_LABEL_BYTES,
    sort_memory_bytes: int = SORT_MEMORY_BYTES,
    max_direct_slots: int = MAX_DIRECT_SLOTS,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller doc_id.

    Returns doc_id, n_bytes, the maximal `removed` byte spans (end exclusive) and the `kept` bytes for each
    row. Text is processed as UTF-8 bytes, so a span may split a multi-byte character. Repeats within a document are
    kept, and rows with the same doc_id are not deduplicated against each other. Null ids sort last.
    Null text is treated as empty, and long texts are not truncated. Empty input returns no rows, and other columns
    are ignored.

    The four size parameters only affect how work is partitioned. Bundle size is derived from the input size by default,
    sorts spill to the shared directory above `sort_memory_bytes`, and requests use relays above `max_direct_slots`.
    """
    if window < shared_passages.PIECE_BYTES:
        raise ValueError(
            f"The window must have at least {shared_passages.PIECE_BYTES} bytes."
        )
    input_bytes = docs.agg(F.sum(length(text_bytes()))).first()[0] or 1
    bundle_bytes = bundle_bytes or min(
        math.isqrt(input_bytes * BYTES_PER_REQUEST_ROW), MAX_BUNDLE_BYTES
    )
    bundles = _store_bucketed_bundles(docs, bundle_bytes)
    n_slots = math.ceil(input_bytes / bundle_bytes)
    find_candidates = (
        _candidate_passages if n_slots <= max_direct_slots else _relayed_passages
    )
    passages, n_bytes = _split_skewed_labels(
        find_candidates(bundles, window, n_slots), window, max_label_bytes
    )
    n_shards = max(n_bytes // SHARD_BYTES, 4 * _get_shuffle_partitions(docs))
    origins = _find_first_occurrences(passages, window, n_shards, sort_memory_bytes)

    duplicates = passages.join(origins.hint("merge"), "digest").filter(
        "origin < doc_id"
    )
    spans = duplicates.selectExpr(
        "bundle", "row", "start + first AS start", "start + end AS end"
    )
    texts = bundles.select("bundle", "row", "doc_id", "text")
    return (
        texts.groupBy("bundle")
        .cogroup(spans.groupBy("bundle"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _store_bucketed_bundles(docs: DataFrame, bundle_bytes: int) -> DataFrame:
    """Assign row ids and write the rows bucketed by bundle, so that later stages avoid shuffling full texts."""

    def assign_bundle_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_row_id, n_bytes = None, 0
        for batch in batches:
            first_row_id = (
                batch["row"][0].as_py() if first_row_id is None else first_row_id
            )
            offsets = np.cumsum([n_bytes, *pc.binary_length(batch["text"]).to_pylist()])
            yield batch.append_column(
                "bundle", pa.array(first_row_id + offsets[:-1] // bundle_bytes)
            )
            n_bytes = offsets[-1]

    spark = docs.sparkSession
    table = f"bundles_{uuid.uuid4().hex}"
    rows = docs.select(
        monotonically_increasing_id(), col("doc_id").cast("long"), text_bytes()
    )
    bundles = rows.toDF("row", "doc_id", "text").mapInArrow(
        assign_bundle_ids, _BUNDLE_SCHEMA
    )
    writer = bundles.write.format("parquet").bucketBy(
        _get_shuffle_partitions(docs), "bundle"
    )
    writer.saveAsTable(table, path=new_folder(spark, "bundles"), compression="zstd")
    try:
        return spark.table(table)
    finally:
        # Dropping an external table removes only its catalog entry, not its data files.
        spark.sql(f"DROP TABLE {table}")


def _group_by_bundle(bundles: DataFrame) -> GroupedData:
    return bundles.withColumn("doc_id", coalesce("doc_id", lit(MAX_DOC_ID))).groupBy(
        "bundle"
    )


def _build_requests(bundles: DataFrame, window: int, n_slots: int) -> DataFrame:
    def build_bundle_requests(bundle: pa.Table) -> pa.Table:
        return shared_passages.build_minimizer_requests(bundle, window, n_slots)

    return _group_by_bundle(bundles).applyInArrow(
        build_bundle_requests, shared_passages.MINIMIZER_REQUEST_SCHEMA
    )


def _candidate_passages(bundles: DataFrame, window: int, n_slots: int) -> DataFrame:
    """Return every potentially duplicated passage with its position, label and content `digest`."""

    def extract(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
        return shared_passages.extract_passages(
            bundle, bundle_responses, window, n_slots
        )

    requests = _build_requests(bundles, window, n_slots)
    responses = requests.groupBy("slot").applyInArrow(
        shared_passages.answer, shared_passages.MINIMIZER_REQUEST_SCHEMA
    )
    passages = (
        _group_by_bundle(bundles)
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(extract, shared_passages.PASSAGE_SCHEMA)
    )
    return _stored(passages)


def _relayed_passages(bundles: DataFrame, window: int, n_slots: int) -> DataFrame:
    """Return the same passages as `_candidate_passages`, routing requests and responses through relays."""

    def extract(bundle: pa.Table, packets: pa.Table) -> pa.Table:
        return shared_passages.extract_passages(
            bundle, relays.unpack_packets(packets), window, n_slots
        )

    responses = relays.build_response_packets(
        relays.build_request_packets(_group_by_bundle(bundles), window, n_slots),
        n_slots,
    )
    passages = (
        _group_by_bundle(bundles)
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(extract, shared_passages.PASSAGE_SCHEMA)
    )
    return _stored(passages)


def _stored(passages: DataFrame) -> DataFrame:
    path = new_folder(passages.sparkSession, "passages")
    _with_passage_digest(passages).write.parquet(path, compression="zstd")
    return passages.sparkSession.read.parquet(path)


def _with_passage_digest(passages: DataFrame) -> DataFrame:
    return passages.withColumn(
        "digest", substring(unhex(sha2("passage", 256)), 1, _DIGEST_BYTES)
    )


def _split_skewed_labels(
    passages: DataFrame, window: int, max_label_bytes: int
) -> tuple[DataFrame, int]:
    """Split passages with skewed labels, first by minimizer and then, if still skewed, into single windows.

    Also returns the total size in bytes of the resulting distinct passages.
    """
    is_skewed = col("n_bytes") > max_label_bytes
    unskewed_parts, total_bytes = [], 0
    for split_fn in (_by_minimizer, _by_window, None):
        distinct = passages.select(
            "label", F.hash("digest"), length("passage").alias("n_bytes")
        ).distinct()
        label_sizes = materialize(
            distinct.groupBy("label").agg(F.sum("n_bytes").alias("n_bytes"))
        )
        n_skewed, n_bytes = label_sizes.agg(
            count_if(is_skewed), F.sum(when(~is_skewed, col("n_bytes")))
        ).first()
        total_bytes += n_bytes or 0
        if not n_skewed or not split_fn:
            break
        skewed_labels = broadcast_if_small(
            label_sizes.filter(is_skewed).select("label"), n_skewed
        )
        unskewed_parts.append(passages.join(skewed_labels, "label", "left_anti"))
        passages = _stored(
            split_fn(passages.join(skewed_labels, "label", "left_semi"), window)
        )
    return reduce(DataFrame.unionByName, unskewed_parts, passages), total_bytes


def _by_minimizer(passages: DataFrame, window: int) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from shared_passages.split_by_minimizer(batch, window).to_batches()

    return passages.mapInArrow(split_passages, shared_passages.PASSAGE_SCHEMA)


def _by_window(passages: DataFrame, window: int) -> DataFrame:
    window_text = substring("passage", col("skip") + 1, window)
    exploded = passages.withColumn(
        "skip", explode(sequence(lit(0), length("passage") - window))
    )
    window_cols = {
        "start": expr("start + skip"),
        "label": xxhash64(window_text),
        "passage": window_text,
    }
    return exploded.withColumns(window_cols).drop("skip")


def _find_first_occurrences(
    passages: DataFrame, window: int, n_shards: int, sort_memory_bytes: int
) -> DataFrame:
    """Return byte ranges of each distinct passage, with the earliest document (`origin`) containing their windows."""
    distinct = passages.groupBy("label", "passage").agg(F.min("doc_id").alias("doc_id"))
    shards = (
        _with_passage_digest(distinct)
        .withColumn("shard", pmod(xxhash64("label"), lit(n_shards)))
        .drop("label")
    )
    with scratch_folder(passages.sparkSession, "suffix-sort") as spill_dir:

        def search_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return find_origins(
                shard, window, SpillConfig(spill_dir, sort_memory_bytes)
            )

        return materialize(
            shards.groupBy("shard").applyInArrow(search_shard, ORIGINS_SCHEMA)
        )


def _remove_spans(bundle: pa.Table, cuts: pa.Table) -> pa.Table:
    data, offsets = flatten(bundle["text"])
    doc_indices = pc.index_in(cuts["row"], bundle["row"].combine_chunks()).to_numpy()
    # Leave a one-byte gap after each document so that spans from adjacent documents are not merged.
    bases = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(bases[doc_indices] + cuts[name].to_numpy()) for name in ("start", "end")
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])

    doc_indices, span_offsets = np.searchsorted(
        bases, starts, "right"
    ) - 1, np.searchsorted(starts, bases)
    spans = pa.StructArray.from_arrays(
        [starts - bases[doc_indices], ends - bases[doc_indices]], ["start", "end"]
    )
    lengths = np.diff(
        np.column_stack([starts - doc_indices, ends - doc_indices]).ravel(),
        prepend=0,
        append=len(data),
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return pa.table(
        {
            "doc_id": bundle["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                kept_bytes,
                offsets - np.append(0, np.cumsum(ends - starts))[span_offsets],
            ),
        }
    )
