"""A Hamming-distance self-join using anchor points (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman 2012).

The anchors are the codewords of the Hamming(31, 26) code, a perfect covering code: every 31-bit word is
within one bit of exactly one codeword, its nearest anchor. The build side assigns each word to its nearest
anchor. The probe side replicates it to every anchor within the covering radius plus the threshold, so each
word is compared with each of its neighbours at that neighbour's nearest anchor.

A radius-one code over all 64 bits would need about 130,000 replicas per fingerprint at distance four, so the
code is applied to each half instead. Fingerprints within four bits are within two in the low half or within
one in the high half, which takes about 172 replicas in total and misses no pair.
"""

import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
)

from casewatch.llm.texts import concat_ranges, run_starts
from casewatch.workspace import broadcast_if_small, materialize

CODE_BITS = 31
COVERING_RADIUS = 1
TILE_ROWS = 2048

# Rarer words each add at most this many fingerprints to an anchor in range, which is too few to need tiling.
_FREQUENT_WORD_THRESHOLD = 8
_PAIRS_PER_STEP = 1 << 20


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the `fingerprint` pairs within `max_distance`.

    Each task emits a spanning forest of the pairs it finds. The comparisons for a skewed anchor are split
    into tiles of about `tile_rows` build rows by `tile_rows` probe rows, which are distributed across tasks.
    """
    probe_masks = broadcast(_reach(fingerprints.sparkSession, max_distance))
    build_masks = probe_masks.filter(bit_count("flips") <= COVERING_RADIUS)
    # Set the partition count explicitly, because AQE would size these tasks by their input rather than their output.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    words = _split_fingerprints(fingerprints.distinct().repartition(n_partitions))
    tile_plan = broadcast_if_small(
        materialize(_plan_skewed_anchor_tiles(words, probe_masks, tile_rows))
    )

    def assign_cells(flip_masks: DataFrame, is_build_side: bool) -> DataFrame:
        salt_col, replica_col = (
            ("n_rows", "n_columns") if is_build_side else ("n_columns", "n_rows")
        )
        anchored = (
            _assign_anchors(words, flip_masks)
            .join(tile_plan, "anchor", "left")
            .fillna(1, [salt_col, replica_col])
        )
        replicated = anchored.withColumn(
            "other", explode(sequence(lit(0), col(replica_col) - 1))
        )
        tile = [pmod(F.hash("fingerprint"), col(salt_col)), col("other")]
        cell = F.hash("anchor", *(tile if is_build_side else reversed(tile)))
        return replicated.select(
            cell.alias("cell"), "fingerprint", lit(is_build_side).alias("is_resident")
        )

    candidates = (
        assign_cells(build_masks, True)
        .union(assign_cells(probe_masks, False))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return candidates.mapInArrow(
        partial(_link_fingerprint_batches, max_distance=max_distance), "a long, b long"
    )


def _reach(spark: SparkSession, max_distance: int) -> DataFrame:
    """Return the allowed bit-flip masks for each half. A mask maps any word with the same syndrome to an anchor."""
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    rows = [
        {
            "half": half,
            "syndrome": reduce(operator.xor, positions, 0),
            "flips": sum(1 << pos - 1 for pos in positions),
        }
        for half, threshold in enumerate(thresholds)
        for n_flips in range(COVERING_RADIUS + threshold + 1)
        for positions in combinations(range(1, CODE_BITS + 1), n_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Extract a 31-bit word from each half of a fingerprint. Dropping a half's top bit never increases distance."""
    words = [
        shiftright("fingerprint", shift).bitwiseAND((1 << CODE_BITS) - 1)
        for shift in (0, 32)
    ]
    return fingerprints.select(
        "fingerprint", posexplode(array(*words)).alias("half", "word")
    )


def _syndrome(word: Column) -> Column:
    parity_masks = {
        1 << bit: sum(1 << pos - 1 for pos in range(1, CODE_BITS + 1) if pos >> bit & 1)
        for bit in range(CODE_BITS.bit_length())
    }
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * value
        for value, mask in parity_masks.items()
    )


def _assign_anchors(words: DataFrame, flip_masks: DataFrame) -> DataFrame:
    codeword = col("word").bitwiseXOR(col("flips"))
    joined = words.withColumn("syndrome", _syndrome(col("word"))).join(
        flip_masks, ["half", "syndrome"]
    )
    return joined.withColumn("anchor", codeword * 2 + col("half"))


def _plan_skewed_anchor_tiles(
    words: DataFrame, probe_masks: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the skewed anchors with bucket counts for their build side (n_rows) and probe side (n_columns)."""

    def count_buckets(n_fingerprints: Column) -> Column:
        return greatest(ceil(F.sum(n_fingerprints) / tile_rows), lit(1)).cast("int")

    frequent_words = (
        words.groupBy("half", "word")
        .count()
        .filter(col("count") >= _FREQUENT_WORD_THRESHOLD)
    )
    build_count = when(bit_count("flips") <= COVERING_RADIUS, col("count"))
    by_anchor = _assign_anchors(frequent_words, probe_masks).groupBy("anchor")
    return by_anchor.agg(
        count_buckets(build_count).alias("n_rows"),
        count_buckets(col("count")).alias("n_columns"),
    ).filter("n_columns > 1")


def _link_fingerprint_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for rows in _rebatch_by_cell(batches):
        for pairs in _find_close_pairs(*rows, max_distance):
            buffer.append(pairs)
            n_buffered += pairs.shape[1]
            if n_buffered >= _PAIRS_PER_STEP:
                yield _build_spanning_forest(np.hstack(buffer))
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_spanning_forest(np.hstack(buffer))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of batches sorted by cell, splitting only at cell boundaries."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        complete, remainder = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield remainder


def _find_close_pairs(
    cells: np.ndarray,
    fingerprints: np.ndarray,
    is_build_side: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    build_indices = np.flatnonzero(is_build_side)
    cell_starts = np.searchsorted(cells, cells[build_indices])
    cell_sizes = np.searchsorted(cells, cells[build_indices], "right") - cell_starts
    for chunk in np.split(
        np.arange(len(build_indices)),
        run_starts(np.cumsum(cell_sizes) // _PAIRS_PER_STEP)[1:],
    ):
        left = np.repeat(fingerprints[build_indices[chunk]], cell_sizes[chunk])
        right = fingerprints[concat_ranges(cell_starts[chunk], cell_sizes[chunk])]
        is_close = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        if is_close.any():
            yield np.stack([left[is_close], right[is_close]])


def _build_spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component, omitting self-loops."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_child], "b": nodes[roots][is_child]})
