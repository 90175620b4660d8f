"""Pack tokenized documents into training sequences, splitting only those that are too long (Ding et al. 2024).

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A partition that reaches
its lower bound is certified optimal and is not repacked. The remaining partitions are rebalanced in pairs:
one receives the fuller sequences and the other the emptier ones, and both are repacked. This consolidates
unused capacity until entire sequences can be eliminated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from casewatch.llm.bins import best_fit_decreasing, lower_bound
from casewatch.llm.encoding import SLICE_BYTES, broadcast_encoder
from casewatch.llm.texts import (
    concat_ranges,
    split_batches_by_bytes,
    text_bytes,
    to_binary_array,
    temp_column_name,
    with_struct_fields,
)
from casewatch.workspace import broadcast_if_small, materialize

SEQUENCE_TOKENS = 4096
PARTITION_PIECES = 20_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = "item long, length long, part long, bin long, offset long, n_sequences long, lower_bound long"


@dataclass(frozen=True)
class PackingResult:
    """Packed `pieces` (with sequence_id and offset) and per-partition `certificates` (n_sequences, lower_bound)."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return the packed sequences. See `assemble_sequences`."""
        return assemble_sequences(self.pieces)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' doc_ids, offsets and concatenated token_ids in offset order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = unhex(
        array_join(transform("parts.token_ids", lambda ids: F.hex(ids)), "")
    ).alias("token_ids")
    array_columns = expr("parts.doc_id AS doc_ids"), expr("parts.offset AS offsets")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *array_columns, token_ids)
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result every `capacity` tokens.

    Returns doc_id, piece (zero-based), start (offset in the document), length, and token_ids as little-endian uint32.
    A null or empty text yields one piece containing only `end_id`. Duplicate rows and rows with a null doc_id are
    processed normally, empty input gives empty output, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            piece_ids = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[rows] + piece_ids * capacity, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_ids.astype(np.int32),
                    "start": piece_ids * capacity,
                    "length": np.diff(bounds),
                    "token_ids": to_binary_array(token_ids.astype("<u4"), bounds),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
) -> PackingResult:
    """Bin-pack rows by their `length` (1 to `capacity` tokens), assigning each a sequence_id and an offset.

    Each partition has about `partition_pieces` rows. Rebalancing stops when at most one partition exceeds its
    lower bound, or when a round neither eliminates a sequence nor certifies a partition. Duplicate rows are
    placed separately, and other columns are preserved. Raises ValueError for a null or out-of-range length.
    """
    item_col = temp_column_name()
    placement_col = temp_column_name()
    indexed = materialize(pieces.withColumn(item_col, monotonically_increasing_id()))
    items = indexed.select(col(item_col).alias("item"), col("length").cast("long"))
    n_items, n_valid = items.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_items:
        raise ValueError(
            f"{n_items - n_valid} pieces do not have a length of 1 to {capacity}."
        )
    n_partitions = max(1, -(-n_items // partition_pieces))
    packed = _pack_until_certified(
        items.withColumn("part", pmod(xxhash64("item"), lit(n_partitions))), capacity
    )

    sequence_id = (col("bin") * n_partitions + col("part")).alias("sequence_id")
    placements = packed.select(
        col("item").alias(item_col), struct(sequence_id, "offset").alias(placement_col)
    )
    return PackingResult(
        with_struct_fields(indexed.join(placements, item_col), col(placement_col)).drop(
            item_col, placement_col
        ),
        _certificates(packed),
    )


def _pack_until_certified(items: DataFrame, capacity: int) -> DataFrame:
    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        return _build_placement_table(
            table,
            table["part"][0],
            best_fit_decreasing(table["length"].to_numpy(), capacity),
            capacity,
        )

    def rebalance(table: pa.Table) -> pa.Table:
        return _rebalance_partition_pair(table.sort_by("item"), capacity)

    gap = col("n_sequences") - col("lower_bound")
    current = materialize(
        items.groupBy("part").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )
    certified, previous_counts = [], None
    while True:
        certificates = materialize(_certificates(current))
        n_uncertified, n_sequences, n_uncertified_sequences = certificates.agg(
            count_if(gap > 0),
            F.sum("n_sequences"),
            F.sum(when(gap > 0, col("n_sequences"))),
        ).first()
        if n_uncertified < 2 or previous_counts == (n_uncertified, n_sequences):
            return reduce(DataFrame.union, certified, current)
        previous_counts = n_uncertified, n_uncertified_sequences
        certified.append(current.filter(gap == 0))
        pair_id = floor(
            (
                row_number().over(Window.orderBy(xxhash64("part", lit(len(certified)))))
                - 1
            )
            / 2
        )
        pairs = broadcast_if_small(
            certificates.filter(gap > 0).select("part", pair_id.alias("pair")),
            n_uncertified,
        )
        current = materialize(
            current.join(pairs, "part")
            .groupBy("pair")
            .applyInArrow(rebalance, _PLACEMENT_SCHEMA)
        )


def _certificates(placements: DataFrame) -> DataFrame:
    return placements.filter("bin = 0 AND offset = 0").select(
        "part", "n_sequences", "lower_bound"
    )


def _rebalance_partition_pair(table: pa.Table, capacity: int) -> pa.Table:
    """Split a pair's sequences into a fuller and an emptier partition, each with about half the pieces, and repack."""
    lengths, (partition_ids, sides) = table["length"].to_numpy(), np.unique(
        table["part"].to_numpy(), return_inverse=True
    )
    bins = _renumber_bins(2 * table["bin"].to_numpy() + sides)
    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    n_pieces = np.bincount(bins)[fullest_first]
    side_by_bin = np.empty_like(fullest_first)
    side_by_bin[fullest_first] = (
        (np.cumsum(n_pieces) - n_pieces) * len(partition_ids) // len(table)
    )
    packed_tables = []
    for side in np.unique(side_by_bin):
        rows = np.flatnonzero(side_by_bin[bins] == side)
        repacked = _repack(lengths[rows], _renumber_bins(bins[rows]), capacity)
        packed_tables.append(
            _build_placement_table(
                table.take(rows), pa.scalar(partition_ids[side]), repacked, capacity
            )
        )
    return pa.concat_tables(packed_tables)


def _repack(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Rerun best-fit decreasing on the underfilled bins and on all bins. Return the best of these and the original."""
    is_underfilled = np.bincount(bins, lengths)[bins] < capacity
    partial_repack = bins.copy()
    partial_repack[is_underfilled] = len(bins) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    return min(
        _renumber_bins(partial_repack),
        best_fit_decreasing(lengths, capacity),
        bins,
        key=np.max,
    )


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]


def _build_placement_table(
    table: pa.Table, partition_id: pa.Scalar, bins: np.ndarray, capacity: int
) -> pa.Table:
    order = np.lexsort([-table["length"].to_numpy(), bins])
    table, bins = table.take(order), bins[order]
    lengths = table["length"].to_numpy()
    starts = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "item": table["item"],
            "length": lengths,
            "part": pa.repeat(partition_id, len(table)),
            "bin": bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
            "n_sequences": np.full(len(table), bins[-1] + 1),
            "lower_bound": np.full(len(table), lower_bound(lengths, capacity)),
        }
    )
