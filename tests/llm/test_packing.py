import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewatch.llm import queries
from casewatch.llm.bins import best_fit_decreasing, lower_bound
from casewatch.llm.encoding import tokenizer_path
from casewatch.llm.packing import _certificates, tokenize_into_pieces, pack
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    normalize_rows,
    with_conflicting_columns,
)


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def next_fit(order) -> int:
        n_bins = remaining = 0
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(next_fit, permutations(lengths)))


def count_valid_sequences(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        chunks = np.split(token_ids, range(capacity, len(token_ids), capacity))
        pieces += [
            (doc_id, i, i * capacity, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return pieces


def test_best_fit_assigns_each_item_to_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10).tolist() == [
        1,
        0,
        1,
        1,
        0,
    ]


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 6))])
        bins = best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            lengths.sum() / capacity
            <= lower_bound(lengths, capacity)
            <= optimal_bin_count(lengths.tolist(), capacity)
        )


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([70] * 4 + [35] * 3, 6)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_repacking_across_small_partitions_reduces_sequence_count(spark):
    rng = random.Random(1)
    lengths = [rng.randint(10, 60) for _ in range(1200)]
    packing = pack(
        spark.createDataFrame(zip(lengths), "length long"),
        capacity=100,
        partition_pieces=150,
    )
    pieces = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted(piece.length for piece in pieces) == sorted(lengths)
    assert count_valid_sequences(pieces, 100) == sum(
        row.n_sequences for row in certificates
    )
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    baseline_count = sum(
        best_fit_decreasing(partition, 100).max() + 1
        for partition in np.split(np.array(lengths), 8)
    )
    assert count_valid_sequences(pieces, 100) < baseline_count


def test_repacking_across_many_partitions_runs_until_convergence(spark, monkeypatch):
    snapshots = []

    def record_certificates(packed_df):
        snapshots.append(_certificates(packed_df).collect())
        return _certificates(packed_df)

    monkeypatch.setattr("casewatch.llm.packing._certificates", record_certificates)
    pieces = spark.range(0, 12_000, 1, 1).selectExpr(
        "26 + pmod(hash(id), 20) AS length"
    )
    pack(pieces, capacity=100, partition_pieces=20)
    *_, before, after, _ = snapshots
    above_bound_before, above_bound_after = (
        [row for row in snapshot if row.n_sequences > row.lower_bound]
        for snapshot in (before, after)
    )
    n_saved = sum(row.n_sequences for row in above_bound_before) - sum(
        row.n_sequences for row in after
    )
    assert len(above_bound_after) < 2 or (n_saved, len(above_bound_after)) == (
        0,
        len(above_bound_before),
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents_df(spark, EDGE_CASE_ROWS)),
        tokenizer_path("word_bpe_49k.json"),
        1,
        128,
    )
    packing = pack(
        pieces_df.selectExpr("*", "'extra' AS item", "'extra' AS offset"),
        128,
        partition_pieces=400,
    )
    pieces = packing.pieces.collect()
    assert normalize_rows(piece[:5] for piece in pieces) == normalize_rows(
        reference_chunks(EDGE_CASE_ROWS, 128)
    )
    sequences = {
        row.sequence_id: row.token_ids for row in packing.sequences().collect()
    }
    assert count_valid_sequences(pieces, 128) == len(sequences)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.token_ids)
        for piece in pieces
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.createDataFrame([(3,), (length,)], "length long"), capacity=10)


def test_empty_input_returns_no_sequences(spark):
    assert queries.packing_plan(documents_df(spark, [])).count() == 0


def test_sample_corpus_packing_is_near_optimal(spark, corpus_dir):
    pieces = queries.packed_sequences(spark, corpus_dir).collect()
    expected = reference_chunks(
        queries.table(spark, corpus_dir).select("doc_id", "text").collect(), 4096
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_valid_sequences(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )
