import hashlib
import math
import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest

from casewatch.llm import queries, relays, substring_dedup
from casewatch.llm.shard_search import find_origins
from casewatch.llm.spill import SpillConfig
from casewatch.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    documents_df,
    normalize_rows,
    generate_prose,
    with_conflicting_columns,
)


def reference_removals(rows: list[tuple], window: int = 50) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for doc_id, rank, text in sorted(texts, key=lambda row: row[1]):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if first_seen.setdefault(text[offset : offset + window], rank) < rank:
                removal_mask[offset : offset + window] = b"x" * window
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                retained,
            )
        )
    return normalize_rows(results)


def collect_removals(spark, rows: list[tuple], **options) -> list[tuple]:
    results = remove_repeated_substrings(
        with_conflicting_columns(documents_df(spark, rows)), **options
    ).collect()
    return normalize_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


def test_removals_match_brute_force_reference(spark, mixed_rows):
    assert collect_removals(
        spark, mixed_rows, bundle_bytes=40_000
    ) == reference_removals(mixed_rows)


def test_removes_50_byte_duplicates_but_keeps_49_byte_duplicates(spark):
    passage = generate_prose(1, 30).encode("ascii", "ignore").decode()[:70]
    unique_text = generate_prose(2, 30)
    rows = [
        (1, passage[:30]),
        (2, passage[30:]),
        (3, passage),
        (4, f"<{passage[:49]}>"),
        (5, f"[{passage[:50]}]"),
        (6, unique_text + unique_text),
        (7, "ab" * 4000),
        (8, "ba" * 5000),
    ]
    actual = collect_removals(spark, rows)
    assert actual == reference_removals(rows)
    assert [spans for _, _, spans, _ in actual] == [
        [],
        [],
        [],
        [],
        [(1, 51)],
        [],
        [],
        [(0, 10_000)],
    ]


@pytest.mark.parametrize(("label_bytes", "n_window_cuts"), [(12_000, 0), (80, 1)])
def test_splitting_skewed_near_duplicates_preserves_results(
    spark, monkeypatch, label_bytes, n_window_cuts
):
    for name in ("_by_minimizer", "_by_window"):
        monkeypatch.setattr(
            substring_dedup, name, Mock(wraps=getattr(substring_dedup, name))
        )
    words = generate_prose(3, 60).split()
    rows = [
        (n, " ".join([*words[: n % 60], f"edit{n % 70}", *words[n % 60 :]]))
        for n in range(150)
    ]
    rows += [(200, generate_prose(4, 20)), (201, generate_prose(4, 20))]
    actual = collect_removals(
        spark, rows, window=30, max_label_bytes=label_bytes, sort_memory_bytes=2**19
    )
    assert actual == reference_removals(rows, 30)
    assert (
        substring_dedup._by_minimizer.call_count,
        substring_dedup._by_window.call_count,
    ) == (1, n_window_cuts)


def test_sort_spill_to_shared_storage_preserves_results(spark):
    rows = [
        (doc_id, f"{generate_prose(doc_id, 20)} {generate_prose(0, 200)[doc_id:]}")
        for doc_id in range(4)
    ]
    assert collect_removals(
        spark, rows, sort_memory_bytes=2**15
    ) == reference_removals(rows)


def test_shard_larger_than_memory_budget_is_streamed(tmp_path):
    rng = random.Random(0)
    first_seen = {}
    expected = {}
    sentences = [generate_prose(seed, 12).encode() for seed in range(1500)] + [
        b"z" * 900
    ] * 15
    passages = [b" ".join(rng.choices(sentences, k=8)) for _ in range(1500)]
    for doc_id, passage in enumerate(passages):
        expected[doc_id] = [
            first_seen.setdefault(passage[i : i + 50], doc_id)
            for i in range(len(passage) - 49)
        ]
    shard_bytes = sum(map(len, passages))
    order = rng.sample(range(1500), 1500)
    rows = pa.table(
        {
            "passage": passages,
            "doc_id": range(1500),
            "digest": [b"%d" % n for n in range(1500)],
        }
    )
    spill = SpillConfig(f"file:{tmp_path}", shard_bytes // 4)
    spill.block_rows = 2048
    actual = defaultdict(list)
    for batch in find_origins(iter(rows.take(order).to_batches(40)), 50, spill):
        assert len(set(batch["digest"].to_pylist())) <= 40
        for digest, start, end, origin in zip(*batch.to_pydict().values()):
            assert start == len(actual[int(digest)])
            actual[int(digest)] += [origin] * (end - start - 49)
    assert actual == expected
    assert spill.n_files > 100


def test_request_rows_scale_linearly_with_input(spark, monkeypatch):
    def count_request_rows(n_docs: int) -> int:
        docs = spark.range(0, n_docs, 1, 2).selectExpr(
            "id AS doc_id", "sha2(string(id), 512) AS text"
        )
        monkeypatch.setattr(
            substring_dedup,
            "_candidate_passages",
            mock_passages := Mock(side_effect=InterruptedError),
        )
        with pytest.raises(InterruptedError):
            remove_repeated_substrings(docs)
        return substring_dedup._build_requests(*mock_passages.call_args.args).count()

    assert count_request_rows(80_000) / count_request_rows(40_000) == pytest.approx(
        2, rel=0.1
    )


def test_relayed_removals_match_brute_force_reference(spark, mixed_rows):
    assert collect_removals(
        spark, mixed_rows, bundle_bytes=3_000, max_direct_slots=4
    ) == reference_removals(mixed_rows)


def test_relays_handle_input_without_duplicates(spark):
    rows = [(1, None), (2, "short"), (3, generate_prose(1, 40))]
    assert collect_removals(
        spark, rows, bundle_bytes=4, max_direct_slots=0
    ) == reference_removals(rows)


def test_relayed_passages_match_direct_passages_with_fewer_request_rows(spark):
    rows = [
        (
            n,
            f"{generate_prose(n + 100, 150)} {generate_prose(0, 30)} {generate_prose(n % 40, 30)}",
        )
        for n in range(400)
    ]
    bundles = substring_dedup._store_bucketed_bundles(documents_df(spark, rows), 6_000)
    n_slots = 100
    direct = (
        substring_dedup._candidate_passages(bundles, 50, n_slots)
        .orderBy("row", "start")
        .collect()
    )
    assert (
        substring_dedup._relayed_passages(bundles, 50, n_slots)
        .orderBy("row", "start")
        .collect()
        == direct
    )
    assert {row.doc_id for row in direct} == set(range(400))

    packets = relays.build_request_packets(
        substring_dedup._group_by_bundle(bundles), 50, n_slots
    )
    requests_per_slot = [
        row["count"]
        for row in relays.merge_requests(packets).groupBy("slot").count().collect()
    ]
    assert max(requests_per_slot) <= math.isqrt(n_slots)
    assert (
        packets.count() + sum(requests_per_slot)
        < substring_dedup._build_requests(bundles, 50, n_slots).count() / 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_removals(spark, rows) == reference_removals(rows)


def test_report_counts_and_digests_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = reference_removals(
        queries.table(spark, data_dir).select("doc_id", "text").collect()
    )
    assert normalize_rows(
        queries.substring_removals(spark, data_dir).collect()
    ) == normalize_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in expected
    )
