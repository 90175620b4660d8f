import random
import re
from itertools import combinations

import pytest
import xxhash

from casewatch import workspace
from casewatch.llm import queries
from casewatch.llm.anchors import link_close_fingerprints
from casewatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    documents_df,
    normalize_rows,
    generate_prose,
    shuffled_columns,
    with_conflicting_columns,
)

MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def reference_clusters(values, max_distance: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) & MASK).bit_count() <= max_distance
    ]
    return partition(values, edges)


def flip_bits(value: int, bits) -> int:
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63 & MASK) - 2**63


def test_groups_match_brute_force_reference(spark, mixed_rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in mixed_rows
    ]
    group_ids = {}
    for group in reference_clusters([fp for _, fp in fingerprints], 4):
        group_ids |= dict.fromkeys(
            group,
            min(
                (i for i, fp in fingerprints if fp in group and i is not None),
                default=None,
            ),
        )
    actual = near_duplicate_groups(
        with_conflicting_columns(documents_df(spark, mixed_rows))
    ).collect()
    assert normalize_rows(
        (i, fp & MASK, group_id) for i, fp, group_id in actual
    ) == normalize_rows((i, fp, group_ids[fp]) for i, fp in fingerprints)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_links_close_fingerprints_regardless_of_which_bits_differ(spark, distance):
    rng, values = random.Random(distance), []
    for bit_positions in [
        range(64),
        range(32),
        range(32, 64),
        [0, 30, 31, 32, 62, 63],
    ] * 60:
        base = rng.getrandbits(64)
        values += [
            flip_bits(base, rng.sample(bit_positions, n_bits))
            for n_bits in (0, rng.randint(1, 5))
        ]
    edges = link_close_fingerprints(
        spark.createDataFrame(zip(values), "fingerprint long"), distance
    ).collect()
    assert partition(values, edges) == reference_clusters(values, distance)


def test_skewed_anchor_is_tiled_without_losing_connectivity_or_emitting_all_pairs(
    spark,
):
    rng = random.Random(1)
    sparse = [flip_bits(12345, rng.sample(range(32, 64), 5)) for _ in range(300)]
    dense = [flip_bits(-(2**40), rng.sample(range(32, 44), 3)) for _ in range(300)]
    fingerprints = spark.createDataFrame(zip(sparse + dense), "fingerprint long")
    edges = link_close_fingerprints(fingerprints, 4, tile_rows=64).collect()
    assert partition(sparse + dense, edges) == reference_clusters(sparse + dense, 4)
    assert len(edges) <= 8 * 600


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    text = generate_prose(1, 3000)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
        (None, generate_prose(2, 50)),
    ]
    docs = with_conflicting_columns(documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert normalize_rows(
        deduplicated.select("doc_id", "text").collect()
    ) == normalize_rows([rows[1], rows[4], rows[6]])


def test_deduplication_does_not_shuffle_text(spark, sample_data):
    docs = queries.table(spark, str(sample_data / "sf0.001"))
    deduplicated = drop_near_duplicates(docs)
    assert shuffled_columns(deduplicated) == []
    assert 0 < deduplicated.count() < docs.count()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents_df(spark, [])).count() == 0


def test_report_formats_fingerprints_as_hex(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    expected = {
        row.doc_id: f"{reference_fingerprint(row.text):016x}"
        for row in queries.table(spark, data_dir).collect()
    }
    assert {
        row.doc_id: row.fingerprint
        for row in queries.simhash_groups(spark, data_dir).collect()
    } == expected
