"""All misspellings in this module are synthetic test data."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from casewatch.llm import near_words
from casewatch.llm.kd_tree import KdTree
from casewatch.llm.spelling import group_variants, word_occurrences
from tests.llm.corpora import documents_df, normalize_rows, with_conflicting_columns


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected variants by comparing words that share a two-letter prefix or suffix.

    This blocking misses no pairs: words of five or more letters that are one edit apart always share one of the two.
    """
    vocab = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    blocks = defaultdict(list)
    neighbors = {}
    for word in vocab:
        blocks["start", word[:2]].append(word)
        blocks["end", word[-2:]].append(word)
    for word in vocab:
        candidates = {*blocks["start", word[:2]], *blocks["end", word[-2:]]}
        neighbors[word] = [
            other
            for other in candidates
            if abs(len(word) - len(other)) < 2 and is_one_edit_apart(word, other)
        ]
    top_neighbors = {
        word: min(candidates, key=lambda other: (-vocab[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbors.items()
        if vocab[form] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    entries = ((word, corrections.get(word), n) for word, n in vocab.items())
    return [
        (word, form, find_root(word), n, len(neighbors[word]), vocab.get(form))
        for word, form, n in entries
    ]


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def words_of(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).selectExpr("word", "1L AS n")


@pytest.mark.parametrize("limits", [(1, 1), (1, 0), (2, 1)])
def test_kd_tree_search_matches_brute_force(limits):
    rng = np.random.default_rng(0)
    points, queries = (
        rng.poisson(0.8, (size, 7)).astype(np.int8) for size in (900, 300)
    )
    differences = queries[:, None] - points
    in_range = (differences.clip(0).sum(axis=2) <= limits[0]) & (
        (-differences).clip(0).sum(axis=2) <= limits[1]
    )
    actual = [
        pair
        for block in KdTree(points).search(queries, *limits)
        for pair in zip(*block)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(in_range)))


@pytest.mark.parametrize("cell_words", [24, 40_000])
def test_finds_each_one_edit_pair_once_for_any_cell_size(spark, cell_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("abcé😀", k=rng.randint(0, 6))) for _ in range(1200)}
    words |= {
        "".join(letters)
        for base in ("vwxyz", "vwxya", "vwxy")
        for letters in permutations(base)
    }
    words |= {"z" * length for length in (126, 127, 128, 129, 300)}
    actual = (
        near_words.find_one_edit_pairs(words_of(spark, words), cell_words)
        .select("word", "other")
        .collect()
    )
    assert sorted(map(sorted, actual)) == [
        list(pair)
        for pair in combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]


def test_large_anagram_groups_are_tiled_without_pairwise_comparison(spark):
    words = words_of(
        spark,
        [
            "".join(letters)
            for base in ("abcdefgh", "abcdefgx")
            for letters in permutations(base)
        ],
    )
    assignments = words.selectExpr("*", "8 AS size", "'' AS path", "0 AS way")
    tiles = (
        near_words._tile_oversized_cells(assignments, 5000)
        .groupBy("resident_tile", "searching_tile")
        .count()
    )
    assert max(row["count"] for row in tiles.collect()) < 40_000
    assert near_words.find_one_edit_pairs(words, 5000).count() == 40_320


def test_selects_corrections_breaks_ties_and_resolves_roots(spark):
    chain = {"chain" + "s" * step: 3 * 2**step for step in range(9)}
    counts = chain | {
        "house": 4,
        "mouse": 8,
        "Éouse": 8,
        "louse": 7,
        "hose": 50,
        "horse": 2,
        "alone": 3,
    }
    actual = group_variants(
        words_of(spark, [*Counter(counts).elements(), None, None, None])
    ).collect()
    assert normalize_rows(actual) == normalize_rows(reference_variants(counts))
    by_word = {row.word: row[1:] for row in actual}
    assert by_word["house"] == ("mouse", "mouse", 4, 3, 8)
    assert by_word["louse"] == (None, "louse", 7, 3, None)
    assert by_word["chain"][:2] == ("chains", "chain" + "s" * 8)


def test_variants_match_reference_for_edge_case_documents(spark, mixed_rows):
    long_words = [
        (30, "z" * 200_000),
        (31, "z" * 200_001),
        (32, "z" * 100_000 + "y" + "z" * 100_000),
    ]
    rows = mixed_rows + 3 * [*long_words, (33, "ÉCOLE×2 École écoles, ÿÀ÷ab")]
    actual = group_variants(
        word_occurrences(with_conflicting_columns(documents_df(spark, rows))),
        cell_words=500,
    ).collect()
    counts = Counter(word for _, text in rows for word in reference_words(text))
    assert normalize_rows(actual) == normalize_rows(reference_variants(counts))


def test_empty_input_returns_no_variants(spark):
    assert group_variants(word_occurrences(documents_df(spark, []))).collect() == []
