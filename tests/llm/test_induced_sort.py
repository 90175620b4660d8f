import os
import random
import tracemalloc

import numpy as np
import pytest

from casewatch.llm.induced_sort import sorted_suffixes
from casewatch.llm.spill import PriorityQueue, SpillConfig
from tests.llm.corpora import generate_prose


def suffix_array(
    text: bytes, max_lcp: int, spill: SpillConfig
) -> list[tuple[int, int]]:
    blocks = sorted_suffixes([np.frombuffer(text, np.uint8)], max_lcp, spill)
    return [
        pair
        for positions, lcps in blocks
        for pair in zip(positions.tolist(), lcps.tolist())
    ]


def reference_suffix_array(text: bytes, max_lcp: int) -> list[tuple[int, int]]:
    order = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + max_lcp] for start in order)]
    return [
        (start, len(os.path.commonprefix(prefixes[rank : rank + 2])))
        for rank, start in enumerate(order)
    ]


@pytest.mark.parametrize("memory_bytes", [4096, 65_536, 2**26])
def test_suffix_array_matches_reference_for_random_and_periodic_texts(
    tmp_path, memory_bytes
):
    rng = random.Random(memory_bytes)
    for _ in range(40):
        alphabet = b"\x00\xffabcdefgh"[: rng.choice([1, 2, 3, 10])]
        text = bytes(
            rng.choices(alphabet, k=rng.choice([0, 1, 2, 7, 90]))
        ) * rng.choice([1, 3])
        max_lcp = rng.choice([3, 50, 1000])
        assert suffix_array(
            text, max_lcp, SpillConfig(tmp_path.as_uri(), memory_bytes)
        ) == reference_suffix_array(text, max_lcp)


def test_sort_over_memory_budget_spills_to_disk_and_cleans_up(tmp_path):
    text = (generate_prose(1, 1500) * 2).encode()
    spill = SpillConfig(tmp_path.as_uri(), 2**18)
    spill.free_bytes = 0
    assert suffix_array(text, 50, spill) == reference_suffix_array(text, 50)
    assert spill.n_files > 100
    assert os.listdir(tmp_path) == []


def test_peak_memory_stays_below_total_suffix_tuple_size(tmp_path):
    text = np.frombuffer(generate_prose(2, 150_000).encode(), np.uint8)
    tracemalloc.start()
    n_sorted = sum(
        len(positions)
        for positions, _ in sorted_suffixes(
            [text], 50, SpillConfig(tmp_path.as_uri(), 2**23)
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_sorted == len(text)
    assert peak_bytes < 2 * 2**23 < 32 * len(text)


def test_priority_queue_is_fifo_for_equal_priorities(tmp_path):
    queue = PriorityQueue(np.arange(6), SpillConfig(tmp_path.as_uri(), 8192))
    rows = np.column_stack(
        [np.random.default_rng(0).integers(0, 5, 1000), np.arange(1000)]
    )
    for batch in np.split(rows, 50):
        queue.push(batch)
    popped = []
    while queue:
        popped += queue.pop()[0].tolist()
    assert popped == sorted(rows.tolist())
