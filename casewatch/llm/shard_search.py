"""Find the earliest document containing each window in one shard of passages, within a fixed memory budget.

Input and output are streamed in batches. The shard's text, the doc_id at each position and the intermediate
results are stored in runs that spill to disk once the budget is exhausted.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewatch.llm.induced_sort import sorted_suffixes
from casewatch.llm.spill import PagedArray, PriorityQueue, Run, SpillConfig
from casewatch.llm.texts import flatten, run_starts, split_batches_by_bytes

ORIGINS_SCHEMA = "digest binary, first long, end long, origin long"
MAX_DOC_ID = np.iinfo(np.int64).max

_PASSAGE_SCHEMA = pa.schema(
    {"text": pa.binary(), "doc_id": pa.int64(), "digest": pa.binary()}
)
_BLOCKS_PER_PART = 16


class _PassageBuffer(NamedTuple):
    """Concatenated passages: their bytes (`data`), start `offsets`, and the doc_id at each window position (`holders`)."""

    digests: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    has_window: np.ndarray
    holders: np.ndarray


def find_origins(
    shard: Iterable[pa.RecordBatch], window: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    """Given (passage, doc_id, digest) rows, yield the byte ranges of each passage whose windows first appear in `origin`."""
    renamed_batches = (
        batch.select(["passage", "doc_id", "digest"])
        .rename_columns(_PASSAGE_SCHEMA.names)
        .cast(_PASSAGE_SCHEMA)
        for batch in shard
    )
    resized_batches = split_batches_by_bytes(
        renamed_batches, _BLOCKS_PER_PART * spill.block_rows
    )
    batch_runs = [
        Run(np.frombuffer(batch.serialize(), np.uint8), spill)
        for batch in resized_batches
    ]

    def iter_buffers() -> Iterator[_PassageBuffer]:
        return (
            _concat_passages(
                pa.ipc.read_record_batch(pa.py_buffer(run.read()), _PASSAGE_SCHEMA),
                window,
            )
            for run in batch_runs
        )

    doc_id_by_position = PagedArray(
        (buffer.holders for buffer in iter_buffers()), spill
    )
    duplicate_queue = PriorityQueue(
        np.arange(0, len(doc_id_by_position), spill.block_rows), spill
    )
    for block in _find_duplicate_windows(
        sorted_suffixes((buffer.data for buffer in iter_buffers()), window, spill),
        window,
        doc_id_by_position,
        spill,
    ):
        duplicate_queue.push(block)

    pending = np.empty((0, 2), np.int64)
    base_offset = 0
    for buffer in iter_buffers():
        while True:
            duplicates, pending = np.split(
                pending,
                [np.searchsorted(pending[:, 0], base_offset + len(buffer.data))],
            )
            buffer.holders[duplicates[:, 0] - base_offset] = duplicates[:, 1]
            if len(pending) or not duplicate_queue:
                break
            pending, _ = duplicate_queue.pop()
        base_offset += len(buffer.data)
        yield _build_origin_ranges(buffer, window)


def _concat_passages(batch: pa.RecordBatch, window: int) -> _PassageBuffer:
    # The separator byte after each passage only keeps runs of a repeated character short. No window includes it.
    data, offsets = flatten(pc.binary_join_element_wise(batch["text"], b"", b"\xff"))
    run_lengths = np.column_stack(
        [np.diff(offsets) - window, np.full(len(batch), window)]
    ).ravel()
    doc_ids = np.column_stack(
        [batch["doc_id"].to_numpy(), np.full(len(batch), MAX_DOC_ID)]
    ).ravel()
    has_window = np.tile([True, False], len(batch))
    return _PassageBuffer(
        batch["digest"],
        data,
        offsets,
        np.repeat(has_window, run_lengths),
        np.repeat(doc_ids, run_lengths),
    )


def _find_duplicate_windows(
    suffixes: Iterator[tuple],
    window: int,
    doc_id_by_position: PagedArray,
    spill: SpillConfig,
) -> Iterator[np.ndarray]:
    """Yield blocks of (position, earliest doc_id) for windows that also occur in an earlier document.

    Suffixes that start with the same window are adjacent in sort order. The last group in a block can span any number
    of later blocks, so its entries are buffered in spillable runs until its earliest document is known.
    """

    def select_duplicates(
        entries: np.ndarray, earliest_doc_ids: np.ndarray | int
    ) -> np.ndarray:
        positions, doc_ids = entries
        return np.column_stack(
            np.broadcast_arrays(positions, earliest_doc_ids)
        ).compress(doc_ids > earliest_doc_ids, axis=0)

    pending_runs, min_doc_id = [], MAX_DOC_ID
    for positions, lcp_lengths in suffixes:
        entries, group_starts = np.stack(
            [positions, doc_id_by_position.take(positions)]
        ), np.flatnonzero(lcp_lengths < window)
        if len(group_starts):
            prev_group_tail, complete_groups, entries = np.split(
                entries, group_starts[[0, -1]], axis=1
            )
            min_doc_id = prev_group_tail[1].min(initial=min_doc_id)
            yield from (
                select_duplicates(run.read(), min_doc_id) for run in pending_runs
            )
            earliest_doc_ids = np.repeat(
                np.minimum.reduceat(
                    complete_groups[1], group_starts[:-1] - group_starts[0]
                ),
                np.diff(group_starts),
            )
            yield np.concatenate(
                [
                    select_duplicates(prev_group_tail, min_doc_id),
                    select_duplicates(complete_groups, earliest_doc_ids),
                ]
            )
            pending_runs, min_doc_id = [], MAX_DOC_ID
        pending_runs.append(Run(entries, spill))
        min_doc_id = entries[1].min(initial=min_doc_id)
    yield from (select_duplicates(run.read(), min_doc_id) for run in pending_runs)


def _build_origin_ranges(buffer: _PassageBuffer, window: int) -> pa.RecordBatch:
    boundaries = run_starts(buffer.holders, buffer.has_window)
    valid_indices = np.flatnonzero(buffer.has_window[boundaries])
    passage_indices = (
        np.searchsorted(buffer.offsets, boundaries[valid_indices], "right") - 1
    )
    return pa.record_batch(
        {
            "digest": buffer.digests.take(passage_indices),
            "first": boundaries[valid_indices] - buffer.offsets[passage_indices],
            "end": boundaries[valid_indices + 1]
            + window
            - 1
            - buffer.offsets[passage_indices],
            "origin": buffer.holders[boundaries[valid_indices]],
        }
    )
