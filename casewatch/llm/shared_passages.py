"""Find candidate passages that may occur in another document, and label them so that duplicates are grouped together.

Each window of a text has a *minimizer*, the minimum hash of its 24-byte k-grams (Roberts et al. 2004). Identical
windows have the same minimizer, so a window whose minimizer occurs in no other document is guaranteed unique.
Hash collisions only add false positives.

Documents are batched into *bundles* of several megabytes. Each bundle sends one request per distinct minimizer,
with the label of the text chunk that contains it as a candidate label. The smallest candidate wins. The
minimizers of a duplicated chunk therefore share one label, and its windows are shuffled as a single passage.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casewatch.llm.texts import flatten, concat_ranges, run_starts, to_binary_array

PIECE_BYTES = 24
CHUNK_BYTES = 1024

MINIMIZER_REQUEST_SCHEMA = "bundle long, slot long, records binary"
PASSAGE_SCHEMA = (
    "bundle long, row long, doc_id long, start long, label long, passage binary"
)

# A record packs the low 32 bits of a minimizer (the slot holds the high bits), a 31-bit label and this flag.
MULTI_DOCUMENT_FLAG = 1
_LABEL_MASK = (1 << 31) - 1
_WINDOWS_PER_BATCH = 32_768
# Odd multipliers with good bit-mixing properties.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _Segments(NamedTuple):
    """Runs of consecutive windows in one document that share a minimizer. `first` is a byte offset into the bundle."""

    document: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    minimizer: np.ndarray


def build_minimizer_requests(bundle: pa.Table, window: int, n_slots: int) -> pa.Table:
    """Build one request record per distinct minimizer in a bundle, packed into one row per slot."""
    data, offsets = flatten(bundle["text"])
    segments = _find_segments(data, offsets, window, n_slots)
    chunk_indices = (segments.first - offsets[segments.document]) // CHUNK_BYTES
    seeds = _mix_hash(bundle["doc_id"].to_numpy().view(np.uint64))
    labels = (
        _mix_hash(seeds[segments.document] + chunk_indices.view(np.uint64)).view(
            np.int64
        )
        & _LABEL_MASK
    )

    order = np.argsort(segments.minimizer)
    group_starts = run_starts(segments.minimizer[order])
    doc_indices = segments.document[order]
    minimizers = segments.minimizer[order[group_starts]]
    is_multi_doc = np.minimum.reduceat(
        doc_indices, group_starts
    ) != np.maximum.reduceat(doc_indices, group_starts)
    records = (
        minimizers << 32
        | np.minimum.reduceat(labels[order], group_starts) << 1
        | is_multi_doc
    )
    slot_starts = run_starts(minimizers >> 32)
    packed = to_binary_array(records, np.append(slot_starts, len(records)))
    bundle_ids = pa.repeat(bundle["bundle"][0], len(slot_starts))
    return pa.table(
        {"bundle": bundle_ids, "slot": minimizers[slot_starts] >> 32, "records": packed}
    )


def answer(questions: pa.Table) -> pa.Table:
    """Filter one slot's requests to minimizers found in multiple documents, and set the winning label on each."""
    records, offsets = flatten(questions["records"], np.int64)
    sorted_records = np.sort(records)
    group_starts = run_starts(sorted_records >> 32)
    winners = sorted_records[group_starts]
    winners = winners[
        (np.diff(group_starts, append=len(sorted_records)) > 1)
        | (winners & MULTI_DOCUMENT_FLAG > 0)
    ]
    matched, positions = _lookup_sorted(records >> 32, winners >> 32)
    bounds = np.searchsorted(matched, offsets)
    return questions.set_column(
        2, "records", to_binary_array(winners[positions], bounds)
    ).filter(np.diff(bounds) > 0)


def decode_minimizers(slots: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Reconstruct the full minimizer from each record and its slot."""
    return slots << 32 | (records >> 32) & 0xFFFFFFFF


def lookup_winning_records(
    minimizers: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the minimizers found in the (slot, records) responses, and their winning records."""
    records, offsets = flatten(responses["records"], np.int64)
    shared_minimizers = decode_minimizers(
        np.repeat(responses["slot"].to_numpy(), np.diff(offsets)), records
    )
    order = np.argsort(shared_minimizers, kind="stable")
    matched, positions = _lookup_sorted(minimizers, shared_minimizers[order])
    return matched, records[order[positions]]


def extract_passages(
    bundle: pa.Table, responses: pa.Table, window: int, n_slots: int
) -> pa.Table:
    """Extract each run of windows whose minimizers resolved to the same label, split into passages of bounded size."""
    data, offsets = flatten(bundle["text"])
    segments = _find_segments(data, offsets, window, n_slots)
    matched, winners = lookup_winning_records(segments.minimizer, responses)
    doc_indices, starts, sizes, _ = (column[matched] for column in segments)
    labels = winners >> 1 & _LABEL_MASK

    runs = run_starts(doc_indices, labels, matched - np.arange(len(matched)))
    n_windows = np.add.reduceat(sizes, runs)
    n_parts = -(-n_windows // (2 * CHUNK_BYTES))
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * 2 * CHUNK_BYTES
    lengths = (
        np.minimum(np.repeat(n_windows, n_parts) - part_offsets, 2 * CHUNK_BYTES)
        + window
        - 1
    )
    runs = np.repeat(runs, n_parts)
    return _build_passage_table(
        bundle,
        data,
        offsets,
        doc_indices[runs],
        starts[runs] + part_offsets,
        lengths,
        labels[runs],
    )


def split_by_minimizer(passages: pa.RecordBatch, window: int) -> pa.Table:
    """Split passages into runs of windows that share a minimizer, using that minimizer as the label."""
    data, offsets = flatten(passages["passage"])
    row_indices, starts, n_windows, minimizers = _find_segments(
        data, offsets, window, _LABEL_MASK
    )
    text_starts = offsets[:-1] - passages["start"].to_numpy()
    return _build_passage_table(
        passages,
        data,
        text_starts,
        row_indices,
        starts,
        n_windows + window - 1,
        minimizers,
    )


def _build_passage_table(
    rows: pa.Table | pa.RecordBatch,
    data: np.ndarray,
    text_starts: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> pa.Table:
    """Build a `PASSAGE_SCHEMA` table from slices of `data`, with offsets relative to each source row's text."""
    passages = [
        data[start:end].tobytes()
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    id_cols = {
        name: rows[name].take(row_indices) for name in ("bundle", "row", "doc_id")
    }
    passage_cols = {
        "start": starts - text_starts[row_indices],
        "label": labels,
        "passage": pa.array(passages, pa.binary()),
    }
    return pa.table(id_cols | passage_cols)


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, n_slots: int
) -> _Segments:
    run_offsets = [np.empty(0, np.int64)]
    run_minima = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        minima = _window_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1], window
        )
        segment_starts = run_starts(minima)
        run_offsets.append(batch_start + segment_starts)
        run_minima.append(minima[segment_starts])
    run_offsets = np.concatenate(run_offsets)
    run_minima = np.concatenate(run_minima)

    # Runs can span document boundaries, so clip them to each document.
    starts = offsets[:-1]
    ends = offsets[1:] - window + 1
    first_runs = np.searchsorted(run_offsets, starts, "right") - 1
    n_runs = np.where(ends > starts, np.searchsorted(run_offsets, ends) - first_runs, 0)
    runs = concat_ranges(first_runs, n_runs)
    doc_indices = np.repeat(np.arange(len(starts)), n_runs)
    segment_starts = np.maximum(run_offsets[runs], starts[doc_indices])
    n_windows = (
        np.minimum(np.append(run_offsets, len(data))[runs + 1], ends[doc_indices])
        - segment_starts
    )
    hashes = _mix_hash(run_minima[runs])
    minimizers = (hashes >> 32) * np.uint64(n_slots) >> 32 << 32 | hashes & 0xFFFFFFFF
    return _Segments(doc_indices, segment_starts, n_windows, minimizers.view(np.int64))


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    words *= _HASH_MULTIPLIERS[0]
    words ^= words >> 29
    minima = np.zeros(len(data) - PIECE_BYTES + 1, np.uint64)
    for offset in range(0, PIECE_BYTES, 8):
        minima += words[offset : offset + len(minima)]
        minima *= _HASH_MULTIPLIERS[1]
    covered_bytes = PIECE_BYTES
    while step := min(covered_bytes - PIECE_BYTES + 1, window - covered_bytes):
        minima = np.minimum(minima[:-step], minima[step:])
        covered_bytes = covered_bytes + step
    return minima


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ values >> 31) * multiplier
    return values ^ values >> 32


def _lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys present in `sorted_keys`, and their positions in it."""
    positions = np.searchsorted(sorted_keys, keys)
    matched = np.flatnonzero(positions < len(sorted_keys))
    matched = matched[sorted_keys[positions[matched]] == keys[matched]]
    return matched, positions[matched]
