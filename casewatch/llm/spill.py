"""Task-local arrays and a priority queue that spill to files when they exceed a memory budget."""

import heapq
import uuid
import weakref
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np

from casewatch.llm.texts import run_starts
from casewatch.sources import storage

_INDEX_BITS = 26


class SpillConfig:
    """A memory budget and spill directory. The directory must exist and be given as a fully qualified path."""

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.system, self.folder = storage.resolve_filesystem(spill_dir)
        self.free_bytes = memory_bytes
        self.n_files = 0
        # Rows processed per block. Buffer and page sizes are fixed multiples of this.
        self.block_rows = max(2, min(memory_bytes // 2048, 1 << _INDEX_BITS - 6))

    def release(self, n_bytes: int) -> None:
        self.free_bytes += n_bytes


class Run:
    """A write-once array that releases its memory or deletes its spill file when garbage collected."""

    def __init__(self, values: np.ndarray, spill: SpillConfig):
        self._system = spill.system
        self._dtype = values.dtype
        self._shape = values.shape
        self._values = None
        if values.nbytes <= spill.free_bytes:
            self._values = values if values.base is None else values.copy()
            spill.free_bytes -= values.nbytes
            weakref.finalize(self, spill.release, values.nbytes)
        else:
            self._path = f"{spill.folder}/{uuid.uuid4().hex}.run"
            with self._system.open_output_stream(self._path) as stream:
                stream.write(values.tobytes())
            spill.n_files += 1
            weakref.finalize(self, self._system.delete_file, self._path)

    def read(self) -> np.ndarray:
        if self._values is not None:
            return self._values
        with self._system.open_input_file(self._path) as stream:
            return np.frombuffer(stream.read(), self._dtype).reshape(self._shape)


class PagedArray:
    """A large array stored in pages. Lookups load one page at a time."""

    def __init__(self, chunks: Iterable[np.ndarray], spill: SpillConfig):
        self._block_rows = spill.block_rows
        self._page_rows = 64 * spill.block_rows
        self._pages: list[Run] = []
        self._length, pending = 0, []
        for chunk in chunks:
            pending.append(chunk)
            self._length += len(chunk)
            while self._length >= (len(self._pages) + 1) * self._page_rows:
                combined = np.concatenate(pending) if len(pending) > 1 else pending[0]
                self._pages.append(Run(combined[: self._page_rows], spill))
                pending = [combined[self._page_rows :]]
        self._pages.append(Run(np.concatenate(pending), spill))

    def __len__(self) -> int:
        return self._length

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield all values in order, one block at a time."""
        for page in self._pages:
            values = page.read()
            yield from (
                values[start : start + self._block_rows]
                for start in range(0, len(values), self._block_rows)
            )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, clipping out-of-range indices to the array bounds."""
        if len(self._pages) == 1:
            return self._pages[0].read().take(indices, mode="clip")
        page_ids, offsets = np.divmod(
            indices.clip(0, self._length - 1), self._page_rows
        )
        values = np.empty(indices.shape, np.int64)
        for page_id in np.unique(page_ids):
            in_page = page_ids == page_id
            values[in_page] = self._pages[page_id].read()[offsets[in_page]]
        return values


class PriorityQueue:
    """A bucket queue of integer rows whose first column is the priority. Ties are popped in FIFO order.

    `bounds` partitions the priorities into buckets, each stored as a list of runs. A bucket that covers a single
    priority may grow without limit; any other bucket must never hold more than one block of rows.
    """

    def __init__(self, bounds: np.ndarray, spill: SpillConfig):
        self._bounds = np.append(bounds, np.iinfo(np.int64).max)
        self._spill = spill
        self._runs: dict[int, deque[Run]] = defaultdict(deque)
        self._buffers: dict[int, deque[np.ndarray]] = {}
        self._lanes: list[int] = []
        self._n_buffered = 0

    def __bool__(self) -> bool:
        return bool(self._lanes)

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which need not be sorted by priority."""
        rows = sort_by_priority(rows)
        priority_starts = run_starts(rows[:, 0])
        buckets = np.searchsorted(self._bounds, rows[priority_starts, 0], "right")
        bucket_starts = run_starts(buckets)
        offsets = [*priority_starts[bucket_starts].tolist(), len(rows)]
        for bucket, start, end in zip(
            buckets[bucket_starts].tolist(), offsets, offsets[1:]
        ):
            if bucket not in self._buffers:
                self._buffers[bucket] = deque()
                heapq.heappush(self._lanes, bucket)
            self._buffers[bucket].append(rows[start:end].copy())
        self._n_buffered += len(rows)
        if self._n_buffered > 8 * self._spill.block_rows:
            self._flush()

    def pop(self) -> tuple[np.ndarray, int]:
        """Dequeue about one block of rows in priority order, with a lower bound on the remaining priorities."""
        bucket = self._lanes[0]
        runs = self._runs[bucket]
        buffer = self._buffers[bucket]
        chunks = []
        n_rows = 0
        while n_rows < self._spill.block_rows and (runs or buffer):
            chunks.append(runs.popleft().read() if runs else self._unbuffer(buffer))
            n_rows += len(chunks[-1])
        rows = sort_by_priority(
            np.concatenate(chunks) if len(chunks) > 1 else chunks[0].copy()
        )
        if runs or buffer:
            return rows, rows[-1, 0]
        del self._runs[heapq.heappop(self._lanes)], self._buffers[bucket]
        return rows, self._bounds[bucket]

    def _flush(self) -> None:
        for bucket, buffer in self._buffers.items():
            while buffer:
                self._runs[bucket].append(Run(self._unbuffer(buffer), self._spill))

    def _unbuffer(self, buffer: deque[np.ndarray]) -> np.ndarray:
        chunks, n_rows = [], 0
        while buffer and n_rows < self._spill.block_rows:
            chunks.append(buffer.popleft())
            n_rows += len(chunks[-1])
        self._n_buffered -= n_rows
        return np.concatenate(chunks)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort one batch of keys."""
    if len(keys) and (key_range := np.ptp(keys)) < 1 << 16:
        # NumPy only uses radix sort for narrow keys. For wide keys, sorting values is faster than `argsort`.
        return np.argsort(
            (keys - keys.min()).astype(np.min_scalar_type(key_range)), kind="stable"
        )
    return np.sort(keys << _INDEX_BITS | np.arange(len(keys))) & (1 << _INDEX_BITS) - 1


def sort_by_priority(rows: np.ndarray) -> np.ndarray:
    """Return the rows stably sorted by their first column."""
    return (
        rows
        if (rows[1:, 0] >= rows[:-1, 0]).all()
        else rows.take(stable_argsort(rows[:, 0]), axis=0)
    )
