"""Suffix array and longest common prefix (LCP) array construction by induced sorting in external memory.

The algorithm is SA-IS (Nong, Zhang and Chan 2009) with priority queues in place of the array, as in eSAIS
(Bingmann, Fischer and Osipov 2013). A leftmost S-type (LMS) suffix, called a valley in method names, is smaller
than both of its neighbours in the text. Once the LMS suffixes are sorted, one ascending and one descending sweep
sort all other suffixes, since each suffix popped from the queue induces the rank of the one that starts a symbol
earlier. The LMS suffixes are sorted by naming the LMS substrings and recursively sorting the reduced text of names.

Queues, texts and intermediate results all spill to disk, and a sweep processes one block of suffixes per step.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from casewatch.llm.spill import (
    PagedArray,
    PriorityQueue,
    Run,
    SpillConfig,
    stable_argsort,
)
from casewatch.llm.texts import run_starts

# Column indices of a suffix tuple. PRIORITY is twice its first symbol, negated in a descending sweep, plus one if
# it seeds the sweep. BEFORE is the preceding symbol. DEPTH is the LCP length with the previous tuple or, while
# LMS substrings are being named, the distance to the next LMS position.
PRIORITY, POSITION, DEPTH, BEFORE = range(4)

_UNKNOWN = -1
_ASCENDING, _DESCENDING = 1, -1


def sorted_suffixes(
    chunks: Iterable[np.ndarray], max_depth: int, spill: SpillConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the suffixes of the concatenated byte arrays in ascending order, as blocks of (positions, LCP lengths).

    An LCP length is the number of leading bytes shared with the previous suffix, capped at `max_depth`.
    """
    # Symbol 0 is the end-of-text sentinel and sorts before every byte.
    text = PagedArray(
        chain(
            (chunk.astype(np.int16) + 1 for chunk in chunks), [np.zeros(1, np.int16)]
        ),
        spill,
    )
    counts = sum(np.bincount(block, minlength=257) for block in text.blocks())
    pivots = np.searchsorted(
        np.cumsum(counts), np.arange(0, len(text), spill.block_rows), "right"
    )
    for rows in _Level(text, pivots, max_depth, spill).sort():
        without_sentinel = rows[int(rows[0, POSITION] == len(text) - 1) :]
        yield without_sentinel[:, POSITION], without_sentinel[:, DEPTH]


@dataclass
class _Level:
    """One SA-IS recursion level. Less than one block of suffixes starts with a symbol between two adjacent `pivots`."""

    text: PagedArray
    pivots: np.ndarray
    max_depth: int
    spill: SpillConfig

    def sort(self) -> Iterator[np.ndarray]:
        """Return all suffix tuples in ascending order."""
        if len(self.text) == 1:
            return iter([np.zeros((1, 4), np.int64)])
        lms_positions = PagedArray(self._find_valleys(), self.spill)
        seeds = self._sorted_valleys(lms_positions, self._reduce(lms_positions).sort())
        return self._reversed(
            self._induce(seeds, with_prefixes=True), with_prefixes=True
        )

    def _find_valleys(self) -> Iterator[np.ndarray]:
        """Yield LMS positions: the start of each run of equal symbols between two greater symbols, and the sentinel."""
        positions = symbols = np.empty(0, np.int64)
        n_read = 0
        for block in self.text.blocks():
            symbols = np.concatenate([symbols[-2:], block])
            positions = np.concatenate(
                [positions[-2:], np.arange(n_read, n_read := n_read + len(block))]
            )
            starts = run_starts(symbols)
            symbols = symbols[starts]
            positions = positions[starts]
            yield positions[1:-1][
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
            ]
        yield np.array([n_read - 1])

    def _reduce(self, lms_positions: PagedArray) -> "_Level":
        """Build the reduced text by replacing each LMS substring with its dense rank."""
        block_rows = self.spill.block_rows
        sentinel_position = len(self.text) - 1

        def filter_lms(rows: np.ndarray) -> np.ndarray:
            is_lms = (rows[:, PRIORITY] & 1 == 0) & (
                -2 * rows[:, BEFORE] < rows[:, PRIORITY]
            )
            return rows.compress(
                is_lms | (rows[:, POSITION] == sentinel_position), axis=0
            )

        induced = self._induce(
            (self._seeds(block, 0) for block in lms_positions.blocks()),
            with_prefixes=False,
        )
        names_by_position = PriorityQueue(
            np.arange(0, len(self.text), block_rows), self.spill
        )
        prev_row = np.full(4, _UNKNOWN)
        last_name = -1
        n_named = 0
        pivots = []
        for rows in self._reversed(map(filter_lms, induced), with_prefixes=False):
            positions = rows[:, POSITION]
            lengths = rows[:, DEPTH]
            limits = np.where(lengths == _lag(lengths, prev_row[DEPTH]), lengths + 1, 0)
            lcp = self._common_prefix(
                positions, _lag(positions, prev_row[POSITION]), 0, limits
            )
            names = last_name + np.cumsum(lcp <= lengths)
            names_by_position.push(np.column_stack([positions, names]))
            pivots.extend(names[-n_named % block_rows :: block_rows])
            prev_row = rows[-1]
            last_name = names[-1]
            n_named = n_named + len(names)
        dtype = np.min_scalar_type(-last_name - 1)
        reduced = PagedArray(
            (rows[:, 1].astype(dtype) for rows in _drain(names_by_position)), self.spill
        )
        return _Level(reduced, np.array(pivots), self.max_depth // 2 + 1, self.spill)

    def _sorted_valleys(
        self, lms_positions: PagedArray, reduced_order: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Map the sorted suffixes of the reduced text to LMS seeds, with LCP lengths in this level's symbols."""
        prev_position = 0
        for rows in reduced_order:
            positions = lms_positions.take(rows[:, POSITION])
            known_lcp = (
                lms_positions.take(rows[:, POSITION] + rows[:, DEPTH]) - positions
            )
            depths = self._common_prefix(
                positions, _lag(positions, prev_position), known_lcp, self.max_depth
            )
            yield self._seeds(positions, depths)
            prev_position = positions[-1]

    def _seeds(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return self._tuples(
            2 * self.text.take(positions).astype(np.int64) + 1, positions, depths
        )

    def _tuples(
        self, priorities: np.ndarray, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        rows = np.empty((len(positions), 4), np.int64)
        rows[:, PRIORITY], rows[:, POSITION], rows[:, DEPTH] = (
            priorities,
            positions,
            depths,
        )
        rows[:, BEFORE] = self.text.take(positions - 1)
        return rows

    def _induce(
        self, lms_seeds: Iterator[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""

        def to_descending_seeds(rows: np.ndarray) -> np.ndarray:
            rows = rows.compress(
                (rows[:, PRIORITY] & 1 == 0)
                | (rows[:, POSITION] == len(self.text) - 1),
                axis=0,
            )
            rows[:, PRIORITY] = 1 - (rows[:, PRIORITY] & -2)
            return rows

        descending_seeds = map(
            to_descending_seeds, self._sweep(lms_seeds, _ASCENDING, with_prefixes)
        )
        return self._sweep(
            self._reversed(descending_seeds, with_prefixes), _DESCENDING, with_prefixes
        )

    def _sweep(
        self, seeds: Iterator[np.ndarray], direction: int, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and every suffix they induce, in sweep order."""
        queue = PriorityQueue(
            np.unique(2 * direction * self.pivots[:, None] + np.arange(3)), self.spill
        )
        for rows in seeds:
            queue.push(rows)
        prev_row = np.array([np.iinfo(np.int64).min, 0, 0, 0])
        while queue:
            rows, sources = self._complete(*queue.pop(), direction, with_prefixes)
            if with_prefixes:
                self._close_seams(rows, prev_row)
            prev_row = rows[-1].copy()
            sources = sources[stable_argsort(direction * rows[sources, BEFORE])]
            induced = self._predecessors(rows.take(sources, axis=0), direction)
            if with_prefixes:
                # The LCP of adjacent suffixes in the same bucket is one more than that of the suffixes that induced them.
                same_bucket = (
                    np.flatnonzero(induced[1:, PRIORITY] == induced[:-1, PRIORITY]) + 1
                )
                lcp = _range_minimum_query(
                    rows[:, DEPTH],
                    sources[same_bucket - 1] + 1,
                    sources[same_bucket] + 1,
                )
                induced[:, DEPTH] = _UNKNOWN
                induced[same_bucket, DEPTH] = np.minimum(lcp + 1, self.max_depth)
            queue.push(induced)
            yield rows

    def _predecessors(self, rows: np.ndarray, direction: int) -> np.ndarray:
        return self._tuples(
            2 * direction * rows[:, BEFORE], rows[:, POSITION] - 1, rows[:, DEPTH] + 1
        )

    def _complete(
        self, rows: np.ndarray, priority_limit: int, direction: int, with_prefixes: bool
    ) -> tuple[np.ndarray, ...]:
        """Merge a popped block with the suffixes it induces below `priority_limit`.

        Return the merged rows and the indices of those whose predecessors still need to be induced.
        """
        generations = [rows]
        parents = [np.arange(len(rows))]
        pending_masks = []
        offset = 0
        while True:
            frontier = generations[-1]
            induced_priorities = 2 * direction * frontier[:, BEFORE]
            can_induce = (induced_priorities >= frontier[:, PRIORITY]) & (
                frontier[:, POSITION] > 0
            )
            pending_masks.append(can_induce)
            in_block = np.flatnonzero(
                can_induce & (induced_priorities < priority_limit)
            )
            if not len(in_block) or offset > self.spill.block_rows:
                break
            can_induce[in_block] = False
            generations.append(
                self._predecessors(frontier.take(in_block, axis=0), direction)
            )
            parents.append(offset + in_block)
            offset += len(frontier)
        if len(generations) == 1:
            return rows, np.flatnonzero(pending_masks[0])
        merged = np.concatenate(generations)
        if with_prefixes:
            merged[len(rows) :, DEPTH] = _UNKNOWN
        order = _order_by_ancestry(
            merged[:, PRIORITY], np.concatenate(parents), len(rows)
        )
        return merged.take(order, axis=0), np.flatnonzero(
            np.concatenate(pending_masks)[order]
        )

    def _close_seams(self, rows: np.ndarray, prev_row: np.ndarray) -> None:
        """Fill in the LCP, in place, for rows that were not induced next to the previous row."""
        prev_priorities = _lag(rows[:, PRIORITY], prev_row[PRIORITY])
        boundaries = np.flatnonzero(
            (rows[:, PRIORITY] != prev_priorities) | (rows[:, DEPTH] == _UNKNOWN)
        )
        rows[boundaries, DEPTH] = 0
        boundaries = boundaries[
            rows[boundaries, PRIORITY] >> 1 == prev_priorities[boundaries] >> 1
        ]
        prev_positions = np.where(
            boundaries > 0, rows[boundaries - 1, POSITION], prev_row[POSITION]
        )
        rows[boundaries, DEPTH] = self._common_prefix(
            rows[boundaries, POSITION], prev_positions, 1, self.max_depth
        )

    def _common_prefix(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray | int,
        limits: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by comparing the text from offset `known_lcp`, capped at `limits`."""
        lcp = known_lcp + np.zeros(len(left), np.int64)
        limits = np.broadcast_to(limits, len(left))
        active, width = np.flatnonzero(lcp < limits), 1
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            is_equal = self.text.take(left[active] + offsets) == self.text.take(
                right[active] + offsets
            )
            n_matched = (
                np.logical_and.accumulate(is_equal).sum(axis=0)
                if width > 1
                else is_equal[0]
            )
            lcp[active] += n_matched
            active = active[(n_matched == width) & (lcp[active] < limits[active])]
            width = max(
                1, min(2 * width, self.spill.block_rows // 8 // max(len(active), 1))
            )
        return np.minimum(lcp, limits)

    def _reversed(
        self, blocks: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        stack = [Run(rows, self.spill) for rows in blocks if len(rows)]
        prev_lcp = 0
        while stack:
            rows = stack.pop().read()
            rows = rows.take(np.arange(len(rows))[::-1], axis=0)
            if with_prefixes:
                rows[:, DEPTH], prev_lcp = (
                    _lag(rows[:, DEPTH], prev_lcp),
                    rows[-1, DEPTH],
                )
            yield rows


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift the values right by one, putting `fill_value` first."""
    return np.concatenate([[fill_value], values[:-1]])


def _drain(queue: PriorityQueue) -> Iterator[np.ndarray]:
    while queue:
        yield queue.pop()[0]


def _order_by_ancestry(
    priorities: np.ndarray, parents: np.ndarray, n_popped: int
) -> np.ndarray:
    """Return the order in which the queue would have popped these rows: by priority, then by parent order.

    Popped rows are their own parents and precede induced rows of equal priority. Ties among induced rows
    are broken by pointer jumping, which doubles the ancestor distance in each round.
    """
    is_induced = np.arange(len(priorities)) >= n_popped
    order = stable_argsort(priorities)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(is_induced[order])
    tied = order[slots]
    keys = priorities[order[slots]]
    while len(tied):
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        order[slots], ranks[tied] = tied, np.repeat(slots[starts], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] * len(order) + ranks[parents[tied]]
        parents[tied] = parents[parents[tied]]
        key_order = np.argsort(keys)
        tied, keys = tied[key_order], keys[key_order]
    return order


def _range_minimum_query(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each non-empty range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    ).astype(np.int64)
