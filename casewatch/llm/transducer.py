"""A minimal acyclic transducer from byte strings to lists of ids (Mihov and Maurel 2001), stored as one flat file.

Each id is emitted on the earliest arc that determines it, so words share states for common suffixes as well as
common prefixes.

The file is a sequence of little-endian uint32 values: the start state and the number of arcs; the arc keys, which
encode source state and label, in ascending order; the arc targets; the offsets of the arc outputs; and the outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby
from os.path import commonprefix

import numpy as np

from casewatch.llm.texts import concat_ranges

NUMBER = np.dtype("<u4")

# 256 is the end-of-word label that follows a word's last byte; 257 is the number of labels, used to encode arc keys.
UINT32_DTYPE = 256
_END_LABEL = 257
_FINAL_STATE = 0

_Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(word_to_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps these words to their ids and rejects all others."""
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state for sorted entries sharing a `depth`-byte prefix, reusing any state with identical arcs."""
        arcs = []
        for label, group in groupby(
            entries,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else UINT32_DTYPE,
        ):
            arc_entries = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in arc_entries])
                if len(arc_entries) > 1
                else arc_entries[0][1]
            )
            target = (
                _FINAL_STATE
                if label == UINT32_DTYPE
                else build_state(arc_entries, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in word_to_ids.items()), 0, 0
    )
    arcs = [
        (state * _END_LABEL + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    offsets = accumulate(map(len, outputs), initial=0)
    values = chain(
        [start_state, len(arcs)], keys, targets, offsets, chain.from_iterable(outputs)
    )
    return np.fromiter(values, NUMBER).tobytes()


class Transducer:
    """A compiled transducer backed by a memory-mapped file. Workers on the same machine share its pages."""

    def __init__(self, path: str):
        values = np.asarray(np.memmap(path, NUMBER, "r"))
        self._start, n_arcs = values[:2].tolist()
        sections = np.split(values[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = sections

    @property
    def n_states(self) -> int:
        """The number of states, including the final state. The start state has the highest index."""
        return self._start + 1

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a vectorized lookup of the concatenated words in `data`, delimited by `offsets`.

        Returns a mask of known words and parallel (word index, id) arrays for them. Each word's ids are in order.
        """
        is_known = np.zeros(len(offsets) - 1, bool)
        transitions = [np.empty((2, 0), np.int64)]
        word_indices = np.arange(len(is_known) if len(self._keys) else 0)
        positions = offsets[word_indices]
        states = np.full(len(word_indices), self._start, NUMBER)
        labels = np.append(data, 0).astype(NUMBER)
        while len(word_indices):
            at_end = positions == offsets[word_indices + 1]
            keys = states * _END_LABEL + np.where(
                at_end, UINT32_DTYPE, labels[positions]
            )
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys.take(arcs, mode="clip") == keys
            transitions.append(np.stack([word_indices, arcs])[:, has_arc])
            is_known[word_indices[has_arc & at_end]] = True
            active = np.flatnonzero(has_arc & ~at_end)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = self._targets[arcs[active]]
        word_indices, arcs = np.concatenate(transitions, axis=1)
        output_starts = self._offsets[arcs].astype(np.int64)
        output_sizes = np.where(
            is_known[word_indices], self._offsets[arcs + 1] - output_starts, 0
        )
        return (
            is_known,
            np.repeat(word_indices, output_sizes),
            self._outputs[concat_ranges(output_starts, output_sizes)],
        )
