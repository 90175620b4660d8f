"""Fuzzy matching of words against a lexicon using Levenshtein automata (Schulz and Mihov 2002)."""

import sys
from collections.abc import Iterable
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A term ending in this wildcard is a stem: it matches any longer word with that prefix.
STEM_MARK = "*"
# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
# Characters used to mask a letter. They never occur in benign words, so they match any letter at no edit cost.
_MASK_CHARS = "*!"
_MAX_STATES = 50_000
_N_CODE_POINTS = sys.maxunicode + 1


class Match(NamedTuple):
    """A matched term and its edit distance (insertions, deletions, substitutions and adjacent transpositions)."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms allow no edits, to avoid false positives."""
    return sum(
        len(term.removesuffix(STEM_MARK)) >= threshold
        for threshold in EDIT_LENGTH_THRESHOLDS
    )


class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term that passes through it."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.terms: list[str] = []
        self.budget = 0


class _AutomatonState:
    """A DFA state: the trie nodes reachable from the input so far, each with its minimum edit distance.

    `swaps` holds pending transpositions as (letter, node, edits), which complete if that letter is read next.
    """

    __slots__ = "best_stem", "best_word", "moves", "reach", "swaps"

    def __init__(
        self,
        reach: frozenset[tuple[_TrieNode, int]],
        swaps: frozenset[tuple[str, _TrieNode, int]],
    ):
        self.reach, self.swaps = reach, swaps
        self.moves: dict[str, _AutomatonState] = {}
        candidates = (
            Match(edits, term) for node, edits in reach for term in node.terms
        )
        accepted = [
            match for match in candidates if match.edits <= allowed_edits(match.term)
        ]
        self.best_word = min(
            (match for match in accepted if not match.term.endswith(STEM_MARK)),
            default=None,
        )
        self.best_stem = min(
            (match for match in accepted if match.term.endswith(STEM_MARK)),
            default=None,
        )


class Lexicon:
    """A fuzzy matcher built as the lazily determinized product of a term trie and a Levenshtein automaton.

    The cost of a cached transition is independent of the number of terms, and matching stops early at the
    first letter that rules out every term.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for letter in term.removesuffix(STEM_MARK).translate(_LEETSPEAK_TABLE):
                path.append(path[-1].children.setdefault(letter, _TrieNode()))
            path[-1].terms.append(term)
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._restart()

    def match(self, word: str) -> Match | None:
        """Return the closest match for a lowercase word by edit distance, or None. Ties are broken alphabetically."""
        state, matches = self._start, []
        for letter in word:
            if state.best_stem:
                matches.append(state.best_stem)
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.reach:
                break
        if state.best_word:
            matches.append(state.best_word)
        return min(matches) if matches else None

    def matching(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the indices of words that have a `match`. Vectorized so that shared prefixes are traversed once."""
        if len(self._states) > _MAX_STATES:
            self._restart()
        is_match = np.zeros(len(starts), bool)
        word_ids = np.arange(len(starts))
        positions = starts
        states, state_ids = [self._start], np.zeros(len(starts), np.int64)
        while len(word_ids):
            encoded = pa.array(
                state_ids * _N_CODE_POINTS + code_points[positions]
            ).dictionary_encode()
            source_ids, letters = (
                part.tolist()
                for part in np.divmod(encoded.dictionary.to_numpy(), _N_CODE_POINTS)
            )
            transitions = zip(map(states.__getitem__, source_ids), map(chr, letters))
            states = [
                state.moves.get(letter) or self._move(state, letter)
                for state, letter in transitions
            ]
            state_ids, positions = (
                encoded.indices.to_numpy().astype(np.int64),
                positions + 1,
            )
            matches_word, matches_stem, is_active = (
                np.fromiter(map(bool, map(attrgetter(name), states)), bool)[state_ids]
                for name in ("best_word", "best_stem", "reach")
            )
            has_next = positions < ends[word_ids]
            is_match[word_ids] = np.where(has_next, matches_stem, matches_word)
            pending = np.flatnonzero(has_next & is_active & ~matches_stem)
            word_ids, state_ids, positions = (
                word_ids[pending],
                state_ids[pending],
                positions[pending],
            )
        return np.flatnonzero(is_match)

    def _restart(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state_of([(self._root, 0)])

    def _move(self, state: _AutomatonState, raw_char: str) -> _AutomatonState:
        letter = raw_char.translate(_LEETSPEAK_TABLE)
        frontier = [
            (node, edits) for skipped, node, edits in state.swaps if skipped == letter
        ]
        swaps = set()
        for node, edits in state.reach:
            frontier.append((node, edits + 1))
            frontier.extend(
                (child, edits + (letter not in edge + _MASK_CHARS))
                for edge, child in node.children.items()
            )
            lookahead = (
                (edge, child.children.get(letter))
                for edge, child in node.children.items()
            )
            swaps.update(
                (edge, target, edits + 1)
                for edge, target in lookahead
                if target and edits < target.budget
            )
        state.moves[raw_char] = self._state_of(frontier, frozenset(swaps))
        return state.moves[raw_char]

    def _state_of(
        self, frontier: list[tuple[_TrieNode, int]], swaps: frozenset = frozenset()
    ) -> _AutomatonState:
        """Get or create the state for the epsilon closure of `frontier` (nodes reachable by skipping term letters)."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier.extend(
                        (child, edits + 1) for child in node.children.values()
                    )
        key = frozenset(min_edits.items()), swaps
        if key not in self._states:
            self._states[key] = _AutomatonState(*key)
        return self._states[key]
