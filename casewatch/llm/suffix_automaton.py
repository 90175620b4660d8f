"""A generalized suffix automaton (Blumer et al. 1987) that accepts every substring of a set of word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state groups substrings with the same end positions, and links to their longest suffix in another state."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._links, self._lengths = [ROOT], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                while state != ROOT:
                    self._ends[state].append((sequence_id, end))
                    state = self._links[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each word, skipping words with no match."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        vocabulary = transitions[ROOT]
        state = ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = ROOT
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) to the length of the match's longest suffix ending there, if >= `min_length`."""
        match_lengths = {}
        while length >= min_length:
            match_lengths = dict.fromkeys(self._ends[state], length) | match_lengths
            state = self._links[state]
            length = self._lengths[state]
        return match_lengths

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._moves[last_state]:
            return self._split(last_state, word)
        new_state = self._add(self._lengths[last_state] + 1, {}, ROOT)
        state = last_state
        while word not in self._moves[state]:
            self._moves[state][word] = new_state
            if state == ROOT:
                return new_state
            state = self._links[state]
        self._links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add(
            self._lengths[state] + 1, dict(self._moves[target]), self._links[target]
        )
        self._links[target] = clone
        while self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add(self, length: int, transitions: dict, suffix_link: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
