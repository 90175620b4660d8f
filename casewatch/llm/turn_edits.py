"""Minimum-cost edits that make conversation roles alternate, using min-plus products over runs of equal turns.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state
finite automaton accepts exactly these conversations. Each turn symbol maps to a matrix of minimum state
transition costs. A run of n equal symbols maps to the n-th min-plus power of that matrix, composed from cached
results of repeated squaring.

An *edit script* (the audit string) lists the edits in order, one letter each: Delete, Insert, Keep or Rerole
(reassign the role). Ties between equal-cost scripts are broken lexicographically.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Penalty for a truncated turn that is not deleted.
TRUNCATED_COST = 5
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Insertions needed to complete a conversation, indexed by its end state.
CLOSING_EDITS = ("", 2 * INSERT, INSERT, "")
CLOSING_COSTS = tuple(len(edits) * EDIT_COSTS[INSERT] for edits in CLOSING_EDITS)

# Maps (state, first letter of the role) to the next state.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_CACHE_SIZE = 16_384

# Cost vector indexed by state.
Costs = tuple[float, ...]


class TurnSymbol(NamedTuple):
    """The properties of a turn that determine which edits are chosen."""

    initial: str
    fault: str | None


def encode_turn(role: str, fault: str | None) -> TurnSymbol:
    """Encode a turn by its fault and the first letter of its role. Roles that can never be kept map to "?"."""
    return TurnSymbol(role[0] if role.startswith(("s", "u", "a")) else "?", fault)


def expected_role(state: int) -> str:
    """Return the role for a turn that is inserted or reassigned in the given state."""
    return "assistant" if state == AFTER_USER else "user"


def get_next_state(state: int, role: str) -> int | None:
    """Return the state after a turn with this role, or None if the transition is invalid."""
    return _TRANSITIONS.get((state, role[:1]))


def find_min_cost_edits(
    symbols: Iterable[TurnSymbol], start: int = START, ahead: Costs = CLOSING_COSTS
) -> tuple[str, int]:
    """Return the minimum-cost edit script and its end state. `ahead` is the remaining cost from each end state."""
    blocks = []
    for kind, exponent in reversed(list(_power_of_two_runs(symbols))):
        blocks.append((kind, exponent, ahead))
        ahead = _propagate_costs(kind, exponent, ahead)
    scripts, state = [], start
    for kind, exponent, remaining_costs in reversed(blocks):
        script, state = _reconstruct_edits(kind, exponent, state, remaining_costs)
        scripts.append(script)
    return "".join(scripts), state


def end_state_costs(state: int) -> Costs:
    """Return terminal costs that force the given end state: zero for it and infinity for all others."""
    return tuple(0 if other == state else inf for other in STATES)


def compute_edit_cost(script: str, symbols: Sequence[TurnSymbol]) -> int:
    """Return the cost of applying an edit script to the turns, including truncation penalties."""
    turn_edits = zip(script.replace(INSERT, ""), symbols, strict=True)
    n_truncated = sum(
        edit != DELETE and kind.fault == TRUNCATED for edit, kind in turn_edits
    )
    return sum(map(EDIT_COSTS.get, script)) + n_truncated * TRUNCATED_COST


def crossings(symbols: Sequence[TurnSymbol]) -> list[tuple[int, int, int]]:
    """Return every feasible (start state, end state, minimum cost) for a segment, ordered by edit script."""
    paths = set()
    for start in STATES:
        for end in STATES:
            script, actual_end = find_min_cost_edits(
                symbols, start, end_state_costs(end)
            )
            if actual_end == end:
                paths.add((script, start, end, compute_edit_cost(script, symbols)))
    return [path[1:] for path in sorted(paths)]


def resolve_boundary_states(segments: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    """Return the optimal states before, between and after conversation segments, given the `crossings` of each."""
    suffix_costs = [CLOSING_COSTS]
    for paths in reversed(segments[1:]):
        totals = [(start, cost + suffix_costs[-1][end]) for start, end, cost in paths]
        suffix_costs.append(
            tuple(
                min(total for start, total in totals if start == state)
                for state in STATES
            )
        )
    states = [START]
    for paths, ahead in zip(segments, reversed(suffix_costs)):
        candidates = (
            (cost + ahead[end], rank, end)
            for rank, (start, end, cost) in enumerate(paths)
            if start == states[-1]
        )
        states.append(min(candidates)[-1])
    return states


def _power_of_two_runs(
    symbols: Iterable[TurnSymbol],
) -> Iterator[tuple[TurnSymbol, int]]:
    """Run-length encode the symbols and split each run into power-of-two blocks, yielding (symbol, exponent)."""
    for kind, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (kind, exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


@cache
def _candidate_edits(kind: TurnSymbol, state: int) -> list[tuple[str, int, int]]:
    """List (script, cost, next state) options for a turn, with up to two insertions (a third would repeat a state)."""
    candidates = []
    penalty = TRUNCATED_COST * (kind.fault == TRUNCATED)
    for n_inserted in range(3):
        options = [(DELETE, 0, state)]
        if kind.fault not in (BLANK, DUPLICATE):
            options.append((KEEP, penalty, get_next_state(state, kind.initial)))
            options.append(
                (REROLE, penalty, get_next_state(state, expected_role(state)))
            )
        for edit, extra_cost, end in options:
            if end is not None:
                script = n_inserted * INSERT + edit
                candidates.append(
                    (script, sum(map(EDIT_COSTS.get, script)) + extra_cost, end)
                )
        state = get_next_state(state, expected_role(state))
    return candidates


@cache
def _cost_matrix_power(kind: TurnSymbol, exponent: int) -> tuple[Costs, ...]:
    """Return the matrix of minimum transition costs over 2 ** exponent turns with the same symbol."""
    if exponent == 0:
        return tuple(
            tuple(
                min(
                    (
                        cost
                        for _, cost, target in _candidate_edits(kind, start)
                        if target == end
                    ),
                    default=inf,
                )
                for end in STATES
            )
            for start in STATES
        )
    half_power = _cost_matrix_power(kind, exponent - 1)
    return tuple(
        tuple(min(map(add, row, column)) for column in zip(*half_power))
        for row in half_power
    )


@lru_cache(_CACHE_SIZE)
def _propagate_costs(kind: TurnSymbol, exponent: int, ahead: Costs) -> Costs:
    """Propagate the remaining costs backward through a block of turns.

    Only cost differences matter, so the minimum is subtracted. This leaves few distinct vectors to cache.
    """
    costs = [min(map(add, row, ahead)) for row in _cost_matrix_power(kind, exponent)]
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(_CACHE_SIZE)
def _reconstruct_edits(
    kind: TurnSymbol, exponent: int, state: int, ahead: Costs
) -> tuple[str, int]:
    """Return the optimal edit script for a block and its end state.

    Single-turn scripts are prefix-free, so solving the two halves in order preserves lexicographic tie-breaking.
    """
    if exponent == 0:
        return min(
            (cost + ahead[end], script, end)
            for script, cost, end in _candidate_edits(kind, state)
        )[1:]
    left_script, mid_state = _reconstruct_edits(
        kind, exponent - 1, state, _propagate_costs(kind, exponent - 1, ahead)
    )
    right_script, end = _reconstruct_edits(kind, exponent - 1, mid_state, ahead)
    return left_script + right_script, end
