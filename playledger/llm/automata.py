"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns are parsed with Python's regex parser, combined into one NFA with Thompson's construction,
converted to a DFA with the subset construction, and minimized with Moore's algorithm.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and the flags ``i`` and ``s``.
They match bytes, so classes such as ``\\w`` are ASCII-only. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from re import _parser as syntax

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"
MAX_PATTERNS = 64
MAX_STATES = 50_000

_LANE_BYTES = 256
_ANY_BYTE = frozenset(range(256)) - set(SEPARATOR)
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    # Transition table: the next state, indexed by state and byte.
    transitions: np.ndarray
    # Bitmask of the patterns accepted in each state.
    accepts: np.ndarray
    start: int

    def trace(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. Each lane is
        then rerun from its actual entry state until the two runs converge, which usually takes a few bytes.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        padded = data.ljust(num_lanes * _LANE_BYTES, SEPARATOR)
        columns = (
            np.frombuffer(padded, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        table = self.transitions.ravel()
        states = np.full(num_lanes, self.start, np.uint16)
        speculative_states = np.empty(columns.shape, np.uint16)
        for step, column in enumerate(columns):
            speculative_states[step] = states = table.take(
                states.astype(np.intp) << 8 | column
            )
        state_trace = speculative_states.T.ravel()

        table = self._table
        trace_view = memoryview(state_trace)
        for lane_start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            state = trace_view[lane_start - 1]
            for position in range(lane_start, lane_start + _LANE_BYTES):
                state = table[state << 8 | padded[position]]
                if state == trace_view[position]:
                    break
                trace_view[position] = state
        return state_trace[: len(data)]

    def longest(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest match from ``start`` up to ``stop``, or ``start`` if there is none."""
        table = self._table
        accepts = memoryview(self.accepts)
        dead_state = self._dead_state
        state, end = self.start, start
        for position in range(start, stop):
            state = table[state << 8 | data[position]]
            if state == dead_state:
                break
            if accepts[state]:
                end = position + 1
        return end

    @property
    def _table(self) -> memoryview:
        return memoryview(self.transitions.ravel())

    @cached_property
    def _dead_state(self) -> int:
        is_absorbing = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return int(np.flatnonzero(is_absorbing & (self.accepts == 0)).max(initial=-1))


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that accepts a pattern when the entire input read so far matches it."""
    return _minimize_dfa(*_NFA(patterns, backwards=False).determinise())


def compile_reverse_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans a text in reverse and accepts a pattern wherever a match starts."""
    nfa = _NFA(patterns, backwards=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimize_dfa(*nfa.determinise())


class _NFA:
    """Thompson NFA with start state 0. ``moves`` holds byte-set transitions and ``jumps`` epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
        self._backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.jumps: list[list[int]] = [[]]
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._state_after(0), tree.state.flags)
            for tree in trees
        ]

    def determinise(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the subset construction. Return the transitions by byte class, accept bitmasks and byte-to-class map."""
        byte_sets = {byte_set for moves in self.moves for byte_set, _ in moves}
        memberships = [
            [True, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
        ]
        _, representative_bytes, byte_class = np.unique(
            memberships, axis=0, return_index=True, return_inverse=True
        )
        epsilon_closure = cache(self._closure)
        subsets = [epsilon_closure(frozenset([0]))]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            moves = [move for state in subset for move in self.moves[state]]
            for byte in representative_bytes.tolist():
                next_subset = epsilon_closure(
                    frozenset(target for byte_set, target in moves if byte in byte_set)
                )
                if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
                )
        accepts = [
            sum(1 << bit for bit, final in enumerate(self.finals) if final in subset)
            for subset in subsets
        ]
        return (
            np.reshape(transitions, (len(subsets), -1)),
            np.array(accepts, np.uint64),
            byte_class,
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            new_states = set(self.jumps[stack.pop()]) - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)

    def _state_after(self, *sources: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``sources``."""
        self.moves.append([])
        self.jumps.append([])
        for source in sources:
            self.jumps[source].append(len(self.jumps) - 1)
        return len(self.jumps) - 1

    def _sequence(self, items: Sequence, state: int, flags: int) -> int:
        for opcode, argument in reversed(items) if self._backwards else items:
            state = self._item(opcode, argument, state, flags)
        return state

    def _item(self, opcode: int, argument, state: int, flags: int) -> int:
        match opcode:
            case syntax.SUBPATTERN:
                _, added_flags, removed_flags, items = argument
                return self._sequence(
                    items, state, (flags | added_flags) & ~removed_flags
                )
            case syntax.BRANCH:
                return self._state_after(
                    *(self._sequence(items, state, flags) for items in argument[1])
                )
            case syntax.MAX_REPEAT:
                return self._repeat(*argument, state, flags)
        target = self._state_after()
        self.moves[state].append((_byte_set(opcode, argument, flags), target))
        return target

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(items, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop_state = self._state_after(state)
            self.jumps[self._sequence(items, loop_state, flags)].append(loop_state)
            return self._state_after(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._sequence(items, exit_states[-1], flags))
        return self._state_after(*exit_states)


def _byte_set(opcode: int, argument, flags: int) -> frozenset[int]:
    match opcode:
        case syntax.LITERAL:
            members = bytes([argument])
        case syntax.RANGE:
            members = bytes(range(argument[0], argument[1] + 1))
        case syntax.CATEGORY:
            members = b"".join(re.findall(_CATEGORIES[argument], bytes(range(256))))
        case syntax.ANY:
            return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
        case syntax.NOT_LITERAL:
            return _ANY_BYTE - _byte_set(syntax.LITERAL, argument, flags)
        case syntax.IN if argument[0][0] == syntax.NEGATE:
            return _ANY_BYTE - _byte_set(syntax.IN, argument[1:], flags)
        case syntax.IN:
            return frozenset().union(
                *(_byte_set(*member, flags) for member in argument)
            )
        case _:
            raise ValueError(f"{opcode} cannot be part of a pattern for the automaton")
    return _ANY_BYTE.intersection(
        members + members.swapcase() if flags & re.IGNORECASE else members
    )


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm: group states by accept bitmask, then refine by transitions until stable."""
    _, representatives, group_ids = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    num_groups = 0
    while len(representatives) > num_groups:
        num_groups = len(representatives)
        signatures = np.column_stack([group_ids, group_ids[transitions]])
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    byte_transitions = np.ascontiguousarray(
        group_ids[transitions[representatives]][:, byte_class], np.uint16
    )
    return Automaton(byte_transitions, accepts[representatives], int(group_ids[0]))
