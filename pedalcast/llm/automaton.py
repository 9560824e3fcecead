"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, ``[...]`` classes, ``\\xHH`` and escaped punctuation, groups, ``|``, ``?``, ``*``, ``+``,
``{m,n}`` and a leading ``(?i)`` for ASCII case-insensitive matching. No pattern matches the byte 0xFF. It never
occurs in UTF-8, so it can be used as a separator between texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SEPARATOR = 0xFF
START_STATE = 0
MAX_PATTERNS = 63
MAX_STATES = 20_000
LANE_BYTES = 256

_ANY_BYTE = frozenset(range(SEPARATOR))
_BYTE_SET_PATTERN = re.compile(
    r"\[(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[^A-Za-z0-9]|[^\\()\[\]{}|?*+^$]"
)
_QUANTIFIER_PATTERN = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """A multi-pattern DFA over bytes.

    ``transitions[state, byte]`` is the next state. Bit ``i`` of ``accepts[state]`` is set if the state accepts
    pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
    ) -> "Automaton":
        """Compile ``patterns`` into a minimal DFA.

        Matches are anchored at the first byte unless ``anywhere`` is set. With ``backwards``, the DFA matches
        input read in reverse.
        """
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
        nfa = _GlushkovNFA(backwards)
        for index, pattern in enumerate(patterns):
            nfa.add_pattern(pattern, 1 << index)
        return cls(*_minimise_dfa(*_nfa_to_dfa(nfa, anywhere)))

    @cached_property
    def steps(self) -> list[list[int]]:
        """The transition table as nested lists, for byte-by-byte lookups."""
        return self.transitions.tolist()

    @cached_property
    def _dead_states(self) -> set[int]:
        is_absorbing = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return set(np.flatnonzero(is_absorbing & (self.accepts == 0)).tolist())

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match beginning at ``start``, or ``start`` if there is no match."""
        state, end = START_STATE, start
        for position in range(start, len(data)):
            state = self.steps[state][data[position]]
            if state in self._dead_states:
                break
            if self.accepts[state]:
                end = position + 1
        return end

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into fixed-size lanes, which are scanned speculatively from the start state in one
        vectorised pass. Each lane is then rescanned from the actual end state of the previous lane until the
        states converge.
        """
        padded = data + bytes([SEPARATOR]) * (-len(data) % LANE_BYTES)
        columns = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
        )
        lane_states = np.empty(columns.shape, np.int32)
        current_states = np.full(columns.shape[1], START_STATE, np.int32)
        for column, next_states in zip(columns, lane_states):
            current_states = self.transitions.take(
                current_states * 256 + column, out=next_states, mode="clip"
            )
        states = lane_states.T.ravel()[: len(data)]
        states_view, position = memoryview(states), 0
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(max(position, lane_start), len(data)):
                state = self.steps[states_view[position - 1]][data[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
        return states


@dataclass(frozen=True)
class _Fragment:
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovNFA:
    """A nondeterministic automaton with one state per byte set in the patterns (Glushkov's construction)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.byte_sets: list[frozenset[int]] = [frozenset()]
        self.follow: list[set[int]] = [set()]
        self.accepts = [0]

    def add_pattern(self, pattern: str, accept_mask: int) -> None:
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        self._pattern = pattern.removeprefix("(?i)")
        fragment, end = self._alternatives(0)
        if end < len(self._pattern) or not pattern.isascii():
            raise ValueError(f"Unsupported syntax in the pattern {pattern!r}.")
        self.follow[START_STATE] |= fragment.first
        for position in fragment.last:
            self.accepts[position] |= accept_mask

    def _alternatives(self, offset: int) -> tuple[_Fragment, int]:
        fragment = _Fragment()
        while self._pattern.startswith("(", offset) or _BYTE_SET_PATTERN.match(
            self._pattern, offset
        ):
            term, offset = self._repeated(offset)
            fragment = (
                self._join(term, fragment)
                if self.backwards
                else self._join(fragment, term)
            )
        if not self._pattern.startswith("|", offset):
            return fragment, offset
        other, offset = self._alternatives(offset + 1)
        return (
            _Fragment(
                fragment.first | other.first,
                fragment.last | other.last,
                fragment.optional or other.optional,
            ),
            offset,
        )

    def _repeated(self, offset: int) -> tuple[_Fragment, int]:
        atom, end = self._atom(offset)
        quantifier = _QUANTIFIER_PATTERN.match(self._pattern, end)
        if not quantifier:
            return atom, end
        if quantifier[0] in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[quantifier[0]]
        else:
            min_count = int(quantifier[1])
            max_count = (
                int(quantifier[3])
                if quantifier[3]
                else None if quantifier[2] else min_count
            )
        fragment = _Fragment()
        for repetition in range(max(min_count, 1) if max_count is None else max_count):
            atom = self._atom(offset)[0] if repetition else atom
            fragment = self._join(
                fragment,
                _Fragment(
                    atom.first, atom.last, atom.optional or repetition >= min_count
                ),
            )
        if max_count is None:
            self._join(atom, atom)
        return fragment, quantifier.end()

    def _atom(self, offset: int) -> tuple[_Fragment, int]:
        if self._pattern.startswith("(", offset):
            fragment, end = self._alternatives(offset + 1)
            if not self._pattern.startswith(")", end):
                raise ValueError(
                    f"Unsupported syntax in the pattern {self._pattern!r}."
                )
            return fragment, end + 1
        token = _BYTE_SET_PATTERN.match(self._pattern, offset)
        matching_bytes = re.findall(token[0].encode(), bytes(_ANY_BYTE), self._flags)
        self.byte_sets.append(frozenset(b"".join(matching_bytes)))
        self.follow.append(set())
        self.accepts.append(0)
        position_set = frozenset([len(self.follow) - 1])
        return _Fragment(position_set, position_set, optional=False), token.end()

    def _join(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)


def _nfa_to_dfa(nfa: _GlushkovNFA, anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction, computing transitions once per byte equivalence class."""
    positions_by_byte = [
        frozenset(
            position
            for position, byte_set in enumerate(nfa.byte_sets)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    byte_classes = list(dict.fromkeys(positions_by_byte))
    always_active = frozenset([START_STATE] if anywhere else [])
    subsets = [frozenset([START_STATE])]
    state_ids = {subsets[0]: START_STATE}
    transitions, accepts = [], []
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follow[position] for position in subset))
        targets = [
            (reachable & positions) | always_active for positions in byte_classes
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; use fewer counted repeats."
            )
        transitions.append([state_ids[target] for target in targets])
        accepts.append(sum({nfa.accepts[position] for position in subset}))
    return np.array(transitions)[
        :, [byte_classes.index(positions) for positions in positions_by_byte]
    ], np.array(accepts, np.int64)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm: split blocks until all their states transition to the same blocks."""
    blocks, num_blocks = accepts, 0
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if len(block_ids) == num_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return (
                np.ascontiguousarray(blocks[transitions[representatives]], np.int32),
                accepts[representatives],
            )
        num_blocks = len(block_ids)
