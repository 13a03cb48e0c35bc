"""A vectorized Aho-Corasick automaton that finds the longest match at every position of a text."""

from collections.abc import Callable, Mapping

import numpy

NONE = -1

# Use a prime table size so that keys are distributed evenly.
_CACHE_SLOTS = 2**20 - 3
_LANE_SIZE = 256


class PairCache:
    """A fixed-size, direct-mapped cache that memoizes a function of two integers below 2^31."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._pairs = numpy.full(_CACHE_SLOTS, NONE)
        self._values = numpy.zeros(_CACHE_SLOTS, numpy.int32)

    def __call__(self, left: numpy.ndarray, right: numpy.ndarray) -> numpy.ndarray:
        keys = left.astype(numpy.int64) << 32 | right
        slots = keys % _CACHE_SLOTS
        values = self._values[slots]
        is_miss = self._pairs[slots] != keys
        if is_miss.any():
            new_keys, inverse = numpy.unique(keys[is_miss], return_inverse=True)
            new_values = numpy.array(
                [self._function(*divmod(key, 2**32)) for key in new_keys.tolist()]
            )
            values[is_miss] = new_values[inverse]
            slots, first_indices = numpy.unique(
                new_keys % _CACHE_SLOTS, return_index=True
            )
            self._pairs[slots], self._values[slots] = (
                new_keys[first_indices],
                new_values[first_indices],
            )
        return values


class Automaton:
    """Scans text right to left, so each state is a pattern suffix and its matches share a start position."""

    def __init__(self, patterns: Mapping[str, int]) -> None:
        self._states = sorted(
            {
                pattern[start:]
                for pattern in patterns
                for start in range(len(pattern) + 1)
            },
            key=len,
        )
        self._number = {state: state_id for state_id, state in enumerate(self._states)}
        self._failure, longest_matches = [0], [NONE]
        for state in self._states[1:]:
            failure = (
                self._step(self._failure[self._number[state[1:]]], ord(state[0]))
                if len(state) > 1
                else 0
            )
            self._failure.append(failure)
            longest_matches.append(patterns.get(state, longest_matches[failure]))
        self._longest, self._steps = numpy.array(
            longest_matches, numpy.int32
        ), PairCache(self._step)

    def shorter(self, pattern: str) -> int:
        """Return the value of the longest pattern that is a proper prefix of ``pattern``, or ``NONE``."""
        return self._longest[self._failure[self._number[pattern]]]

    def longest(self, text: numpy.ndarray) -> numpy.ndarray:
        """Return the value of the longest pattern starting at each character code of ``text``, or ``NONE``."""
        matches = numpy.empty(len(text), numpy.int32)
        states = numpy.zeros(-(-len(text) // _LANE_SIZE), numpy.int32)
        # Scan the text in parallel lanes. Each lane overlaps the next by the maximum pattern length.
        for offset in reversed(
            range(min(len(text), _LANE_SIZE + len(self._states[-1])))
        ):
            codes = text[offset::_LANE_SIZE]
            states[: len(codes)] = self._steps(states[: len(codes)], codes)
            if offset < _LANE_SIZE:
                matches[offset::_LANE_SIZE] = self._longest[states[: len(codes)]]
        return matches

    def _step(self, state: int, code: int) -> int:
        while (
            next_state := self._number.get(chr(code) + self._states[state])
        ) is None and state:
            state = self._failure[state]
        return next_state or 0
