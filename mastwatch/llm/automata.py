"""Greedily parse texts into the longest phrases found in a sample text, using the sample's suffix automaton."""

from __future__ import annotations

from array import array

import numpy as np

# The byte used to pad texts to equal length. It is never part of a phrase.
PADDING = 0


class PhraseParser:
    """The suffix automaton of a sample, modified so that every missing transition starts a new phrase.

    It has at most two states per sample byte, and uses four bytes of memory per state and alphabet symbol.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample) | {PADDING})
        width = len(alphabet) + 1
        self._columns = np.full(256, width - 1, np.int32)
        self._columns[alphabet] = range(len(alphabet))
        transitions = _build_suffix_automaton(
            self._columns[list(sample)].tolist(), width
        )

        # Append a state with no transitions. It is the start state, and is also entered after a byte not in the sample.
        reset_state = len(transitions)
        transitions = np.vstack((transitions, np.full(width, -1, np.int32)))
        starts_phrase = transitions < 0
        transitions = np.where(
            starts_phrase,
            np.where(starts_phrase[0], reset_state, transitions[0]),
            transitions,
        )
        (
            transitions[:, self._columns[PADDING]],
            starts_phrase[:, self._columns[PADDING]],
        ) = (reset_state, False)
        self._table = (transitions * width * 2 + starts_phrase).astype(np.int32).ravel()
        self._start = reset_state * width

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a byte matrix."""
        state = np.full(byte_matrix.shape[1], self._start, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            transition = self._table.take(state + self._columns.take(row))
            phrase_counts += transition & 1
            state = transition >> 1
        return phrase_counts


def _build_suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Build the transition table with the online algorithm of Blumer et al. (1985). Missing transitions are -1."""
    empty_row = array("i", [-1] * width)
    transitions = array("i", empty_row)
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_link)
        transitions += empty_row
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and transitions[state * width + symbol] < 0:
            transitions[state * width + symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state * width + symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(suffix_link)
            transitions += transitions[target * width : (target + 1) * width]
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state * width + symbol] == target:
                transitions[state * width + symbol] = clone
                state = suffix_link[state]
    return np.frombuffer(transitions, np.int32).reshape(-1, width)
