"""The suffix automaton of a text (Blumer et al., 1985), and greedy parsing against it."""

from __future__ import annotations

import numpy as np

# This byte never appears in valid UTF-8, so it is safe to use as padding.
PADDING = 0xFF

_EDGE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])


def build_automaton(text: bytes) -> bytes:
    """Build the minimal suffix automaton of ``text`` and return its packed edges.

    Paths from state 0 correspond to the substrings of the text. A text of ``n`` bytes produces at
    most ``2 n`` states and ``3 n`` edges.
    """
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    edge_list = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(edge_list, _EDGE).tobytes()


def count_phrases(automaton: bytes, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column, vectorized across columns.

    A byte outside the automaton's alphabet counts as a separate phrase.
    """
    transitions, symbols, start = _build_transition_table(
        np.frombuffer(automaton, _EDGE)
    )
    states = np.full(byte_matrix.shape[1], start, np.int32)
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
    for byte_row in byte_matrix:
        encoded_states = transitions.take(states + symbols.take(byte_row))
        phrase_counts += encoded_states & 1
        states = encoded_states >> 1
    return phrase_counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat state-by-symbol transition table, a byte-to-symbol map and the start offset.

    Each entry is twice the offset of its target state's row, plus one if it starts a new phrase.
    """
    root_edges = edges[edges["state"] == 0]
    unknown = len(root_edges)
    padding = len(root_edges) + 1
    width = len(root_edges) + 2
    symbols = np.full(256, unknown, np.int32)
    symbols[root_edges["byte"]], symbols[PADDING] = np.arange(unknown), padding
    dead_state = int(edges["target"].max(initial=0)) + 1
    transitions = np.empty((dead_state + 1, width), np.int32)
    transitions[:] = (
        np.append(root_edges["target"], [dead_state, dead_state]) * 2 * width + 1
    )
    transitions[:, padding] = np.arange(dead_state + 1) * 2 * width
    transitions[edges["state"], symbols[edges["byte"]]] = edges["target"] * 2 * width
    return transitions.reshape(-1), symbols, dead_state * width
