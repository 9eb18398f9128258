"""A word-level suffix automaton (Blumer et al., 1985) that tracks the earliest document containing each substring."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """An automaton stored as flat arrays that are searched in place and take at most 84 bytes per word.

    Transitions use a CSR layout: a state's edges are ``first_edge[state]:first_edge[state + 1]``, sorted by word hash.
    """

    length: array
    link: array
    earliest: array
    first_edge: array
    edge_word: array
    edge_target: array


def build_automaton(passages: Iterable[tuple[int, Sequence[int]]]) -> SuffixAutomaton:
    """Build an automaton from (document id, word hashes) pairs, which must be sorted by ascending id."""
    length = array("i", [0])
    link = array("i", [-1])
    earliest = array("q", [0])
    edges = [{}]

    def add_state(
        max_length: int, suffix_link: int, doc_id: int, transitions: dict[int, int]
    ) -> int:
        length.append(max_length)
        link.append(suffix_link)
        earliest.append(doc_id)
        edges.append(transitions)
        return len(edges) - 1

    def get_or_clone_successor(state: int, word: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``word``, cloning the target if needed."""
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = link[target] = add_state(
            length[state] + 1, link[target], earliest[target], edges[target].copy()
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    for doc_id, words in passages:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_successor(last, word)
                continue
            state, last = last, add_state(length[last] + 1, 0, doc_id, {})
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_successor(state, word)
    return SuffixAutomaton(length, link, earliest, *_flatten_transitions(edges))


def iter_matching_statistics(
    automaton: SuffixAutomaton, words: Sequence[int], doc_id: int
) -> Iterator[int]:
    """For each word, yield the length of the longest substring ending there that occurs in a document before ``doc_id``."""
    length, link, earliest, first_edge, edge_word, edge_target = automaton
    state = match_length = 0
    for word in words:
        while True:
            stop = first_edge[state + 1]
            edge = bisect_left(edge_word, word, first_edge[state], stop)
            if (
                edge < stop
                and edge_word[edge] == word
                and earliest[edge_target[edge]] < doc_id
            ):
                state = edge_target[edge]
                match_length = match_length + 1
                break
            if not state:
                break
            state = link[state]
            match_length = length[state]
        yield match_length


def find_maximal_matches(
    automaton: SuffixAutomaton, words: Sequence[int], doc_id: int, min_length: int
) -> list[tuple[int, int]]:
    """Return the maximal half-open spans of at least ``min_length`` words that occur in an earlier document."""
    lengths = np.fromiter(
        iter_matching_statistics(automaton, words, doc_id), np.int64, len(words)
    )
    ends = 1 + np.flatnonzero(
        (lengths >= min_length) & (np.diff(lengths, append=0) <= 0)
    )
    return list(zip((ends - lengths[ends - 1]).tolist(), ends.tolist()))


def _flatten_transitions(edges: list[dict[int, int]]) -> tuple[array, array, array]:
    counts = np.fromiter(map(len, edges), np.int32, len(edges))
    words = np.fromiter(chain.from_iterable(edges), np.uint64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    order = np.lexsort((words, np.repeat(np.arange(len(edges)), counts)))
    first_edge = np.append(0, counts.cumsum()).astype(np.int32)
    return (
        array("i", first_edge.tobytes()),
        array("Q", words[order].tobytes()),
        array("i", targets[order].tobytes()),
    )
