"""Generalised suffix automaton over benchmark item words, used to detect n-gram contamination."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from sys import maxsize
from typing import NamedTuple

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Automaton tables indexed by state. A state represents the word sequences with the same end positions."""

    edges: list[dict[bytes, int]]
    links: list[
        int
    ]  # suffix links: the state of the longest suffix that also ends at other positions
    lengths: list[int]  # length in words of the state's longest sequence
    windows: dict[
        int, dict[int, set]
    ]  # state -> n-gram size -> item ids, for states that contain n-grams
    alarms: list[
        int
    ]  # minimum match length at which the state or one of its suffixes yields an n-gram

    def leaks(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, state)`` for every benchmark n-gram occurrence in ``words``, ordered by end.

        Runs in a single pass, tracking the length of the longest benchmark match ending at the current word.
        """
        edges, links, lengths, windows, min_match_lengths = self
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, ROOT)
            match_length = match_length + 1 if state else 0
            suffix = state
            while match_length >= min_match_lengths[suffix]:
                yield from (
                    (end - size, end, suffix)
                    for size in windows.get(suffix, ())
                    if size <= match_length
                )
                suffix = links[suffix]


def build_automaton(
    items: Sequence[tuple[Hashable, list[bytes], int]],
) -> SuffixAutomaton:
    """Build a suffix automaton from ``(item id, words, n-gram size)`` tuples."""
    automaton = SuffixAutomaton([{}], [-1], [0], {}, [])
    for _, words, _ in items:
        last = ROOT
        for word in words:
            last = _extend(automaton, last, word)

    edges, links, lengths, windows, min_match_lengths = automaton
    for item_id, words, ngram_size in items:
        state = ROOT
        for end, word in enumerate(words, 1):
            state = edges[state][word]
            while lengths[links[state]] >= ngram_size:
                state = links[state]
            if end >= ngram_size:
                windows.setdefault(state, {}).setdefault(ngram_size, set()).add(item_id)

    min_match_lengths.extend([maxsize] * len(edges))
    for state in sorted(range(1, len(edges)), key=lengths.__getitem__):
        min_match_lengths[state] = min(
            [min_match_lengths[links[state]], *windows.get(state, ())]
        )
    return automaton


def _extend(automaton: SuffixAutomaton, last: int, word: bytes) -> int:
    """Extend the longest sequence of ``last`` with ``word`` and return its state, creating it if needed."""
    edges, links, lengths, *_ = automaton
    if word in edges[last]:
        return _get_or_clone_successor(automaton, last, word)
    new_state = _add_state(automaton, {}, ROOT, lengths[last] + 1)
    while last >= 0 and word not in edges[last]:
        edges[last][word] = new_state
        last = links[last]
    if last >= 0:
        links[new_state] = _get_or_clone_successor(automaton, last, word)
    return new_state


def _get_or_clone_successor(automaton: SuffixAutomaton, state: int, word: bytes) -> int:
    """Return the successor of ``state`` on ``word``, cloning it if it also represents longer sequences."""
    edges, links, lengths, *_ = automaton
    successor = edges[state][word]
    if lengths[successor] == lengths[state] + 1:
        return successor
    clone = _add_state(
        automaton, dict(edges[successor]), links[successor], lengths[state] + 1
    )
    links[successor] = clone
    while state >= 0 and edges[state][word] == successor:
        edges[state][word] = clone
        state = links[state]
    return clone


def _add_state(
    automaton: SuffixAutomaton, edges: dict[bytes, int], link: int, length: int
) -> int:
    automaton.edges.append(edges)
    automaton.links.append(link)
    automaton.lengths.append(length)
    return len(automaton.edges) - 1
