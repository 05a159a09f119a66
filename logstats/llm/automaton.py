"""Counts of phrases in an acyclic automaton over words.

A state carries the count of the phrase that leads to it. Phrases with equal beginnings share
states, and equal endings are merged while the automaton grows, so it is built in one pass over
sorted phrases and never holds more than the longest phrase unmerged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

Phrase = tuple[str, ...]


@dataclass(frozen=True)
class CountAutomaton:
    """State ``s`` has the count ``counts[s]`` and the edges ``edge[s]`` to ``edge[s + 1]``; the last state is the start."""

    counts: list[int]
    edge: list[int]
    words: list[str]
    targets: list[int]

    def edges(self, state: int) -> dict[str, int]:
        span = slice(self.edge[state], self.edge[state + 1])
        return dict(zip(self.words[span], self.targets[span], strict=True))

    def phrases(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases with a count, in order."""
        todo: list[tuple[Phrase, int]] = [((), len(self.counts) - 1)]
        while todo:
            phrase, state = todo.pop()
            if self.counts[state]:
                yield phrase, self.counts[state]
            todo += [((*phrase, word), target) for word, target in reversed(self.edges(state).items())]


def build(sorted_phrases: Iterable[tuple[Phrase, int]]) -> CountAutomaton:
    """The automaton of phrases that come in order, each once, with counts above zero."""
    made = CountAutomaton([], [0], [], [])
    known: dict[tuple, int] = {}
    path: list[tuple[str, int, list[tuple[str, int]]]] = [("", 0, [])]  # word, count and finished edges of open states

    def close(depth: int) -> None:
        while len(path) > depth:
            word, count, edges = path.pop()
            state = known.setdefault((count, *edges), len(made.counts))
            if state == len(made.counts):
                made.counts.append(count)
                made.words.extend(w for w, _ in edges)
                made.targets.extend(t for _, t in edges)
                made.edge.append(len(made.words))
            if path:
                path[-1][2].append((word, state))

    for phrase, count in sorted_phrases:
        shared = 0
        while shared < min(len(path) - 1, len(phrase)) and path[shared + 1][0] == phrase[shared]:
            shared += 1
        close(shared + 1)
        path.extend((word, 0, []) for word in phrase[shared:])
        path[-1] = (path[-1][0], count, path[-1][2])
    close(1)
    known.clear()  # the start is a state of its own, and the last one
    close(0)
    return made


def union(automata: Iterable[CountAutomaton], at_least: int = 1) -> CountAutomaton:
    """One automaton with the counts of all added up, without phrases that stay below ``at_least``."""
    merged = groupby(heapq.merge(*(a.phrases() for a in automata), key=itemgetter(0)), key=itemgetter(0))
    summed = ((phrase, sum(count for _, count in same)) for phrase, same in merged)
    return build((phrase, count) for phrase, count in summed if count >= at_least)


def compose(asked: CountAutomaton, counted: CountAutomaton) -> Iterator[tuple[Phrase, int]]:
    """The phrases of ``asked`` with their counts in ``counted``, found by following both at once."""
    todo: list[tuple[Phrase, int, int]] = [((), len(asked.counts) - 1, len(counted.counts) - 1)]
    while todo:
        phrase, a, c = todo.pop()
        if asked.counts[a] and counted.counts[c]:
            yield phrase, counted.counts[c]
        there = counted.edges(c)
        todo += [((*phrase, word), target, there[word]) for word, target in asked.edges(a).items() if word in there]
