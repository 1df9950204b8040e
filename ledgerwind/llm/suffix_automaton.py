"""Generalized suffix automaton over multiple token sequences (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring of the given token sequences.

    A state represents the substrings that share the same end positions. Its suffix link points to the state of
    their next shorter suffix.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self._moves: list[dict] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.alphabet = frozenset(self._moves[0])
        self._endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                suffix = state = self._moves[state][token]
                while suffix:
                    self._endings[suffix].append((sequence_index, end))
                    suffix = self._links[suffix]

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Iterable[tuple[int, Hashable]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token, where ``end`` is exclusive.

        Expects ``(position, token)`` pairs for tokens in the alphabet only. A gap in positions resets the match.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = end = 0
        for position, token in tokens:
            if position != end:
                state = length = 0
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            end = position + 1
            yield end, length, state

    def matches(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(sequence_index, end, length)`` wherever a match's suffix of at least ``min_length`` tokens ends."""
        seen = set()
        while state and length >= min_length:
            for occurrence in self._endings[state]:
                if occurrence not in seen:
                    seen.add(occurrence)
                    yield *occurrence, length
            state = self._links[state]
            length = self._longest[state]
