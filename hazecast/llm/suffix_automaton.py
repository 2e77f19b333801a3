"""Generalised suffix automaton over token sequences (Blumer et al., 1987).

The automaton accepts exactly the substrings of those sequences and has at most two states per token. Each state
represents the substrings with the same end positions, and its suffix link points to the state of their next shorter
suffix.
"""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Stores each state's transitions (`moves`), suffix `links`, `longest` length and `ends` (sequence, position)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_idx, sequence in enumerate(sequences):
            for end_pos, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_idx, end_pos))

    def _add_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_move(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_move(state, token)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_move(state, token)
        return new_state

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield `state` and each state along its suffix-link chain, excluding the root."""
        while state != ROOT:
            yield state
            state = self.links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest matching substring that ends at that token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length
