"""A word-level suffix automaton (Blumer et al., 1985) tracking each substring's first document."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Words never contain whitespace, so matches cannot cross passage boundaries.
_SEPARATOR = b" "


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest substring length and smallest document id."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    earliest: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> "SuffixAutomaton":
        """Build an automaton from (id, words) passages, which must be sorted by ascending id."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        min_ids = [0]
        last = 0
        for doc_id, words in passages:
            for word in (*words, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                min_ids.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    min_ids.append(min_ids[target])
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]
                    links[target] = links[last] = clone
        return cls(transitions, links, lengths, min_ids)

    def matching_statistics(self, words: Iterable[bytes], before_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, among ids below `before_id`."""
        transitions, links, lengths, min_ids = self
        state = length = 0
        match_lengths = []
        for word in words:
            target = transitions[state].get(word)
            while state and (target is None or min_ids[target] >= before_id):
                state = links[state]
                length = lengths[state]
                target = transitions[state].get(word)
            if target is not None and min_ids[target] < before_id:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths
