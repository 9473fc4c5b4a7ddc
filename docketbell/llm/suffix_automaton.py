"""A generalised suffix automaton over words (Blumer et al., 1987), stored in flat arrays for streaming matches."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from docketbell.llm.arrays import Ragged, search_sorted

_ROOT = 0
_LANE_WORDS = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises every substring of the indexed word sequences.

    Each state represents the substrings with the same set of end positions. `depths` holds the length of each state's
    longest substring, and `links` its suffix link. `moves` holds the sorted transition keys, `state << 32 | word`.
    """

    vocabulary: pd.Index
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, sequences: Ragged) -> "SuffixAutomaton":
        codes, vocabulary = pd.factorize(sequences.values)
        builder = _AutomatonBuilder()
        encoded = Ragged(codes, sequences.offsets)
        for row in range(len(encoded)):
            builder.add(encoded.row(row).tolist())
        edges = (
            (src << 32 | word, dst)
            for src, outgoing in enumerate(builder.moves)
            for word, dst in outgoing.items()
        )
        keys, targets = np.fromiter(edges, (np.int64, 2)).T
        order = np.argsort(keys)
        links = np.array(builder.links, np.int32)
        depths = np.array(builder.depths, np.int32)
        return cls(
            pd.Index(vocabulary),
            keys[order],
            targets[order].astype(np.int32),
            links,
            depths,
        )

    def stream(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of `texts`.

        Matching is vectorised over many cursors. One starts wherever the automaton must be at its root, and others at
        fixed intervals. A cursor that reaches already scanned words continues only while its match is the longer one.
        """
        words = self.vocabulary.get_indexer(texts.values)
        in_vocab = words >= 0
        can_extend = np.append(in_vocab & np.roll(in_vocab, 1), False)
        can_extend[texts.offsets] = False
        can_start = ~can_extend[:-1]
        can_start[::_LANE_WORDS] = True

        states, lengths = np.zeros((2, len(words)), np.int64)
        positions = np.flatnonzero(in_vocab & can_start)
        # The root's transitions sort first, one per vocabulary word, so word codes index them directly.
        state = self.targets[words[positions]].astype(np.int64)
        length = np.ones(len(positions), np.int64)
        while len(positions):
            is_longer = length > lengths[positions]
            states[positions[is_longer]], lengths[positions[is_longer]] = (
                state[is_longer],
                length[is_longer],
            )
            active = is_longer & can_extend[positions + 1]
            positions = positions[active] + 1
            state, length = self._advance(
                state[active], length[active], words[positions]
            )
        return states, lengths

    def shorten(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Follow suffix links from `states` and return the states of the suffixes with the given `lengths`."""
        states, pending = states.copy(), np.arange(len(states))
        while len(
            pending := pending[
                self.depths[self.links[states[pending]]] >= lengths[pending]
            ]
        ):
            states[pending] = self.links[states[pending]]
        return states

    def _advance(
        self, state: np.ndarray, length: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each cursor by one in-vocabulary word, following suffix links until a transition exists."""
        pending = np.arange(len(state))
        while len(pending):
            transition_idx, found = search_sorted(
                self.moves, state[pending] << 32 | word[pending]
            )
            state[pending[found]] = self.targets[transition_idx[found]]
            pending = pending[~found]
            state[pending] = self.links[state[pending]]
            length[pending] = self.depths[state[pending]]
        return state, length + 1


class _AutomatonBuilder:
    """Builds a suffix automaton online, one word at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.depths = [-1], [0]

    def add(self, words: list[int]) -> None:
        last = _ROOT
        for word in words:
            last = (
                self._solid_target(last, word)
                if word in self.moves[last]
                else self._grow(last, word)
            )

    def _grow(self, last: int, word: int) -> int:
        new_state = self._state({}, _ROOT, self.depths[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a deeper state if needed."""
        target = self.moves[state][word]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self.links[target] = self._state(
            dict(self.moves[target]), self.links[target], depth
        )
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _state(self, transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.depths.append(depth)
        return len(self.depths) - 1
