"""Fuzzy matching of words against a lexicon by edit distance.

Each word is a bit-parallel Levenshtein automaton, with one bit vector per edit count (Wu and
Manber, 1992). A batch of automata traverses the lexicon's trie together, and each prunes a subtree
as soon as no term in it can match. Terms that allow no edits need no automaton, so they use an
exact lookup and are not added to the trie.
"""

from collections.abc import Mapping
from itertools import repeat

import numpy as np

from adledger.llm.arrays import lengths_to_offsets, ranges

MAX_EDITS = 2
# Any word within MAX_EDITS of a term must fit in a 32-bit state vector.
MAX_TERM_LENGTH = 31 - MAX_EDITS


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term. Short terms get fewer to limit false positives."""
    return min(MAX_EDITS, (len(term) - 1) // 4)


class Trie:
    """A trie of terms, each with a maximum edit distance. Term ids follow the input order."""

    def __init__(self, terms: Mapping[str, int]):
        if any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} characters")
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        fuzzy_terms = {term: edits for term, edits in terms.items() if edits}
        prefixes = {""} | {
            term[: end + 1] for term in fuzzy_terms for end in range(len(term))
        }
        # Breadth-first order keeps each node's children contiguous.
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        non_root = list(nodes)[1:]
        self._letters, self._letter = np.unique(
            [0, *(ord(prefix[-1]) for prefix in non_root)], return_inverse=True
        )
        parents = np.array([nodes[prefix[:-1]] for prefix in non_root], np.int64)
        self._children = np.bincount(parents, minlength=len(nodes))
        self._first_child = lengths_to_offsets(self._children) + 1
        self._term = np.full(len(nodes), -1)
        self._allowed = np.array(list(terms.values()), np.int64)
        # Per edit count and node, a bitmask of the word lengths that can match in its subtree.
        self._lengths = np.zeros((MAX_EDITS + 1, len(nodes)), np.uint32)
        for term, edits in fuzzy_terms.items():
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]] = self._numbers[term]
            min_length = max(len(term) - edits, 0)
            max_length = len(term) + edits
            self._lengths[edits, path] |= (2 << max_length) - (1 << min_length)

    def nearest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term id (or -1) and edit distance. The lowest id wins ties."""
        term_ids = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        distances = np.where(term_ids < 0, MAX_EDITS + 1, 0)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        end_bits = np.where(lengths < 32, 1 << lengths % 32, 0).astype(np.uint32)
        word_idx = np.flatnonzero(end_bits & np.bitwise_or.reduce(self._lengths[:, 0]))
        char_masks = self._places_of_letters(words)
        node = np.zeros(len(word_idx), np.int64)
        # Bit i of states[e]: the word's first i characters are within e edits of the node's prefix.
        states = np.tile(
            np.uint32([[(2 << e) - 1] for e in range(MAX_EDITS + 1)]), len(word_idx)
        )
        while len(word_idx):
            fanout = self._children[node]
            word_idx = np.repeat(word_idx, fanout)
            prev = np.repeat(states, fanout, axis=1)
            node = ranges(self._first_child[node], fanout)
            states = prev << 1 & char_masks.take(
                word_idx * len(self._letters) + self._letter[node]
            )
            for edits in range(MAX_EDITS):
                states[edits + 1] |= prev[edits] | (prev[edits] | states[edits]) << 1
            end = end_bits[word_idx]
            viable = (states & (end - 1 | end) > 0) & (
                self._lengths.take(node, axis=1) & end > 0
            )
            active = np.flatnonzero(viable.any(axis=0))
            word_idx = word_idx[active]
            node = node[active]
            states = states.take(active, axis=1)

            terminal = np.flatnonzero(self._term[node] >= 0)
            candidates = word_idx[terminal]
            term = self._term[node[terminal]]
            distance = (states[:, terminal] & end_bits[candidates] == 0).sum(axis=0)
            is_match = distance <= self._allowed[term]
            for i, term_id, dist in zip(
                candidates[is_match], term[is_match], distance[is_match]
            ):
                if (dist, term_id) < (distances[i], term_ids[i]):
                    term_ids[i], distances[i] = term_id, dist
        return term_ids, distances

    def _places_of_letters(self, words: list[str]) -> np.ndarray:
        code_points = np.array(words, "U31").view(np.uint32).reshape(len(words), 31)
        char_masks = np.zeros((len(words), len(self._letters)), np.uint32)
        for position, column in enumerate(code_points.T):
            word_idx = np.flatnonzero(column)
            char_idx = np.searchsorted(self._letters, column[word_idx]) % len(
                self._letters
            )
            in_alphabet = self._letters[char_idx] == column[word_idx]
            char_masks[word_idx[in_alphabet], char_idx[in_alphabet]] |= 2 << position
        return char_masks
