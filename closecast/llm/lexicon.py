"""Fuzzy lexicon matching using a trie and Levenshtein automata.

Each query word is a bit-parallel automaton (Wu and Manber, 1992): bit ``i`` of row ``d`` is set if the word's first
``i`` letters are within ``d`` edits of the current trie prefix. The trie is traversed once for all words, and a word
is pruned from a branch as soon as its automaton has no active states.
"""

from collections.abc import Sequence

import numpy as np

STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 28

_STATE_LETTERS = 31
_NO_MATCH = np.iinfo(np.int64).max


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term: 1 for five to seven letters, and 2 for eight or more.

    Stems and shorter terms allow no edits, because their near matches are mostly different words.
    """
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 8)


class _TrieNode:
    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.terms: list[int] = []
        self.most_edits = 0


class Lexicon:
    """A trie of search terms. A term ending in ``*`` is a stem, which matches any longer word with that prefix."""

    def __init__(self, terms: Sequence[str]):
        self.terms, self._root = tuple(terms), _TrieNode()
        for term_index, term in enumerate(self.terms):
            letters = term.removesuffix(STEM_WILDCARD)
            node = self._root
            if not 0 < len(letters) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term needs 1 to {MAX_TERM_LENGTH} letters: {term!r}"
                )
            for letter in letters:
                node = node.children.setdefault(letter, _TrieNode())
                node.most_edits = max(node.most_edits, max_edit_distance(term))
            node.terms.append(term_index)

    def search(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's best matching term (-1 if none) and its edit distance.

        Matches are ranked by lowest edit distance, then whole terms before stems, then lowest term index.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        accept_masks = np.where(
            lengths <= _STATE_LETTERS, 1 << lengths.clip(max=_STATE_LETTERS), 0
        )
        masks = self._letter_masks(words)
        num_terms = max(len(self.terms), 1)
        best_ranks = np.full(len(words), _NO_MATCH)

        def update_best_matches(
            indices: np.ndarray, edits: int, is_stem: bool, term_index: int
        ) -> None:
            best_ranks[indices] = np.minimum(
                best_ranks[indices], (2 * edits + is_stem) * num_terms + term_index
            )

        def traverse(
            node: _TrieNode, active: np.ndarray, states: list[np.ndarray]
        ) -> None:
            for term_index in node.terms:
                if (term := self.terms[term_index]).endswith(STEM_WILDCARD):
                    update_best_matches(
                        active[(states[0] != 0) & (lengths[active] >= len(term))],
                        0,
                        True,
                        term_index,
                    )
                else:
                    for edits in range(max_edit_distance(term) + 1):
                        update_best_matches(
                            active[states[edits] & accept_masks[active] != 0],
                            edits,
                            False,
                            term_index,
                        )
            for letter, child in node.children.items():
                mask = masks[letter].take(active)
                next_states = [states[0] << 1 & mask]
                for prev_row, curr_row in zip(states, states[1 : child.most_edits + 1]):
                    next_states.append(
                        curr_row << 1 & mask
                        | prev_row
                        | (prev_row | next_states[-1]) << 1
                    )
                if len(remaining := np.flatnonzero(next_states[-1] != 0)) == len(
                    active
                ):
                    traverse(child, active, next_states)
                elif len(remaining):
                    traverse(
                        child,
                        active.take(remaining),
                        [row.take(remaining) for row in next_states],
                    )

        traverse(
            self._root,
            np.arange(len(words)),
            [np.full(len(words), (2 << d) - 1, np.uint32) for d in range(3)],
        )
        matched = best_ranks != _NO_MATCH
        return np.where(matched, best_ranks % num_terms, -1), np.where(
            matched, best_ranks // num_terms // 2, 0
        )

    def _letter_masks(self, words: Sequence[str]) -> dict[str, np.ndarray]:
        """Map each letter in the lexicon to per-word bitmasks of the automaton states it transitions to."""
        alphabet = sorted(set("".join(self.terms)))
        code_points = (
            np.array(words, f"U{_STATE_LETTERS}")
            .view(np.uint32)
            .reshape(len(words), _STATE_LETTERS)
        )
        letter_indices = np.full(ord(max(alphabet, default=" ")) + 2, len(alphabet))
        letter_indices[list(map(ord, alphabet))] = np.arange(len(alphabet))
        masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
        for position, column in enumerate(code_points.T):
            word_indices = np.flatnonzero(column)
            masks[
                letter_indices.take(column[word_indices], mode="clip"), word_indices
            ] |= np.uint32(2 << position)
        return dict(zip(alphabet, masks))
