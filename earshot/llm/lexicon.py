"""Fuzzy matching of possibly misspelled words against a lexicon.

Terms are stored in a trie. A Levenshtein automaton tracks a position in a term and the edits used
so far, so each state of its intersection with the trie is a set of (node, edits) pairs. States and
transitions are built lazily and cached: matching costs one lookup per letter, and most words are
rejected after two or three.
"""

from __future__ import annotations

from collections.abc import Mapping

# A term with this suffix is a stem: it matches any longer word with that exact prefix.
STEM_MARKER = "-"
# Look-alike characters and the letters they stand for. These substitutions don't count as edits.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))
MAX_STATES = 100_000


def get_max_edits(term: str) -> int:
    """Return a term's edit limit: 2 for 9+ letters, 1 for 5+, and 0 for shorter terms or stems."""
    return 0 if term.endswith(STEM_MARKER) else (len(term) >= 5) + (len(term) >= 9)


class _TrieNode:
    """A trie node. ``allowance`` is the highest edit limit of any term passing through it."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.allowance = 0


class _AutomatonState:
    """A set of (node, edits, pending transposition letter) positions and the terms they match."""

    def __init__(self, positions: frozenset, matches: tuple[tuple[str, int], ...]):
        self.positions, self.matches = positions, matches
        self.moves: dict[str, _AutomatonState] = {}


class Lexicon:
    """A set of terms, each with a maximum edit distance.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters. A word
    must begin with the term's first letter, as nearly all misspellings do.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self.allowances = max_edits_by_term
        self.root = _TrieNode()
        for term, max_edits in max_edits_by_term.items():
            node = self.root
            for letter in term:
                node = node.children.setdefault(letter, _TrieNode())
                node.allowance = max(node.allowance, max_edits)
            node.term = term
        self._forget_states()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return (term, edit distance) for each term that matches ``word``."""
        if len(self.states) > MAX_STATES:
            self._forget_states()
        state = self.start
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.positions:
                break
        return state.matches

    def _forget_states(self) -> None:
        self.states: dict[frozenset, _AutomatonState] = {}
        self.start = _AutomatonState(frozenset([(self.root, 0, None)]), ())

    def _move(self, state: _AutomatonState, letter: str) -> _AutomatonState:
        variants = (letter, LEETSPEAK_MAP.get(letter))
        min_edits = {}
        transpositions = set()

        def visit(node: _TrieNode, edits: int) -> None:
            if edits <= node.allowance and edits < min_edits.get(node, edits + 1):
                min_edits[node] = edits
                for child in node.children.values() if edits < node.allowance else ():
                    visit(child, edits + 1)

        for node, edits, pending_letter in state.positions:
            if pending_letter:
                if pending_letter in variants:
                    visit(node, edits)
                continue
            can_edit = edits < node.allowance
            visit(
                node,
                edits if node.term and node.term.endswith(STEM_MARKER) else edits + 1,
            )
            for label, child in node.children.items():
                if label in variants or label == STEM_MARKER:
                    visit(child, edits)
                elif can_edit:
                    visit(child, edits + 1)
                    targets = (
                        child.children[v] for v in variants if v in child.children
                    )
                    transpositions.update(
                        (target, edits + 1, label) for target in targets
                    )

        positions = frozenset(
            transpositions | {(node, edits, None) for node, edits in min_edits.items()}
        )
        if positions not in self.states:
            candidates = (
                (node.term, edits) for node, edits in min_edits.items() if node.term
            )
            matches = sorted(
                match for match in candidates if match[1] <= self.allowances[match[0]]
            )
            self.states[positions] = _AutomatonState(positions, tuple(matches))
        state.moves[letter] = self.states[positions]
        return state.moves[letter]
