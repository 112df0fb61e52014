"""Fuzzy matching of words against a lexicon.

A Levenshtein automaton state is a position in a term plus the number of edits used to reach it.
Intersecting the automaton with a trie matches all terms at once, with trie nodes as positions
(Schulz and Mihov, "Fast string correction with Levenshtein automata", 2002). The DFA is built
lazily and cached, so matching costs one lookup per character and stops early once no term can
match.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_TRANSITIONS = 200_000


class Term(NamedTuple):
    """A lexicon entry with a maximum edit distance of ``edits``. Stems accept any suffix."""

    text: str
    edits: int = 0
    is_stem: bool = False


class Match(NamedTuple):
    """The lexicon index of a matched term and the Levenshtein distance to it."""

    term: int
    edits: int


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    any_ending: "_Node | None" = None
    budget: int = 0


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state: the trie nodes reached by the input so far, with their minimum edit counts."""

    reached: dict[_Node, int]
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the closest term to a word by edit distance.

    Ties prefer whole words over stems, then longer terms, then earlier lexicon entries.
    """

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms, self._root = terms, _Node()
        for index, term in enumerate(terms):
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].terms.append(index)
            if term.is_stem:
                suffix_node = path[-1].any_ending or _Node()
                path[-1].any_ending = suffix_node.any_ending = suffix_node
                suffix_node.terms.append(index)
                path.append(suffix_node)
            for node in path:
                node.budget = max(node.budget, term.edits)
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest term that matches within its own edit limit, or ``None``."""
        if self._n_transitions > _MAX_TRANSITIONS:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._n_transitions = 0
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in state.reached.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
            if node.any_ending:
                frontier.append((node.any_ending, edits))
        state.moves[char] = self._state(frontier)
        self._n_transitions += 1
        return state.moves[char]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the epsilon closure of ``frontier`` (character deletions)."""
        reached: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(reached.items())
        if key not in self._states:
            candidates = (
                Match(term, edits)
                for node, edits in reached.items()
                for term in node.terms
            )
            matches = (
                match
                for match in candidates
                if match.edits <= self._terms[match.term].edits
            )
            self._states[key] = _State(
                reached, min(matches, key=self._rank, default=None)
            )
        return self._states[key]

    def _rank(self, match: Match) -> tuple:
        term = self._terms[match.term]
        return match.edits, term.is_stem, -len(term.text), match.term
