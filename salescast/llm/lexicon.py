"""Fuzzy matching of lexicon terms using a Levenshtein automaton intersected with the lexicon's trie."""

from collections.abc import Iterable, Sequence

import numpy as np

STEM_MARKER = "…"
# Characters used to evade filters, mapped to the letters they replace. MASK_CHAR is a wildcard for any letter.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Cyrillic homoglyphs of Latin letters.
LEET_SUBSTITUTIONS |= {
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
MASK_CHAR = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_STATES = 50_000

State = frozenset[tuple[int, int]]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for ``term``. Stems and short terms allow none, to avoid false positives."""
    if term.endswith(STEM_MARKER) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


def reads_as(typed: str, letter: str) -> bool:
    """Check whether ``typed`` is ``letter`` or an obfuscation of it. This costs no edit, so short terms match too."""
    return typed in (letter, MASK_CHAR) or letter in LEET_SUBSTITUTIONS.get(typed, "")


class LexiconAutomaton:
    """Matches words against all ``terms`` at once. A term ending in ``STEM_MARKER`` accepts any suffix.

    An edit is an insertion, deletion, substitution or adjacent transposition. A state is the set of trie nodes
    reachable from the input so far, each with its minimum edit count; a negated node marks a half-completed
    transposition leading to that node. States are built lazily and cached in a transition table, so most characters
    cost one lookup for the whole lexicon.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = list(terms)
        self._children: list[dict[str, int]] = [{}]
        self._spellings = [""]
        self._edits_below = [0]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._term_at[self._insert(term)] = term_id
        self._endings = {
            children[STEM_MARKER]
            for children in self._children
            if STEM_MARKER in children
        }
        # The first symbol represents all out-of-alphabet characters.
        self._alphabet = [
            "",
            *sorted({*"".join(terms), *LEET_SUBSTITUTIONS, MASK_CHAR}),
        ]
        self._forget_states()

    def match(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index (or -1) and edit distance for each code point slice ``chars[start:end]``."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        symbols = np.zeros(0x110000, np.int32)
        symbols[[ord(letter) for letter in self._alphabet[1:]]] = np.arange(
            1, len(self._alphabet)
        )

        states = np.full(len(starts), _START, np.int32)
        active = np.flatnonzero(ends > starts)
        # Past the longest possible misspelling only stem suffixes can match, and their state no longer changes.
        for depth in range(
            max(
                (len(term) + max_edit_distance(term) for term in self._terms), default=0
            )
            + 1
        ):
            offsets = starts[active] + depth
            states[active] = next_states = self._advance(
                states[active], symbols[chars[offsets]]
            )
            active = active[(next_states != _DEAD) & (offsets + 1 < ends[active])]
        edits, term_ids = np.array(self._outcomes, np.int32).T
        return term_ids[states], edits[states]

    def match_stretched(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``match`` on a text's words, but also try collapsing runs of 3+ identical letters to two or one."""
        term_ids, edits = self.match(chars, starts, ends)
        repeat_offsets = (
            np.flatnonzero((chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2])) + 2
        )
        elongated = np.setdiff1d(
            np.searchsorted(starts, repeat_offsets, "right") - 1, [-1]
        )
        for to_drop in (repeat_offsets, np.union1d(repeat_offsets - 1, repeat_offsets)):
            bounds = (
                offsets - np.searchsorted(to_drop, offsets)
                for offsets in (starts[elongated], ends[elongated])
            )
            new_ids, new_edits = self.match(np.delete(chars, to_drop), *bounds)
            is_closer = (new_ids >= 0) & (
                (term_ids[elongated] < 0) | (new_edits < edits[elongated])
            )
            term_ids[elongated[is_closer]], edits[elongated[is_closer]] = (
                new_ids[is_closer],
                new_edits[is_closer],
            )
        return term_ids, edits

    def _insert(self, term: str) -> int:
        path = [0]
        for letter in term:
            children = self._children[path[-1]]
            if letter not in children:
                children[letter] = len(self._children)
                self._children.append({})
                self._spellings.append(term[: len(path)])
                self._edits_below.append(0)
            path.append(children[letter])
        for node in path:
            self._edits_below[node] = max(
                self._edits_below[node], max_edit_distance(term)
            )
        return path[-1]

    def _forget_states(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._outcomes: list[tuple[int, int]] = []
        self._table = np.full((64, len(self._alphabet)), _UNKNOWN, np.int32)
        self._number(frozenset())
        self._number(self._with_deletions([(0, 0)]))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states.astype(np.int64) * len(self._alphabet) + symbols
        for flat_index in np.unique(
            flat_indices[self._table.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(flat_index, len(self._alphabet))
            next_state = self._number(
                self._with_deletions(
                    self._read(self._states[state], self._alphabet[symbol])
                )
            )
            self._table[state, symbol] = next_state
        return self._table.take(flat_indices)

    def _read(self, state: State, letter: str) -> Iterable[tuple[int, int]]:
        """Yield positions reached via ``letter`` as a match, insertion, substitution or half of a transposition."""
        for node, edits in state:
            if node < 0:
                if reads_as(letter, self._spellings[-node][-2]):
                    yield -node, edits
                continue
            yield node, edits + (node not in self._endings)
            for expected, child in self._children[node].items():
                yield child, edits + (not reads_as(letter, expected))
                if edits < self._edits_below[child]:
                    grandchildren = self._children[child].items()
                    yield from (
                        (-target, edits + 1)
                        for char, target in grandchildren
                        if reads_as(letter, char)
                    )

    def _with_deletions(self, positions: Iterable[tuple[int, int]]) -> State:
        min_edits: dict[int, int] = {}
        pending = list(positions)
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._edits_below[abs(node)] + 1):
                min_edits[node] = edits
                children = self._children[node].values() if node >= 0 else ()
                pending.extend(
                    (child, edits + (child not in self._endings)) for child in children
                )
        return frozenset(min_edits.items())

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            )
            matches = (
                (edits, term)
                for edits, term in terminals
                if edits <= max_edit_distance(self._terms[term])
            )
            self._outcomes.append(min(matches, default=(0, -1)))
            if len(self._states) > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
