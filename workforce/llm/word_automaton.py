"""A deterministic automaton that reads words and tells the lexicon terms within one edit.

It is the intersection of the terms' trie with their Levenshtein automata: a state holds every place in the
trie that the letters so far can have reached, with the edits still allowed there.  The transition table is
small, so numpy runs all words of many texts through it together, letter by letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DEAD = 0


@dataclass(frozen=True)
class Term:
    """A word of the lexicon, or with ``stem`` the beginning of words."""

    text: str
    stem: bool = False

    @property
    def edits(self) -> int:
        """Short terms have too many neighbours among ordinary words to allow an edit."""
        return int(len(self.text) >= (6 if self.stem else 5))


class WordAutomaton:
    def __init__(self, terms: list[Term]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t.text})
        self._class = np.full(0x110000, 1, np.int32)
        for k, c in enumerate(letters):
            self._class[ord(c)] = k + 2
        step = {c: k + 2 for k, c in enumerate(letters)}
        spelled = [[step[c] for c in t.text] for t in terms]

        def closed(places: set[tuple[int, int, int]]) -> frozenset:
            """With the places reached by leaving out a letter; a place is (term, letters read, edits left)."""
            places |= {(t, n + 1, e - 1) for t, n, e in places if e and n < len(spelled[t])}
            # A stem that has been read stays read, whatever follows.
            return frozenset(places)

        def after(places: frozenset, letter: int) -> frozenset:
            found = set()
            for t, n, e in places:
                if n == len(spelled[t]):
                    if terms[t].stem:
                        found.add((t, n, e))
                    elif e:
                        found.add((t, n, e - 1))
                    continue
                if spelled[t][n] == letter:
                    found.add((t, n + 1, e))
                if e:
                    found |= {(t, n + 1, e - 1), (t, n, e - 1)}
            return closed(found)

        start = closed({(t, 0, term.edits) for t, term in enumerate(terms)})
        number, waiting, rows = {frozenset(): _DEAD, start: 1}, [start], [[_DEAD] * (len(letters) + 2)]
        while waiting:
            places, row = waiting.pop(0), [_DEAD] * (len(letters) + 2)
            # Letters that no place waits for lead where the unknown letter, 1, does.
            for letter in (1, *sorted({spelled[t][n] for t, n, _ in places if n < len(spelled[t])})):
                next_ = after(places, letter)
                if next_ not in number:
                    number[next_] = len(number)
                    waiting.append(next_)
                if letter == 1:
                    row[1:] = [number[next_]] * (len(row) - 1)
                row[letter] = number[next_]
            rows.append(row)
        self._next = np.array(rows, np.int32)
        # What a word that ends in a state is: 0, or 1 + 2 * term, plus 1 if it took an edit.
        self._found = np.zeros(len(number), np.int32)
        for places, k in number.items():
            ends = [(terms[t].edits - e, t) for t, n, e in places if n == len(spelled[t])]
            if ends:
                edits, t = min(ends)
                self._found[k] = 1 + 2 * t + edits

    def find(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that are terms: their numbers, the terms, and whether they took an edit.

        ``letters`` are lower-case code points and the words lie from ``starts`` to ``ends``.
        """
        if not self.terms:
            starts = ends = starts[:0]
        word, state, found = np.arange(len(starts)), np.ones(len(starts), np.int32), np.zeros(len(starts), np.int32)
        at = starts.copy()
        while len(word):
            state = self._next[state, self._class[letters[at]]]
            at += 1
            done = at == ends[word]
            found[word[done]] = self._found[state[done]]
            on = ~done & (state != _DEAD)
            word, state, at = word[on], state[on], at[on]
        hits = np.flatnonzero(found)
        return hits, (found[hits] - 1) // 2, (found[hits] - 1) % 2 == 1
