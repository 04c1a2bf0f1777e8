"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from itertools import chain, repeat

import numpy as np

#: Python counts these as white space and the tokenizer doesn't.
_UNSHARED_SPACE = re.compile("[\x1c-\x1f]")
#: Latin letters, then perhaps punctuation: two pieces for a tokenizer that splits words into runs of letters.
_PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-&(-/:-@\\[-`{-~]*)")
_PROBES = ("Word", "\u00c9t\u00e9", "one.", "TWO!!", "\u0153uvre,", "stra\u00dfe|")


class TextEncoder:
    """Encodes texts word by word, remembering the ids of words already seen.

    The tokenizer must drop white space and never join characters across it, as lower-casing word BPE does,
    so that a text's ids are the ids of its words in turn.  At most ``cached_words`` words are remembered, and where
    there is no room left, those seen in several texts stay.
    Where the tokenizer splits lower-cased letters from punctuation, plain words skip its slow
    normalisation and go to its merges directly; all other words take its full path.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Words are lower-cased first, which takes some letters out of the range of the pattern.
        latin = sorted(set("".join(chr(c).lower() for c in range(0xC0, 0x250))) - set(map(chr, range(0x80))))
        self._bytes = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in latin})
        self._most = cached_words
        self.id_type = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._pieces: dict[str, list[int]] = {}
        self._splits = True
        self._splits = [self._word_ids(w) for w in _PROBES] == [
            x.ids for x in self._tokenizer.encode_batch(list(_PROBES), add_special_tokens=False)
        ]
        self._forget()

    def _piece_ids(self, piece: str) -> list[int]:
        if piece not in self._pieces:
            as_bytes = piece if piece.isascii() else piece.translate(self._bytes)
            self._pieces[piece] = [x.id for x in self._tokenizer.model.tokenize(as_bytes)]
        return self._pieces[piece]

    def _word_ids(self, word: str) -> list[int] | None:
        """The ids of a plain word, else None."""
        if self._splits and word.isascii() and word.isalpha():
            return self._piece_ids(word.lower())
        plain = self._splits and _PLAIN_WORD.fullmatch(word)
        if not plain:
            return None
        ids = self._piece_ids(plain[1].lower())
        return ids + self._piece_ids(plain[2]) if plain[2] else ids

    def _forget(self) -> None:
        self._word: dict[str, int] = {}
        self._pieces.clear()
        self._start, self._length, self._again = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(1024, bool)
        self._pool, self._used = np.zeros(4096, self.id_type), 0

    def _forget_rare(self) -> None:
        """Keep only words seen in several texts, unless these leave little room."""
        kept = [(word, i) for word, i in self._word.items() if self._again[i]]
        at = np.array([i for _, i in kept], np.int64)
        lengths, ids = self._length[at], self._ids(at)
        self._forget()
        if len(kept) <= self._most * 3 // 4:
            self._remember([word for word, _ in kept], lengths, ids)

    def _ids(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one word after the other."""
        lengths = self._length[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._pool[np.repeat(self._start[at] - ends + lengths, lengths) + np.arange(total)]

    def _remember(self, words: list[str], lengths: np.ndarray, ids: np.ndarray) -> None:
        first, last = len(self._word), len(self._word) + len(words)
        while last > len(self._start):
            self._start, self._length, self._again = (np.concatenate([x, np.zeros_like(x)]) for x in (self._start, self._length, self._again))
        while self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._start[first:last] = self._used + np.cumsum(lengths) - lengths
        self._length[first:last] = lengths
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._word.update(zip(words, range(first, last)))

    def _learn(self, words: list[str]) -> None:
        found = list(map(self._word_ids, words))
        rest = [i for i, ids in enumerate(found) if ids is None]
        if rest:
            encoded = self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
            for i, x in zip(rest, encoded):
                found[i] = x.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._remember(words, lengths, np.fromiter(chain.from_iterable(found), self.id_type, int(lengths.sum())))

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text."""
        if _UNSHARED_SPACE.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, self.id_type)
        words = text.split()
        at = np.fromiter(map(self._word.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0).tolist()
        self._again[at[at >= 0]] = True
        if missing:
            new = list({words[i] for i in missing})
            if len(self._word) + len(new) > self._most:
                self._forget_rare()
                new, missing = list(set(words).difference(self._word)), range(len(words))
            self._learn(new)
            at[missing] = [self._word[words[i]] for i in missing]
        return self._ids(at)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder a file and worker process, so that later tasks find the words of earlier ones."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
