"""A minimal perfect hash over line keys, with the arrays that it indexes.

Keys are hashed to a bit array; those that meet another go on to a smaller next array, until none is left.
A key's place is the number of set bits before its own, so n keys take the places 0 to n-1 and the keys
themselves need not be kept: a short fingerprint tells a line of the index from any other.
"""

from __future__ import annotations

import pickle

import numpy as np

_GOLDEN = 0x9E3779B97F4A7C15


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys + np.uint64((_GOLDEN * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class LineIndex:
    """Unsigned 64-bit keys, each with a fingerprint, a count and the document that keeps its lines.

    Pairs of key and fingerprint must be distinct.  Of pairs that share their key all but one are kept in a short list.
    """

    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        first = np.unique(keys, return_index=True)[1]
        more = np.delete(np.arange(len(keys)), first)
        self._more = list(zip(keys[more], fingerprints[more]))
        extra = [x[more] for x in (fingerprints, counts, keepers)]
        keys, fingerprints, counts, keepers = (x[first] for x in (keys, fingerprints, counts, keepers))
        self._levels, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            at = (_mixed(left, len(self._levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            before = np.cumsum(alone) - alone + sum(n for *_, n in self._levels)
            # A rank for every 64 bits; the bits between are counted when asked for.
            bits = np.packbits(np.concatenate([alone, np.zeros(-size % 64, bool)])).view(">u8").astype(np.uint64)
            self._levels.append((size, bits, before[::64], int(alone.sum())))
            left = left[~alone[at]]
        place, _ = self._places(keys)
        self.fingerprints, self.counts, self.keepers = (np.empty_like(x) for x in (fingerprints, counts, keepers))
        self.fingerprints[place], self.counts[place], self.keepers[place] = fingerprints, counts, keepers
        columns = zip((self.fingerprints, self.counts, self.keepers), extra)
        self.fingerprints, self.counts, self.keepers = (np.concatenate(pair) for pair in columns)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, bits, ranks, _) in enumerate(self._levels):
            at = (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> (np.uint64(63) - bit)) & np.uint64(1) == 1
            earlier = word & ~(np.uint64(0xFFFFFFFFFFFFFFFF) >> bit)
            place[open_[here]] = (ranks[at >> 6] + np.bitwise_count(earlier))[here]
            open_ = open_[~here]
        found = np.ones(len(keys), bool)
        found[open_] = False
        return place, found

    def find(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key whether it is in the index, and its place in the arrays."""
        place, found = self._places(keys)
        if len(self.fingerprints):
            found &= self.fingerprints[place] == fingerprints
        for k, (key, fingerprint) in enumerate(self._more, len(self.fingerprints) - len(self._more)):
            here = (keys == key) & (fingerprints == fingerprint)
            found[here], place[here] = True, k
        return found, place

    def to_bytes(self) -> bytes:
        return pickle.dumps(self, protocol=5)

    @staticmethod
    def from_bytes(data: bytes) -> LineIndex:
        return pickle.loads(data)
