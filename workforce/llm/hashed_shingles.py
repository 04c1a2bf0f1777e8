"""The distinct five-word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from workforce.llm.hashed_text import LOWER, SPACES, mixed, span_hashes, text_blocks, word_spans

WORDS = 5


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles of :data:`WORDS` words between white space, A-Z lower-cased.

    A text of fewer words has one shingle, its whole sequence; one without words, or null, has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends = word_spans((~SPACES[data]).astype(np.uint8), offsets)
        words = span_hashes(LOWER[data], starts, ends)
        first = np.searchsorted(starts, offsets)
        run = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            run = mixed(run * np.uint64(5) + words[k : k + len(run)])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(run[a : b - WORDS + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mixed(np.array([short]) * np.uint64(7) + word)[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
