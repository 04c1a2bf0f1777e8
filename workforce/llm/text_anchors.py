"""Fingerprints of texts from closed syncmers, for finding where texts agree.

A k-mer of the text is an anchor if the smallest of its inner s-mers is its first or last.  That depends on the k-mer
alone, so equal passages have equal anchors whatever stands around them.  The fingerprint keeps every anchor whose hash
lies below a fixed limit, with its position, so that it grows with the text and long texts that share a passage share
anchors too.  Short texts keep more.  Two fingerprints are alike as far as they share anchors in step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm.corpus import keyed_texts, public_id, read_corpus_table, shuffle_width
from workforce.llm.hashed_text import mixed

_K, _S = 12, 4
#: Anchors that a text keeps at least, if it has them.
_ANCHORS = 48
#: Anchors with smaller hashes are always kept: one in eight, which makes some eight in a passage of 50 words.
_KEPT = 1 << 29
#: Characters that anchors in step may be out of place by, either way.
_SLACK = 64
_BLOCK = 1 << 20


def closed_syncmers(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text, given as code points."""
    n = len(points) - _K + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = np.zeros(len(points) - _S + 1, np.uint64)
    for i in range(_S):
        inner = inner * np.uint64(0x100000001B3) + points[i : i + len(inner)]
    inner = mixed(inner)
    width = _K - _S + 1
    # The least of each run of s-mers, by doubling the length of the runs.
    least, have = inner, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = np.flatnonzero((inner[:n] == least) | (inner[width - 1 : width - 1 + n] == least))
    # The whole k-mer is told by the s-mers that cover it.
    whole = np.zeros(len(at), np.uint64)
    for i in (*range(0, _K - _S, _S), _K - _S):
        whole = mixed(whole * np.uint64(3) + inner[at + i])
    return at, whole


def fingerprint(text: str) -> str:
    """The kept anchors in the order of their hashes: eight hexadecimal digits of the hash, eight of the position.

    Texts too short for an anchor have the hash of the whole text, marked by ``-``.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    parts = [closed_syncmers(points[i : i + _BLOCK + _K - 1]) for i in range(0, max(1, len(points)), _BLOCK)]
    at = np.concatenate([p[0] + i * _BLOCK for i, p in enumerate(parts)])
    short = np.concatenate([p[1] for p in parts]) >> np.uint64(32)
    if not len(at):
        return "-" + hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
    # Repeated anchors count once, where they stand first.
    low = np.flatnonzero(short < _KEPT)
    names, first = np.unique(short[low], return_index=True)
    first = low[first]
    if len(names) < _ANCHORS:
        names, first = (x[:_ANCHORS] for x in np.unique(short, return_index=True))
    return np.stack([names, at[first].astype(np.uint64)], 1).astype(">u4").tobytes().hex()


def _anchors(mark: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and positions of a fingerprint, and the hash up to which it has all anchors of its text."""
    names, at = np.frombuffer(bytes.fromhex(mark), ">u4").reshape(-1, 2).T.astype(np.int64)
    return names, at, max(_KEPT - 1, int(names[-1])) if len(names) >= _ANCHORS else 1 << 32


def likeness(a: str, b: str) -> float:
    """From 0 to 1, the share of the anchors of both texts that they have in common and in step.

    Anchors are in step if they lie as far apart in both texts as most other common ones do.  Only hashes up to
    which both fingerprints are complete count.
    """
    if a == b:
        return 1.0
    if a[0] == "-" or b[0] == "-":
        return 0.0
    (own, own_at, own_end), (other, other_at, other_end) = _anchors(a), _anchors(b)
    sizes = [int(np.searchsorted(names, min(own_end, other_end), side="right")) for names in (own, other)]
    _, i, j = np.intersect1d(own[: sizes[0]], other[: sizes[1]], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    # Phrases that any two texts share are out of step with each other, so the most frequent distance counts.
    moved = np.sort(own_at[i] - other_at[j])
    in_step = int((np.searchsorted(moved, moved + 2 * _SLACK, side="right") - np.arange(len(moved))).max())
    return 2 * in_step / sum(sizes)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_MARKS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _described(text: str, mark: str, following: str, next_mark: str) -> tuple:
    edited = edited_text(text, following)
    edited_mark = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint, and how alike it is to an edited copy and to the next document's.

    The next document is that of the next larger ``doc_id``, and the first after the last; the edited copy is
    :func:`edited_text` with it.  A null text counts as empty, a null id as the smallest; rows of one id follow
    each other in the order of their texts.  Texts of one row alone are followed by themselves.
    """
    names = ["_id", *(f.split()[0] for f in _MARKS.split(", "))]

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, borrowed in zip(batch["_id"].tolist(), batch["_text"], batch["_borrowed"].tolist()):
                mark = fingerprint(text)
                if last is not None:
                    rows.append((last[0], *_described(*last[1:], text, mark)))
                last = None if borrowed else (doc_id, text, mark)
            yield pd.DataFrame(rows, columns=names)

    width = shuffle_width(docs.sparkSession)
    ranged = in_ranges(keyed_texts(docs), width)
    ordered = ranged.repartitionById(width, "_range").sortWithinPartitions("_range", "_borrowed", "_id", "_text")
    return ordered.mapInPandas(follow, f"_id long, {_MARKS}").select(public_id(), *names[1:])


def in_ranges(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` with the number of each row's range of ids, up to ``width`` of them with about as many rows each.

    Each range also has, marked as ``_borrowed``, the text that comes after its last: the first of the next range, or of
    the first range after the last.  So every range can be read on its own.
    """
    steps = [k / width for k in range(1, width)] or [0.5]
    bounds = texts.agg(F.percentile_approx("_id", steps, max(10_000, 10 * width))).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(b) for b in bounds}), float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(texts.withColumn("_at", F.col("_id").cast("double")))
    ranged = numbered.select(F.col("_range").cast("int"), "_id", "_text")
    # One id a range.
    firsts = sorted(tuple(r) for r in ranged.groupBy("_range").agg(F.min("_id")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    to = F.broadcast(texts.sparkSession.createDataFrame(list(before.items()), "_id long, _range int"))
    borrowed = texts.join(to, "_id").groupBy("_range", "_id").agg(F.min("_text").alias("_text"))
    return ranged.withColumn("_borrowed", F.lit(False)).unionByName(borrowed.withColumn("_borrowed", F.lit(True)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of the table."""
    return fingerprint_documents(read_corpus_table(spark, tables_dir, "documents"))
