"""Which shingles of a text other texts have too, in one order for all texts: rarest first.

Most shingles of a corpus occur in one text only and can't link it to another, so they are only counted.
Shingles travel packed: each task sorts its own into buckets by their leading bits and sends one array for
each bucket.  The first shuffle finds the repeated shingles of a bucket and how frequent they are, the second
looks every text's shingles up there, and the third brings those found back together, packed in the same way.
Each task of these gets one bucket, so that what it holds doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from workforce.llm.corpus import memory_returned
from workforce.llm.hashed_shingles import shingle_sets
from workforce.llm.hashed_text import mixed

#: Shingles that a task gathers before it sends them on.
_GATHERED = 500_000
#: Shingles that a bucket holds at most on average.
_BUCKET = 1_000_000
_KEY_BITS, _REST_BITS = 32, 8
#: A rank has room for so many bits of the bucket, between the frequency class and the key.
_MOST_BUCKET_BITS = 16


def in_planes(numbers: np.ndarray) -> bytes:
    """The bytes of 32-bit numbers, all lowest ones first, so that the zeros of small numbers lie together and compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """The numbers written by :func:`in_planes`."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set of shingles; texts with equal sets share it."""
    return int((mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def shingle_set_sizes(texts: DataFrame) -> DataFrame:
    """``_id``, ``n`` (distinct shingles) and ``set_id`` (null without shingles) of each ``_text``."""

    @memory_returned
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("_text"))]
            n, names = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column("_id"), pa.array(n, pa.int64()), pa.array(names, pa.int64())], ["_id", "n", "set_id"])

    return texts.mapInArrow(describe, "_id long, n long, set_id long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The distinct shingle sets of a task, some millions of shingles at a time."""
    seen: set[int] = set()
    names, sets, size = [], [], 0
    for batch in batches:
        for shingles in shingle_sets(batch.column("_text")):
            if not len(shingles) or (name := set_id(shingles)) in seen:
                continue
            seen.add(name)
            names.append(name)
            sets.append(shingles)
            size += len(shingles)
            if size >= _GATHERED:
                yield names, sets
                names, sets, size = [], [], 0
    if sets:
        yield names, sets


def _frequency_class(n: np.ndarray) -> np.ndarray:
    return np.minimum(127, 8 * np.log2(n)).astype(np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time; binary values stay in Arrow's memory."""
    for batch in batches:
        for k in range(batch.num_rows):
            values = {name: column[k] for name, column in zip(batch.schema.names, batch.columns)}
            yield {name: v.as_buffer() if isinstance(v, pa.BinaryScalar) and v.is_valid else v.as_py() for name, v in values.items()}


def bucket_bits(size: int) -> int:
    """Leading bits that tell a shingle's bucket in a corpus of ``size`` bytes; from 0.8 TB on the buckets grow instead."""
    # A shingle takes some six bytes of text.
    return min(_MOST_BUCKET_BITS, max(5, (size // 6 // _BUCKET).bit_length() - 1))


def dealt_shingles(names: list[int], sets: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """For each bucket the keys and further bits of its shingles, and which sets they belong to, how many to each.

    ``ns`` are the sizes of these whole sets, each told in the set's first bucket only and 0 in the others.
    """
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    bucket = (shingles >> np.uint64(64 - bits)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
    rest = shingles[order] >> np.uint64(64 - bits - _KEY_BITS - _REST_BITS)
    keys, low, owner, names = (rest >> np.uint64(_REST_BITS)).astype(np.uint32), rest.astype(np.uint8), owner[order], np.array(names)
    ns, columns = np.array([len(s) for s in sets], np.uint32), [[], [], [], [], []]
    home = np.array([s[0] for s in sets]) >> np.uint64(64 - bits)
    for at, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        who, n = np.unique(owner[a:b], return_counts=True)
        told = np.where(home[who] == at, ns[who], 0)
        for column, x in zip(columns, (keys[a:b].tobytes(), low[a:b].tobytes(), names[who].tobytes(), in_planes(told), in_planes(n))):
            column.append(x)
    return pa.record_batch(
        [pa.array(range(1 << bits), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
        ["bucket", "keys", "low", "sets", "ns", "sizes"],
    )


def shingle_ranks(classes: np.ndarray, bucket: int, keys: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The ranks of a bucket's shingles: by frequency class, then by the leading bits of the shingle."""
    place = (np.int64(bucket) << (_KEY_BITS + _REST_BITS)) | (keys.astype(np.int64) << _REST_BITS) | low
    return (classes.astype(np.int64) << (_MOST_BUCKET_BITS + _KEY_BITS + _REST_BITS)) | place


def _repeated(texts: DataFrame, bits: int) -> DataFrame:
    """Per bucket the shingle keys found in several texts, sorted, and their frequency classes."""

    @memory_returned
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _gathered(batches):
            keys, n = np.unique(np.concatenate(sets) >> np.uint64(64 - bits - _KEY_BITS), return_counts=True)
            edges = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(_KEY_BITS))
            keys, n = keys.astype(np.uint32), np.minimum(n, 2**32 - 1).astype(np.uint32)
            pairs = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
            yield pa.record_batch(
                [
                    pa.array(range(1 << bits), pa.int32()),
                    # Sorted keys lie close together, so their differences are small.
                    pa.array([in_planes(np.diff(keys[a:b], prepend=np.uint32(0))) for a, b in pairs], pa.binary()),
                    pa.array([n[a:b].tobytes() for a, b in pairs], pa.binary()),
                ],
                ["bucket", "keys", "counts"],
            )

    @memory_returned
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_rows(batches), lambda r: r["bucket"]):
            # A key and its count share a word, so that sorting brings equal keys together in place.
            words = np.concatenate(
                [np.cumsum(from_planes(r["keys"]), dtype=np.uint64) << np.uint64(32) | np.frombuffer(r["counts"], np.uint32) for r in rows]
            )
            words.sort()
            keys = (words >> np.uint64(32)).astype(np.uint32)
            first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
            known, total = keys[first], np.add.reduceat(words & np.uint64(0xFFFFFFFF), first) if len(first) else first
            often = total > 1
            columns = [known[often].tobytes(), _frequency_class(total[often]).tobytes()]
            yield pa.record_batch([pa.array([bucket], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)], ["bucket", "keys", "classes"])

    counted = texts.mapInArrow(count, "bucket int, keys binary, counts binary")
    dealt = counted.repartitionById(1 << bits, F.col("bucket")).sortWithinPartitions("bucket")
    return dealt.mapInArrow(merge, "bucket int, keys binary, classes binary")


def _by_set(bucket: int, bits: int, entries: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """A bucket's repeated shingles on the way to the tasks that put sets together, one row for each of these.

    An entry has the names of some sets, their numbers of shingles, how many of these follow, and the shingles' classes,
    keys and further bits.  Copies of a set, which tasks have sent on their own, go on once.
    """
    names, ns, sizes, *shingles = (np.concatenate(column) for column in zip(*entries))
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    # Names are sorted as unsigned numbers, whose leading bits tell the task.
    names, first = np.unique(names.view(np.uint64), return_index=True)
    ns, sizes, starts = ns[first], sizes[first], starts[first]
    ends = np.cumsum(sizes, dtype=np.int64)
    order = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
    parts, at = np.unique(names >> np.uint64(64 - bits), return_index=True)
    cut = np.append(at, len(names))
    cut_shingles = np.append(0, ends)[cut]
    columns = [(names, cut, bytes), (ns, cut, in_planes), (sizes, cut, in_planes)] + [(x[order], cut_shingles, bytes) for x in shingles]
    packed = [pa.array([write(x[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary()) for x, edges, write in columns]
    where = [pa.array(parts.astype(np.int32)), pa.array(np.full(len(parts), bucket, np.int32))]
    return pa.record_batch(where + packed, ["part", "bucket", "sets", "ns", "sizes", "classes", "keys", "low"])


def _put_together(rows: list[dict], percent: int) -> pa.RecordBatch:
    """The sets of which at least ``percent`` of the shingles are repeated, from the rows of all buckets."""
    ranks = np.concatenate(
        [shingle_ranks(np.frombuffer(r["classes"], np.uint8), r["bucket"], np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["low"], np.uint8)) for r in rows]
    )
    names, entry = np.unique(np.concatenate([np.frombuffer(r["sets"], np.int64) for r in rows]), return_inverse=True)
    n = np.zeros(len(names), np.int64)
    np.maximum.at(n, entry, np.concatenate([from_planes(r["ns"]) for r in rows]).astype(np.int64))
    owner = np.repeat(entry, np.concatenate([from_planes(r["sizes"]) for r in rows]))
    common = np.bincount(owner, minlength=len(names))
    # What copies sent by several tasks repeat only adds to the count, so no set is lost here.
    owner, ranks = (x[(100 * common >= percent * n)[owner]] for x in (owner, ranks))
    order = np.lexsort((ranks, owner))
    owner, ranks = owner[order], ranks[order]
    fresh = np.ones(len(ranks), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (ranks[1:] != ranks[:-1])
    owner, ranks = owner[fresh], ranks[fresh]
    who, at, common = np.unique(owner, return_index=True, return_counts=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(owner)), pa.int32()), pa.array(ranks))
    found = pa.record_batch([pa.array(names[who]), pa.array(n[who]), lists], ["set_id", "n", "ranks"])
    return found.filter(pa.array(100 * common >= percent * n[who]))


def repeated_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """``set_id``, ``n`` and ``ranks`` of each distinct shingle set: its size and its shingles that other texts have too.

    Ranks are sorted, and a smaller rank means a rarer shingle.  Sets with less than ``percent`` of such shingles are
    left out, and so are those with none.
    """
    # The buckets grow in number with the corpus alone: a text sends one row for each bucket that it has repeated
    # shingles in.
    bits = bucket_bits(texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0)
    known = _repeated(texts, bits).checkpoint()

    @memory_returned
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sets in _gathered(batches):
            yield dealt_shingles(names, sets, bits)

    @memory_returned
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A bucket's known keys come before the texts' shingles."""
        for bucket, rows in groupby(_rows(batches), lambda r: r["bucket"]):
            repeated, classes, entries, held = np.zeros(0, np.uint32), np.zeros(0, np.uint8), [], 0
            for row in rows:
                keys = np.frombuffer(row["keys"], np.uint32)
                if row["classes"] is not None:
                    repeated, classes = keys, np.frombuffer(row["classes"], np.uint8)
                    continue
                place = np.searchsorted(repeated, keys)
                hit = place < len(repeated)
                hit[hit] = repeated[place[hit]] == keys[hit]
                sizes, ns = from_planes(row["sizes"]), from_planes(row["ns"])
                n = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[hit], minlength=len(sizes))
                # A set's size goes on even if none of its shingles here is repeated.
                who = np.flatnonzero((n > 0) | (ns > 0))
                if len(who):
                    names, low = np.frombuffer(row["sets"], np.int64)[who], np.frombuffer(row["low"], np.uint8)[hit]
                    entries.append((names, ns[who], n[who], classes[place[hit]], keys[hit], low))
                    held += len(low)
                if held >= _BUCKET:
                    yield _by_set(bucket, bits, entries)
                    entries, held = [], 0
            if entries:
                yield _by_set(bucket, bits, entries)

    @memory_returned
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda r: r["part"]):
            yield _put_together(list(rows), percent)

    packed = texts.mapInArrow(pack, "bucket int, keys binary, low binary, sets binary, ns binary, sizes binary")
    dealt = packed.unionByName(known, allowMissingColumns=True).repartitionById(1 << bits, F.col("bucket"))
    columns = "part int, bucket int, sets binary, ns binary, sizes binary, classes binary, keys binary, low binary"
    found = dealt.sortWithinPartitions("bucket", F.col("classes").isNull()).mapInArrow(look_up, columns)
    return found.repartitionById(1 << bits, F.col("part")).sortWithinPartitions("part").mapInArrow(put_together, "set_id long, n long, ranks array<long>")
