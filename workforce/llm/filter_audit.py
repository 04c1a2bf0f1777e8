"""What each document filter removes in every order of filters, from one pass over the texts.

A document that fails some of n filters survives exactly the subsets of filters without these.  Its survival word has one
bit for each subset, and counting the set bits at each position over many documents gives the survivors of every subset
at once.  Whatever a filter removes at any step of any order is the difference of two such counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from workforce.llm.corpus import keyed_texts, read_corpus_table, stored
from workforce.llm.hashed_text import SPACES, span_hashes, text_blocks, word_spans

#: Short, repetitive, shouting, with signs of markup, repeated.
FILTERS = "ABCDE"
_REPEATED = 1 << FILTERS.index("E")
_SUBSETS = 1 << len(FILTERS)
#: By the filters that a document fails, its word: bit s is set if none of them is in subset s.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(_SUBSETS) if not s & failed) for failed in range(_SUBSETS)], np.uint32)
#: The bits of subsets without the filter for repeated texts.
_WITHOUT_REPEATED = np.uint32(sum(1 << s for s in range(_SUBSETS) if not s & _REPEATED))


@dataclass(frozen=True)
class FilterLimits:
    """Least number of words, least percentage of distinct ones, most percentage of capitals, and signs of markup."""

    words: int = 100
    distinct: int = 80
    capitals: int = 10
    signs: str = "#$%&*|"


def failed_filters(texts: pa.Array, limits: FilterLimits = FilterLimits()) -> np.ndarray:
    """Per text the filters A to D that it fails, as bits 0 to 3.  Distinct words are told apart by 64-bit hashes."""
    marks = np.isin(np.arange(256), [ord(c) for c in limits.signs])
    upper = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
    found = [np.zeros(0, np.uint8)]
    for _, data, offsets in text_blocks(texts):
        starts, ends = word_spans((~SPACES[data]).astype(np.uint8), offsets)
        hashes, first = span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
        n_words = np.diff(first)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())])
        # Bytes that continue a character don't start one.
        points, capitals, signs = (
            np.array([np.count_nonzero(kind[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            for kind in (data & 0xC0 != 0x80, upper[data], marks[data])
        )
        fails = (n_words < limits.words, 100 * distinct < limits.distinct * n_words, 100 * capitals > limits.capitals * points, signs > 0)
        found.append(sum(f.astype(np.uint8) << k for k, f in enumerate(fails)).astype(np.uint8))
    return np.concatenate(found)


class PositionalCount:
    """How many of the words added have each bit set.

    Three words of one weight become one of that weight and one of twice the weight, as a carry-save adder does for
    all 32 positions at once, until one word is left for each weight.
    """

    def __init__(self) -> None:
        self._planes: list[np.ndarray] = []

    def add(self, words: np.ndarray) -> None:
        weight = 0
        while len(words):
            if weight == len(self._planes):
                self._planes.append(np.zeros(0, np.uint32))
            left, carries = np.concatenate([self._planes[weight], words]), [np.zeros(0, np.uint32)]
            while len(left) > 1:
                third = max(1, len(left) // 3)
                a, b = left[:third], left[third : 2 * third]
                c = left[2 * third : 3 * third] if len(left) > 2 else np.zeros(1, np.uint32)
                carries.append((a & b) | (c & (a ^ b)))
                left = np.concatenate([a ^ b ^ c, left[3 * third :]])
            self._planes[weight], words = left, np.concatenate(carries)
            weight += 1

    def totals(self) -> np.ndarray:
        bits = np.arange(32, dtype=np.uint32)
        return sum((((plane[0] >> bits) & 1).astype(np.int64) << k for k, plane in enumerate(self._planes)), np.zeros(32, np.int64))


def _survivors(rows: DataFrame, subsets: np.uint32) -> DataFrame:
    """Per task, part and label how many rows survive each of the ``subsets``; rows need ``part, good, toxic, failed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, PositionalCount] = defaultdict(PositionalCount)

        def result() -> pa.RecordBatch:
            keys = list(zip(*counts)) or [(), (), ()]
            columns = [pa.array(k, t) for k, t in zip(keys, (pa.string(), pa.bool_(), pa.bool_()))]
            totals = pa.array([c.totals().tolist() for c in counts.values()], pa.list_(pa.int64()))
            return pa.record_batch([*columns, totals], ["part", "good", "toxic", "survivors"])

        for batch in batches:
            groups = batch.to_pandas().groupby(["part", "good", "toxic"])["failed"]
            for key, failed in groups:
                counts[key].add(SURVIVAL_WORDS[failed.to_numpy()] & subsets)
            if len(counts) > 10_000:
                yield result()
                counts.clear()
        yield result()

    return rows.select("part", "good", "toxic", "failed").mapInArrow(count, "part string, good boolean, toxic boolean, survivors array<long>")


def subset_survivors(docs: DataFrame, labels: DataFrame, limits: FilterLimits = FilterLimits()) -> DataFrame:
    """``part`` (the documents' ``lang``) with ``all``, ``good`` and ``toxic``: the survivors of each subset of filters.

    Position s of an array is the subset whose filters are the set bits of s, so position 0 counts all documents.  The
    last filter fails a text that a document with a smaller ``doc_id`` has too; of rows with one id and text one
    counts as the first.  A null text is empty, a null id the smallest, and a null language the part ``''``.  A
    document is good or toxic if any row of ``labels`` gives its id a ``quality`` or ``toxic`` of 1.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            # The digest tells equal texts and is all that later steps see of a text.
            digests = pa.array([hashlib.sha256(t.as_buffer()).digest()[:16] for t in texts.cast(pa.large_binary())], pa.binary())
            failed = pa.array(failed_filters(texts, limits).astype(np.int32))
            yield pa.record_batch([batch.column("_id"), batch.column("part"), digests, failed], ["_id", "part", "digest", "failed"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    judged = keyed_texts(docs, part).mapInArrow(judge, "_id long, part string, digest binary, failed int")
    flag = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("_id")).agg(flag("quality"), flag("toxic"))
    labelled = judged.join(known, "_id", "left").select(
        "_id", "part", *(F.coalesce(c, F.lit(False)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))), "failed", "digest"
    )
    rows = stored(labelled, "filter-audit")
    # Only the first of equal texts survives subsets with the last filter.  These bits are counted over one row for each
    # distinct text, the others over all rows, and the counts add up, so no copy looks for its original.
    first = rows.groupBy("digest").agg(F.min(F.struct("_id", "part", "good", "toxic", "failed")).alias("first")).select("first.*")
    counted = _survivors(rows, _WITHOUT_REPEATED).unionByName(_survivors(first, ~_WITHOUT_REPEATED))
    each = counted.select("part", "good", "toxic", F.posexplode("survivors").alias("subset", "n"))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    sums = each.groupBy("part", "subset").agg(count(F.lit(True)).alias("all"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))
    arrays = sums.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "all", "good", "toxic"))).alias("s"))
    return arrays.select("part", *(F.col(f"s.{name}").alias(name) for name in ("all", "good", "toxic")))


def audit_orders(survivors: DataFrame) -> DataFrame:
    """What every filter does at each ``step`` of each ``filter_order``, per part; see :func:`subset_survivors`.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those failing its filter that were gone
    before, ``unique_fails`` those failing no other filter, ``good_lost`` and ``toxic_lost`` labelled ones among the
    removed, and ``shapley`` the filter's removed over all orders.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = survivors.select("*", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bits = {f: 1 << k for k, f in enumerate(FILTERS)}
    after = sum(F.when(F.instr("filter_order", f) <= F.col("step"), bit).otherwise(0) for f, bit in bits.items())
    steps = steps.withColumns({"after": after, "filter": F.substring("filter_order", F.col("step"), F.lit(1))})
    own = sum(F.when(F.col("filter") == f, bit).otherwise(0) for f, bit in bits.items())
    steps = steps.withColumn("own", own).withColumn("before", F.col("after") - F.col("own"))
    at = lambda name, subset: F.get(name, subset)
    lost = lambda name: at(name, F.col("before")) - at(name, F.col("after"))
    every = F.lit(_SUBSETS - 1)
    found = steps.select(
        "part", "filter_order", "step", "filter", at("all", F.col("after")).alias("kept"), lost("all").alias("removed"),
        (at("all", F.lit(0)) - at("all", F.col("own")) - lost("all")).alias("redundant"),
        (at("all", every - F.col("own")) - at("all", every)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
    )
    # A part has 120 rows for each filter, however many documents it has.
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return found.withColumn("shapley", shapley).drop("filter")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all orders of the five filters over the documents, per language."""
    docs, labels = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_orders(subset_survivors(docs, labels))
