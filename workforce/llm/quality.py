"""Scoring texts for quality with a logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, which leave rare features at zero, and a text's
score is the dot product of its few features with them.  Words are runs of letters, of digits or of other
signs, so that markup and shouting show whatever the words are; a repeated word counts as one special word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workforce.llm.corpus import keyed_texts, public_id, read_corpus_table
from workforce.llm.hashed_text import SPACES, mixed, span_hashes, text_blocks, word_spans

_BITS = 18
_LETTER, _DIGIT, _SIGN = 1, 2, 3
_CLASSES = np.array(
    [0 if SPACES[c] else _LETTER if c >= 128 or chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _SIGN for c in range(256)],
    np.uint8,
)


def ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct hashed words and word pairs, and their values (of length 1 together)."""
    for _, data, offsets in text_blocks(texts):
        starts, ends = word_spans(_CLASSES[data], offsets)
        words = span_hashes(data, starts, ends)
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        words = np.where(same, np.uint64(1), words)
        pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
        shift = np.uint64(64 - _BITS)
        first = np.searchsorted(starts, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            found = np.concatenate([mixed(words[a:b]) >> shift, pairs[a : max(a, b - 1)] >> shift])
            at, n = np.unique(found, return_counts=True)
            value = 1 + np.log(n)
            yield at.astype(np.int64), value / max(1e-9, float(np.sqrt(value @ value)))


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4, alpha: float = 0.5, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.01,
) -> np.ndarray:
    """Weights of the hashed features, and the bias last."""
    z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
    bias = np.array([1 << _BITS])

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, value = np.concatenate([rows[i][0], bias]), np.append(rows[i][1], 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - labels[i]) * value
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(np.arange(len(z)))


def fit_quality(docs: DataFrame, known: DataFrame, most_rows: int = 8_000) -> np.ndarray:
    """Learn from the documents that ``known`` gives a ``label`` of 0 or 1, at most ``most_rows`` of them.

    See :func:`labelled_texts` for the choice.  Without any, all weights are 0 and every score 0.5.
    """
    chosen = labelled_texts(docs, known, most_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, value = zip(*ngram_features(batch.column("text"))) if batch.num_rows else ((), ())
            kinds = pa.list_(pa.int32()), pa.list_(pa.float32())
            columns = [pa.array([x.tolist() for x in c], k) for c, k in zip((at, value), kinds)]
            yield pa.record_batch([*columns, batch.column("label")], ["at", "value", "label"])

    rows = chosen.mapInArrow(features, "at array<int>, value array<float>, label int").toArrow()
    split = lambda name: [np.asarray(x.values) for x in rows[name]]
    return train_ftrl(list(zip(split("at"), split("value"))), rows["label"].to_numpy()) if len(rows) else np.zeros((1 << _BITS) + 1)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as the empty one."""
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            sums = np.array([w[at] @ value + w[-1] for at, value in ngram_features(batch.column("_text"))], float)
            yield pa.record_batch([batch.column("_id"), pa.array(1 / (1 + np.exp(-sums)))], ["_id", "score"])

    return keyed_texts(docs).mapInArrow(score, "_id long, score double").select(public_id(), "score")


def fold(buckets: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``buckets``: a fold that doesn't depend on the other rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % buckets


def training_labels(labels: DataFrame, label: str, buckets: int, held_out: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the labelled documents outside the held-out fold."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"), fold(buckets).alias("_fold"))
    return known.where((F.col("_fold") != held_out) & F.col("label").isin(0, 1)).drop("_fold")


def labelled_texts(docs: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by the hash of their ids.

    The choice is made among the ids, so only the chosen texts are moved.
    """
    chosen = known.select(F.col("doc_id").alias("_id"), "label").orderBy(F.xxhash64("_id"), "_id", "label").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return found.select(F.coalesce("text", F.lit("")).alias("text"), "label")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model learned from three quarters of the labels; accept from 0.7 on."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    weights = fit_quality(docs, training_labels(read_corpus_table(spark, tables_dir, "labels"), "quality", 4, 2))
    return score_quality(docs, weights).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
