"""Scoring texts for toxicity by the insults in them, misspelled ones included, and what stands around them.

The lexicon is learned: words, or beginnings of words, that occur in toxic texts and not in clean ones.
An automaton over the lexicon finds them with up to one edit.  A match between quotation marks or beside a
word of reporting counts less than one that addresses the reader.  A logistic curve turns a text's evidence
into its score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm.corpus import keyed_texts, memory_returned, public_id, read_corpus_table
from workforce.llm.quality import fold, labelled_texts, training_labels
from workforce.llm.word_automaton import Term, WordAutomaton

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"«»“”„‹›]")
_REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "sagte", "nannte", "dijo", "llamó", "dit", "appelé"}
_ADDRESS = {"you", "your", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "usted", "ustedes"}
_AROUND = 60
_BLOCK = 1 << 20
_LETTERS = np.zeros(0, bool)


def _is_letter() -> np.ndarray:
    global _LETTERS
    if not len(_LETTERS):
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a match speaks for a quotation: marks on both sides and reporting, less any address."""
    before, after = text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
    words = set(_WORD.findall(before + " " + after))
    marks = 2 * bool(_QUOTES.search(before) and _QUOTES.search(after))
    return marks + bool(words & _REPORTING) - bool(words & _ADDRESS) >= 2


def learn_lexicon(toxic: list[str], clean: list[str]) -> list[Term]:
    """Terms that stand in many places of toxic texts and are rare in clean ones.

    A place is a word with its neighbours, so that a much-copied toxic text counts as one.  Each next term is the
    one in most places that no earlier term takes; of terms in the same places the longest is taken.  A term
    needs so many places that chance alone would hardly put any term of the texts into as many.  All terms that pass
    are kept, so the texts given bound their number.
    """
    if not toxic:
        return []

    def beginnings(word: str) -> list[str]:
        return [b for b in (*(word[:k] for k in range(4, min(len(word), 8) + 1)), word + "$") if len(b) > 4 or b != word + "$"]

    in_clean = Counter(b for text in clean for b in {b for w in set(_WORD.findall(text.lower())) for b in beginnings(w)})
    clean_words = {b for b, n in in_clean.items() if n > 0.002 * len(clean)}
    places = defaultdict(set)
    for text in toxic:
        words = ["", *_WORD.findall(text.lower()), ""]
        for around in zip(words, words[1:], words[2:]):
            for b in beginnings(around[1]):
                if b not in clean_words:
                    places[b].add(around)
    by_chance = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    least = max(4, int(np.ceil(np.log(0.05 / max(1, len(places))) / np.log(by_chance))))
    rare = {b: at for b, at in places.items() if len(at) >= least and in_clean[b] * len(toxic) <= 0.01 * len(at) * len(clean)}
    terms: list[Term] = []
    while rare:
        best = max(rare, key=lambda b: (len(rare[b]), len(b), b))
        taken = rare.pop(best)
        terms.append(Term(best.removesuffix("$"), stem=not best.endswith("$")))
        rare = {b: left for b, at in rare.items() if len(left := at - taken) >= least}
    return terms


@dataclass
class ToxicityModel:
    """The automaton, a weight for each term as spelled and with an edit, and the curve of the score."""

    automaton: WordAutomaton
    weights: np.ndarray
    slope: float = 1.0
    offset: float = -3.0

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, bool]]:
        """(text, term, edits, quoted) of every match."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= _BLOCK):
                size += len(texts[last])
                last += 1
            lowered = [t.lower() for t in texts[first:last]]
            joined = "\n".join(lowered) + "\n"
            points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            inside = np.concatenate([[False], _is_letter()[points]])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = edges[::2], edges[1::2]
            begins = np.cumsum([0, *(len(t) + 1 for t in lowered)])
            hits, terms, edited = self.automaton.find(points, starts, ends)
            owners = np.searchsorted(begins, starts[hits], side="right") - 1
            for word, term, edit, k in zip(hits.tolist(), terms.tolist(), edited.tolist(), owners.tolist()):
                at = int(begins[k])
                yield first + k, term, int(edit), quoted(lowered[k], int(starts[word]) - at, int(ends[word]) - at)
            first = last

    def evidence(self, texts: list[str]) -> np.ndarray:
        total = np.zeros(len(texts))
        for text, term, edits, in_quotes in self.matches(texts):
            total[text] += self.weights[term, edits] * (0.2 if in_quotes else 1)
        return np.minimum(total, 8)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.evidence(texts) + self.offset)))


def fit_model(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Learn the lexicon, weigh its terms by how much more toxic texts have them, and fit the curve."""
    terms = learn_lexicon(toxic, clean)
    model = ToxicityModel(WordAutomaton(terms), np.zeros((len(terms), 2)))
    if not terms:
        return model
    counts = np.full((2, len(terms), 2), 0.5)
    for side, texts in enumerate((clean, toxic)):
        for _, term, edits in {m[:3] for m in model.matches(texts)}:
            counts[side, term, edits] += 1
    ratio = np.log(counts[1] / (len(toxic) + 1)) - np.log(counts[0] / (len(clean) + 1))
    # A term with an edit counts only where that is clearly more frequent in toxic texts; one that was never
    # seen is no ordinary word, and counts somewhat less than the term itself.
    weights = np.where(ratio > 1.5, ratio, 0.0)
    weights[:, 1] = np.where(counts[:, :, 1].sum(0) < 2, 0.7 * weights[:, 0], weights[:, 1])
    model.weights = weights
    x, y = model.evidence(clean + toxic), np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    features, w = np.stack([x, np.ones_like(x)]), np.array([1.0, -3.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(w @ features)))
        step = np.linalg.solve((features * (p * (1 - p))) @ features.T + 0.1 * np.eye(2), features @ (p - y) + 0.1 * w)
        w -= step / max(1.0, 2 * float(np.abs(step).max()))  # short steps, as the curve is flat far from its middle
    model.slope, model.offset = map(float, w)
    return model


def fit_toxicity(docs: DataFrame, known: DataFrame, most_toxic: int = 1500, most_clean: int = 4500) -> ToxicityModel:
    """Learn from the documents that ``known`` gives a ``label`` (1: toxic, 0: clean), at most so many of each.

    Equal texts count once.  Without toxic texts the lexicon is empty and every score low.
    """
    sides = [
        sorted({r["text"] for r in labelled_texts(docs, known.where(F.col("label") == side), most).toLocalIterator()})
        for side, most in ((1, most_toxic), (0, most_clean))
    ]
    return fit_model(*sides)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as the empty one."""
    # The lexicon comes from a bounded sample of texts, which bounds the automaton.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @memory_returned
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_id": batch["_id"], "score": shared.value.scores(batch["_text"].tolist())})

    return keyed_texts(docs).mapInPandas(score, "_id long, score double").select(public_id(), "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @memory_returned
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([t or "" for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(scores < limit))

    return docs.mapInArrow(keep, docs.schema)


def learned_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of the table's labels outside the held-out fifth."""
    docs, labels = (read_corpus_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return fit_toxicity(docs, training_labels(labels, "toxic", 5, 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model learned from four fifths of the labels; toxic from 0.5 on."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return score_toxicity(docs, learned_model(spark, tables_dir)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
