"""Telling a text's language by which language's passages help most to compress it.

Each language has a dictionary of passages in it.  A text is compressed with every dictionary in turn, and the
smallest result names its language: common words and endings are found in the right dictionary and cost little.
Where the runner-up is almost as small, the answer counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from workforce.llm.corpus import keyed_texts, public_id, read_corpus_table
from workforce.llm.quality import fold

#: The answer for texts that no language can be told from.
UNKNOWN = "und"
#: Texts are compressed in pieces of so many bytes, as a dictionary helps little far into a long text.
_PIECE = 4096


@dataclass
class LanguageModel:
    """The passages of each language, the most frequent language first, which wins ties.

    ``margin`` is the share of its size that the best result must save against the runner-up to be accepted.
    """

    passages: dict[str, bytes]
    margin: float = 0.01
    level: int = 6
    _compressors: list[zstandard.ZstdCompressor] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def sizes(self, text: str) -> np.ndarray:
        """The compressed size of ``text`` with each language's dictionary."""
        if not self._compressors:
            for passages in self.passages.values():
                words = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=self.level)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))
        data = memoryview(text.lower().encode("utf-8", "surrogatepass"))
        pieces = [data[k : k + _PIECE] for k in range(0, len(data), _PIECE)]
        return np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors])

    def tell(self, text: str) -> tuple[str, float]:
        """The language and how clear it is, from 0 to 1; 0.5 and more is clear by more than the margin."""
        if not self.passages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sizes = self.sizes(text)
        best = int(np.argmin(sizes))
        if len(sizes) == 1:
            return next(iter(self.passages)), 1.0
        saved = 1 - sizes[best] / np.delete(sizes, best).min()
        return list(self.passages)[best], float(saved / (saved + self.margin))


def fit_languages(docs: DataFrame, passages: int = 400, length: int = 200) -> LanguageModel:
    """Take ``passages`` of ``length`` characters for each ``lang`` of ``docs``, one from each of as many texts.

    That bounds what is gathered for a language.  Texts are chosen by the hash of their ids, and the place within
    the text by the same hash.  Rows without a language or a text aren't used; without any rows nothing is learned.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    drawn = F.xxhash64("doc_id")
    # Only ids with small hashes are ranked, about three times as many as are needed of each language.
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, 3.0 * passages / n)))[F.col("lang")]
    ids = known.select("doc_id", "lang", drawn.alias("drawn")).where(F.shiftrightunsigned("drawn", 32) <= share * 2**32)
    ids = ids.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.shiftrightunsigned("drawn", 32), "doc_id")))
    chosen = ids.where(F.col("rank") <= passages).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct()
    place = F.pmod(drawn, F.greatest(F.lit(1), F.length("text") - length + 1)).cast("int") + 1
    found = known.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang")))
    rows = found.select("lang", "doc_id", F.lower(F.substring("text", place, F.lit(length))).alias("passage")).collect()
    learned: dict[str, list[str]] = {lang: [] for lang in sorted(sizes, key=lambda x: (-sizes[x], x))}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"] is not None, r["doc_id"], r["passage"])):
        learned[row["lang"]].append(row["passage"])
    return LanguageModel({lang: "\n".join(found).encode("utf-8", "surrogatepass") for lang, found in learned.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` of every whole text.

    A text without a letter, null included, is ``und`` with score 0.  Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = [shared.value.tell(text.as_py()) for text in batch.column("_text")]
            langs, scores = zip(*told) if told else ((), ())
            columns = [batch.column("_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, ["_id", "lang_pred", "score"])

    judged = keyed_texts(docs).mapInArrow(judge, "_id long, lang_pred string, score double")
    return judged.select(public_id(), "lang_pred", "score", (F.col("score") >= 0.5).alias("accepted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by passages from four fifths of them."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    told = identify_languages(docs, fit_languages(docs.where(fold(5) != 0)))
    return told.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")
