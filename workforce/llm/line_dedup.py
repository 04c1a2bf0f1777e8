"""Dropping lines that many documents share, keeping each in one document.

Lines are compared by key: white space stripped at both ends and A-Z lower-cased.  The keys found in enough
documents go into an index in shards, each a minimal perfect hash over compact arrays.  Lines reach the shard
that could hold them as a hash and an id, and only the hits go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from workforce.llm.corpus import keyed_texts, memory_returned, read_corpus_table, shuffle_width
from workforce.llm.line_index import LineIndex

_KEYS_A_SHARD = 100_000
_WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _LOWER)


def _line_hashes(min_length: int) -> Column:
    """Per line of ``_text`` two hashes of its key; null for lines too short to count."""
    keys = F.transform(F.split("_text", "\n", -1), line_key)
    return F.transform(
        keys, lambda k: F.when(F.length(k) >= min_length, F.struct(F.xxhash64(k).alias("key"), F.hash(k).alias("mark")))
    )


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    index = LineIndex(
        rows["key"].to_numpy().astype(np.uint64),
        rows["mark"].to_numpy().astype(np.int32),
        np.minimum(rows["n_docs"].to_numpy(), 2**32 - 1).astype(np.uint32),
        rows["keeper"].to_numpy().astype(np.int64),
    )
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "index": [index.to_bytes()]})


@memory_returned
def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Look lines up in their shard, whose index comes before them in the sorted rows."""
    index, shard = None, None
    for batch in batches:
        for at, rows in batch.groupby("shard", sort=True):
            own = rows["index"].notna()
            if own.any():
                index, shard = LineIndex.from_bytes(rows["index"][own].iloc[0]), at
            rows = rows[~own]
            if at != shard or rows.empty:
                continue
            found, place = index.find(rows["key"].to_numpy().astype(np.uint64), rows["mark"].to_numpy().astype(np.int32))
            ids = rows["_id"].to_numpy()
            lost = found & (index.keepers[place] != ids) if len(index.keepers) else found
            yield pd.DataFrame({"_id": ids[lost], "key": rows["key"].to_numpy()[lost]})


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
@memory_returned
def _without_lines(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept_texts, dropped = [], []
        for text, keys, lost in zip(*batch):
            if lost is None or len(lost) == 0:
                kept_texts.append(text)
                dropped.append(0)
                continue
            lost, lines = set(lost.tolist()) - {0}, text.split("\n")
            kept = [line for line, key in zip(lines, keys.tolist()) if key not in lost]
            kept_texts.append("\n".join(kept))
            dropped.append(len(lines) - len(kept))
        yield pd.DataFrame({"text": kept_texts, "n_dropped": dropped})


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """The documents, their texts without the lines that other documents keep, with ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``; a null or empty text has one empty line.  A key of at least ``min_length`` characters
    found in at least ``min_documents`` rows loses all its lines but those of the largest ``doc_id`` that holds it
    (a null id counts as the smallest).  Repeated rows count as documents of their own, and all rows of the
    id that keeps a line keep it.  Other columns stay, but for those named ``n_lines`` and ``n_dropped``.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    lines = texts.select("_id", F.explode(F.array_distinct(_line_hashes(min_length))).alias("line")).where("line IS NOT NULL")
    lines = lines.select("_id", "line.key", "line.mark")
    counted = lines.groupBy("key", "mark").agg(F.count(F.lit(1)).alias("n_docs"), F.max("_id").alias("keeper"))
    shared = counted.where(F.col("n_docs") >= min_documents).checkpoint()
    shards = shared.count() // _KEYS_A_SHARD + 1
    shard = F.pmod(F.col("key"), F.lit(shards)).cast("int").alias("shard")
    indexes = shared.select("*", shard).groupBy("shard").applyInPandas(_build_shard, "shard int, index binary")

    # A shard's lines are dealt over several tasks by document, each with its own copy of the index, so a
    # line that very many documents share is looked up by all of them together.
    deals = -(-shuffle_width(spark) // shards)
    deal = F.pmod(F.hash("_id"), F.lit(deals)).alias("deal")
    probes = lines.select(shard, deal, "_id", "key", "mark", F.lit(None).cast("binary").alias("index"))
    copies = indexes.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"),
        *(F.lit(0).cast(t).alias(c) for c, t in (("_id", "long"), ("key", "long"), ("mark", "int"))),
        "index",
    )
    dealt = probes.unionByName(copies).repartition(shards * deals, "shard", "deal")
    ordered = dealt.sortWithinPartitions("shard", "deal", F.col("index").isNull())
    hits = ordered.mapInPandas(_probe, "_id long, key long")

    lost = hits.groupBy("_id").agg(F.collect_set("key").alias("_lost"))
    # Within a struct the documents' own columns can have any names.
    rows = keyed_texts(docs, F.struct(*docs.columns).alias("_row")).join(lost, "_id", "left")
    hashes = F.transform(_line_hashes(min_length), lambda x: F.coalesce(x["key"], F.lit(0)))
    rows = rows.withColumn("_kept", _without_lines("_text", F.when(F.col("_lost").isNotNull(), hashes), "_lost"))
    counted = {"text": F.col("_kept.text"), "n_lines": F.size(F.split("_text", "\n", -1)).cast("long"), "n_dropped": F.col("_kept.n_dropped")}
    names = [*docs.columns, *(name for name in counted if name not in docs.columns)]
    return rows.select(*(counted.get(name, F.col("_row").getField(name)).alias(name) for name in names))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the checksum of each document after dropping shared lines."""
    kept = drop_shared_lines(read_corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
