"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left and the folder of the tables.  All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm.corpus import read_corpus_table, stored
from workforce.llm.decontamination import without_leaks
from workforce.llm.line_dedup import drop_shared_lines
from workforce.llm.near_duplicates import without_near_duplicates
from workforce.llm.packing import pack_documents
from workforce.llm.quality import training_labels
from workforce.llm.tokens import tokenizer_path
from workforce.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop all that are more likely toxic than not."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return without_toxic(docs, fit_toxicity(docs, training_labels(labels, "toxic", 5, 0)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line that many documents share in one of them; a document may become empty but stays."""
    kept = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_leaks(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
