"""What the corpus jobs share: reading the tables, row keys and files in the shared folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workforce.sources.tables import stored as stored

#: Stands for a null doc_id inside a job, so that joins and orders need no special case.
NULL_ID = -(2**63)


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``, ``labels``) from ``tables_dir/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``_id`` and ``_text`` of each document: a null id becomes :data:`NULL_ID`, a null text the empty text."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text"),
        *more,
    )


def public_id(name: str = "_id"):
    """The doc_id that ``_id`` stands for."""
    return F.when(F.col(name) != F.lit(NULL_ID), F.col(name)).alias("doc_id")


def memory_returned(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over a task's batches, handing Arrow's freed memory back to the system after each batch and at the end.

    Worker processes outlive their tasks, and Arrow would keep the room of their largest batches in every one of them.
    """
    release = lambda: pa.default_memory_pool().release_unused()

    def given(batches: Iterator) -> Iterator:
        for batch in batches:
            yield batch
            del batch
            release()

    @wraps(step)
    def run(batches: Iterator) -> Iterator:
        yield from step(given(batches))
        release()

    return run


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_store(folder: str):
    """The file system of ``folder`` for use inside a task, and the folder's path on it."""
    from pyarrow import fs

    plain = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(plain)
