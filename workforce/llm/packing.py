"""Packing documents into training sequences of a fixed number of tokens with little padding.

Documents are cut every ``sequence_length`` ids; the pieces' lengths form a histogram with at most that many
entries.  Shortest-pack-first places the lengths, longest first, each into the least filled packs with
room for it, and counts how often each packing pattern occurs.  The patterns are then joined back to the
pieces: the r-th piece of a length takes the r-th place for that length.  Only the histogram and the
patterns reach Spark's driver, and neither grows with the number of documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm.corpus import keyed_texts, memory_returned, public_id, read_corpus_table
from workforce.llm.tokens import encoder, tokenizer_path
from workforce.operators.ordering import with_position


@dataclass
class Places:
    """For each length the places for it, as runs of sequences: parallel arrays ordered by length and rank."""

    first_rank: dict[int, np.ndarray]
    sequence: dict[int, np.ndarray]
    offset: dict[int, np.ndarray]
    n_sequences: int

    def of(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces of ``length`` with these 0-based ranks."""
        run = np.searchsorted(self.first_rank[length], ranks, side="right") - 1
        return self.sequence[length][run] + ranks - self.first_rank[length][run], self.offset[length][run]


def packing_patterns(histogram: dict[int, int], sequence_length: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use each pattern of lengths, by shortest-pack-first over ``{length: count}``.

    A length that fills a pack exactly goes there first; otherwise it goes to the packs with most room.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []  # a heap of the rooms left, largest first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while rooms and not open_packs.get(-rooms[0]):
                open_packs.pop(-heapq.heappop(rooms), None)
            room = length if open_packs.get(length) else -rooms[0] if rooms else 0
            if room < length:
                # New packs take as many pieces of the length as fit.
                room, pattern, times = sequence_length, (), min(left, sequence_length // length)
                used = left // times
            else:
                count, pattern = open_packs[room].pop()
                used, times = min(count, left), 1
                if used < count:
                    open_packs[room].append((count - used, pattern))
            rest = room - times * length
            if rest not in open_packs:
                open_packs[rest] = []
                heapq.heappush(rooms, -rest)
            open_packs[rest].append((used, (*pattern, *[length] * times)))
            left -= used * times
    return [x for packs in open_packs.values() for x in packs]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> Places:
    """Number the sequences pattern by pattern and list the places that they hold for each length."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            runs.setdefault(length, []).append((taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        first += count
    columns = {length: np.array(x, np.int64).T for length, x in runs.items()}
    return Places(*({k: x[i] for k, x in columns.items()} for i in range(3)), first)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of at most ``sequence_length`` ids of a document and its end id, with a checksum.

    A null or empty text gives one piece, the end id alone.  Repeated rows give repeated pieces.
    """

    @memory_returned
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["_id"], batch["_text"]):
                ids = np.append(encode.encode(text), end_id).astype("<u4")
                rows += [
                    (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    for start in range(0, len(ids), sequence_length)
                    for piece in [ids[start : start + sequence_length]]
                ]
            yield pd.DataFrame(rows, columns=["_id", "start", "length", "ids_crc32", "doc_tokens"])

    return keyed_texts(docs).mapInPandas(cut, "_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, sequence_length: int = 4096) -> DataFrame:
    """Give each piece its sequence (``sequence_id``) and its place there (``offset``, gapless from 0).

    Needs the columns ``_id``, ``start`` and ``length``, the last between 1 and ``sequence_length``.  Ties between
    pieces of one length go by ``_id`` and ``start``; without pieces there are no sequences.
    """
    pieces = pieces.checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most sequence_length lengths, so the table of places has a bound that no corpus exceeds.
    table = pieces.sparkSession.sparkContext.broadcast(places(packing_patterns(histogram, sequence_length)))
    ranked = with_position(pieces, [F.col("_id"), F.col("start")], ["length"], name="_rank")

    @memory_returned
    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            ranks = batch.pop("_rank").to_numpy() - 1
            for length, at in batch.groupby("length").indices.items():
                sequence[at], offset[at] = table.value.of(length, ranks[at])
            yield batch.assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(put, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096) -> DataFrame:
    """Each document's pieces and where they lie in the packed sequences; see :func:`token_pieces`."""
    packed = pack_pieces(token_pieces(docs, tokenizer_file, sequence_length), sequence_length)
    return packed.select(public_id(), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents of the table into sequences of 4,096 tokens."""
    return pack_documents(read_corpus_table(spark, tables_dir, "documents"), tokenizer_path())
