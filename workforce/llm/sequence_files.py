"""Token ids as Arrow files of equal-length sequences, open to random access without copying.

Documents are encoded in ascending ``doc_id`` order and laid end to end.  Each task writes one Arrow IPC file
whose rows are sequences of a fixed length with a mask that marks real ids, and beside it a small index
file with each document's place.  A reader maps the file and takes any range of ids straight from it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from workforce.llm.corpus import keyed_texts, open_store, public_id, read_corpus_table, shuffle_width
from workforce.llm.tokens import encoder, tokenizer_path
from workforce.sources.tables import shared_dir

_ROWS_A_BATCH = 256


class SequenceWriter:
    """Appends ids to one Arrow file as rows of ``length`` ids; only the last row is padded (id 0, mask false)."""

    def __init__(self, sink, length: int, id_type):
        self._length, self._id_type = length, id_type
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self.written = 0

    def append(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.written += len(ids)
        # Batches are full but for the last, so that a position tells its batch.
        if full := self._n_waiting // (_ROWS_A_BATCH * self._length):
            self._flush(full * _ROWS_A_BATCH)

    def _flush(self, rows: int) -> None:
        flat = np.concatenate([*self._waiting, np.zeros(0, self._id_type)])
        for first in range(0, rows, _ROWS_A_BATCH):
            n = min(_ROWS_A_BATCH, rows - first)
            part = flat[first * self._length : (first + n) * self._length]
            ids = np.zeros(n * self._length, self._id_type)
            ids[: len(part)] = part
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(x), self._length)
                for x in (ids, np.arange(len(ids)) < len(part))
            ]
            self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        rest = flat[rows * self._length :]
        self._waiting, self._n_waiting = [rest], len(rest)

    def close(self) -> None:
        if self._n_waiting:
            self._flush(-(-self._n_waiting // self._length))
        self._file.close()


class SequenceReader:
    """Random access to the ids of a file by position, batch by batch, without copying where it can be mapped."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("input_ids").type.list_size
        self._at, self._ids = -1, None

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch = self._file.get_batch(row // _ROWS_A_BATCH).slice(row % _ROWS_A_BATCH, 1)
        return tuple(x.flatten().to_numpy(zero_copy_only=False) for x in batch.columns)

    def ids(self, start: int, n: int) -> np.ndarray:
        size, parts = _ROWS_A_BATCH * self._length, []
        while n > 0:
            at, skip = divmod(start, size)
            if at != self._at:
                self._at, self._ids = at, self._file.get_batch(at).column("input_ids").flatten().to_numpy()
            parts.append(self._ids[skip : skip + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def write_sequences(
    docs: DataFrame, folder: str, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 2
) -> DataFrame:
    """Encode every document and write the files to ``folder``; returns one row per file.

    The rows (``file``, ``part``, ``n_docs``, ``n_ids``) are in the order of the documents by ``part``.
    ``end_id`` follows each document.  A null or empty text gives the end id alone; rows with a null
    ``doc_id`` come first; repeated ids stay as separate documents in the order met.  A table without
    rows gives no files.  Other columns are not read.  A repeated task writes files of its own name, and
    only those of the attempt that counted are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file)
        task = TaskContext.get()
        store, root = open_store(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        out, doc_ids, lengths = None, [], []
        for batch in batches:
            for doc_id, text in zip(batch["_id"], batch["_text"]):
                if out is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{name}.arrow")
                    out = SequenceWriter(sink, sequence_length, encode.id_type)
                ids = np.append(encode.encode(text), encode.id_type(end_id))
                out.append(ids)
                doc_ids.append(doc_id)
                lengths.append(len(ids))
        if out is None:
            return
        out.close()
        sink.close()
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_ids": pa.array(lengths, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.index.arrow") as at, pa.ipc.new_file(at, index.schema) as file:
            file.write_table(index)
        yield pd.DataFrame({"file": [name], "part": [task.partitionId()], "n_docs": [len(lengths)], "n_ids": [sum(lengths)]})

    ordered = keyed_texts(docs).repartitionByRange(shuffle_width(docs.sparkSession), "_id").sortWithinPartitions("_id")
    return ordered.mapInPandas(write, "file string, part long, n_docs long, n_ids long").checkpoint()


def read_sequences(files: DataFrame, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from the files that ``files`` lists.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        local = store.type_name == "local"
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"]):
                path = f"{root}/{name}.arrow"
                with store.open_input_file(f"{root}/{name}.index.arrow") as at:
                    index = pa.ipc.open_file(at).read_all()
                with pa.memory_map(path) if local else store.open_input_file(path) as source:
                    ids = SequenceReader(source)
                    n = index["n_ids"].to_numpy()
                    start = np.cumsum(n) - n
                    crc = [zlib.crc32(ids.ids(s, k).astype("<u4").tobytes()) for s, k in zip(start.tolist(), n.tolist())]
                    del ids
                yield pd.DataFrame({"_id": index["doc_id"].to_numpy(), "start": start + before, "n_tokens": n, "ids_crc32": crc})

    # One row a file, so this window without a key stays small; the join puts a file in each task again.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(shuffle_width(files.sparkSession), "file")
    rows = spread.mapInPandas(read, "_id long, start long, n_tokens long, ids_crc32 long")
    return rows.select(public_id(), "start", "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences and return where each lies, as read back from the files."""
    folder = shared_dir(spark, "sequences", unique=True)
    files = write_sequences(read_corpus_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return read_sequences(files, folder)
