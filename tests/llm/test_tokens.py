import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm.packing import pack_documents, packing_patterns, places
from workforce.llm.sequence_files import SequenceReader, SequenceWriter, read_sequences, write_sequences
from workforce.llm.tokens import TextEncoder, tokenizer_path

TEXTS = ["Ärger, naïve ŒUVRE!!! it's we'll 3.14", "a b ć İstanbul ΑΣ Σ", "<|endoftext|>x y<|endoftext|>", *(t for _, t in ODD_ROWS if t)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_are_the_tokenizers_own(tokenizer):
    encoder = TextEncoder(tokenizer_path(), cached_words=20)
    for text in TEXTS * 2:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_plain_letter_gets_the_tokenizers_ids(tokenizer):
    encoder = TextEncoder(tokenizer_path())
    letters = [chr(c) for c in range(0x21, 0x250) if not chr(c).isspace()]
    for text in (*letters, " ".join(f"a{c}b {c.upper()}{c}." for c in letters)):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_of_several_texts_are_remembered(tokenizer):
    encoder = TextEncoder(tokenizer_path(), cached_words=100)
    for k in range(60):
        text = f"The same seven words in each text {k}a {k}b {k}c"
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder._word) <= 100 and (k == 0 or "seven" in encoder._word)


def test_sequences_read_back_as_written(tmp_path):
    ids = [np.arange(n, dtype=np.uint16) for n in (1, 5000, 3, 0, 2101)]
    with pa.OSFile(str(tmp_path / "x.arrow"), "wb") as sink:
        writer = SequenceWriter(sink, 8, np.uint16)
        for x in ids:
            writer.append(x)
        writer.close()
    reader, at = SequenceReader(pa.memory_map(str(tmp_path / "x.arrow"))), 0
    for x in ids:
        assert (reader.ids(at, len(x)) == x).all()
        at += len(x)
    last, mask = reader.sequence(at // 8)
    assert len(last) == 8 and mask.tolist() == [True] * (at % 8) + [False] * (8 - at % 8)


def test_documents_lie_end_to_end_by_id(spark, tokenizer, tmp_path):
    rows = [(k, f"text number {k}") for k in range(50, 0, -1)] + ODD_ROWS
    found = read_sequences(write_sequences(documents(spark, rows), str(tmp_path / "ids"), tokenizer_path(), 16), str(tmp_path / "ids"))
    at, expected = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in found.orderBy("start").collect()] == expected


def test_no_documents_make_no_sequences(spark, tmp_path):
    empty = documents(spark, [])
    assert read_sequences(write_sequences(empty, str(tmp_path), tokenizer_path()), str(tmp_path)).count() == 0
    assert pack_documents(empty, tokenizer_path()).count() == 0


def test_patterns_place_every_piece_once():
    counts = np.random.default_rng(3).integers(0, 40, 101)
    histogram = {k: int(n) for k, n in enumerate(counts) if k and n}
    patterns = packing_patterns(histogram, 100)
    assert all(sum(p) <= 100 for _, p in patterns)
    used = {k: sum(n * p.count(k) for n, p in patterns) for k in histogram}
    assert used == histogram
    # Within a few sequences of the least number possible.
    assert places(patterns).n_sequences <= sum(k * n for k, n in histogram.items()) / 100 * 1.04 + 2


def test_short_pieces_share_sequences():
    for histogram, most in (({100: 10_000}, 250), ({1: 4096 * 3 + 1}, 4), ({3000: 5, 1000: 7, 90: 100}, 8)):
        patterns = packing_patterns(histogram, 4096)
        assert sum(n for n, _ in patterns) <= most and all(sum(p) <= 4096 for _, p in patterns)
        assert {k: sum(n * p.count(k) for n, p in patterns) for k in histogram} == histogram


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rows = [(k + 1000, "some words " * (k % 13)) for k in range(200)] + ODD_ROWS
    packed = pack_documents(documents(spark, rows), tokenizer_path(), 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 64
    whole = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert packed["length"].sum() == whole
    by_id = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in rows}
    for r in packed.dropna(subset=["doc_id"]).itertuples():
        assert r.ids_crc32 == zlib.crc32(by_id[int(r.doc_id)][r.start : r.start + r.length].tobytes())
    long = packed[packed["doc_id"] == 2**40].sort_values("start")
    assert long["start"].tolist() == list(range(0, long["doc_tokens"].iloc[0], 64))
