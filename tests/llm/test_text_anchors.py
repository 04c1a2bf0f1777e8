import hashlib
import random
from pathlib import Path

import numpy as np

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm.corpus import keyed_texts
from workforce.llm.hashed_text import mixed
from workforce.llm.text_anchors import _K, _S, closed_syncmers, edited_text, fingerprint, fingerprint_documents, in_ranges, likeness
from workforce.sources.tables import checkpoint_root


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(n))


def test_anchors_depend_on_their_own_text_only():
    text, around = words(1, 80), words(2, 30)
    points = lambda t: np.frombuffer(t.encode("utf-32-le"), np.uint32)
    at, names = closed_syncmers(points(text))
    moved, again = closed_syncmers(points(around + text + around))
    inside = (moved >= len(around)) & (moved + _K <= len(around) + len(text))
    assert (moved[inside] - len(around)).tolist() == at.tolist() and again[inside].tolist() == names.tolist()
    assert 1.4 * len(text) / (_K - _S + 1) < len(at) < 2.8 * len(text) / (_K - _S + 1)


def test_anchors_are_those_of_a_plain_search():
    text = words(9, 60) + " aaaaaaaaaaaaaaaaaaaa \u6f22\u5b57 end"
    inner = []
    for i in range(len(text) - _S + 1):
        number = 0
        for c in text[i : i + _S]:
            number = (number * 0x100000001B3 + ord(c)) % 2**64
        inner.append(int(mixed(np.array([number], np.uint64))[0]))
    covered = [inner[i : i + _K - _S + 1] for i in range(len(text) - _K + 1)]
    expected = [i for i, hashes in enumerate(covered) if min(hashes) in (hashes[0], hashes[-1])]
    assert closed_syncmers(np.frombuffer(text.encode("utf-32-le"), np.uint32))[0].tolist() == expected


def test_likeness_follows_the_shared_part():
    text, other = words(3, 600), words(4, 600)
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.05
    assert 0.3 < likeness(fingerprint(text), fingerprint(edited_text(text, other))) < 0.7
    assert fingerprint("short") != fingerprint("other") and fingerprint("") == fingerprint("")


def test_long_texts_that_share_a_passage_share_anchors_in_step():
    for seed in range(10, 15):
        passage, text, other = words(seed, 60), words(seed + 10, 20_000), words(seed + 20, 20_000)
        assert likeness(fingerprint(text), fingerprint(other)) == 0
        assert 0 < likeness(fingerprint(f"{text} {passage}"), fingerprint(f"{passage} {other}")) < 0.05


def test_positions_are_exact():
    text = words(6, 500)
    at, names = closed_syncmers(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    places = {f"{n >> 32:08x}{p:08x}" for p, n in zip(at.tolist(), names.tolist())}
    mark = fingerprint(text)
    assert len(mark) >= 48 * 16 and {mark[i : i + 16] for i in range(0, len(mark), 16)} <= places


def test_next_document_across_tasks(spark):
    rows = [(k * 7, words(k, 20 + k)) for k in range(60)] + ODD_ROWS
    found = {}
    for r in fingerprint_documents(documents(spark, rows)).collect():
        found.setdefault(r.doc_id, []).append(r)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r))
    assert sum(map(len, found.values())) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        changed, mark = edited_text(text, after), fingerprint(text)
        edited, digest = fingerprint(changed), hashlib.sha256(changed.encode()).hexdigest()
        expected = (len(text), digest, mark, edited, likeness(mark, edited), likeness(mark, fingerprint(after)))
        assert any(tuple(r)[1:] == expected for r in found[i]), i
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_each_range_of_ids_ends_with_the_text_that_follows(spark):
    rows = [(k * k, f"text {k}") for k in range(40)] + [(2**60 + k, "far") for k in range(3)]
    ranges = {}
    for r in in_ranges(keyed_texts(documents(spark, rows)), 6).collect():
        ranges.setdefault(r["_range"], []).append((r["_borrowed"], r["_id"], r["_text"]))
    ordered = [sorted(ranges[k]) for k in sorted(ranges)]
    assert 4 <= len(ordered) <= 6 and [r[1:] for part in ordered for r in part[:-1]] == rows
    assert [part[-1] for part in ordered] == [(True, *part[0][1:]) for part in ordered[1:] + ordered[:1]]


def test_fingerprints_are_not_kept_in_files(spark):
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert fingerprint_documents(documents(spark, [(k, words(k, 30)) for k in range(20)])).count() == 20
    assert set(folder.rglob("*.parquet")) == before
