import numpy as np

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm.line_dedup import drop_shared_lines
from workforce.llm.line_index import LineIndex

LICENCE = "This line stands in many documents."


def plain_key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows):
    """What stays of each row, by counting every key in a dictionary."""
    holders = {}
    for i, text in rows:
        for key in {plain_key(x) for x in (text or "").split("\n")}:
            holders.setdefault(key, []).append(-(2**63) if i is None else i)
    found = []
    for i, text in rows:
        own, lines = -(2**63) if i is None else i, (text or "").split("\n")
        kept = [x for x in lines if len(k := plain_key(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == own]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = [(k, f"own {k}\n  {LICENCE.upper() if k % 2 else LICENCE}\t\nshort\n{LICENCE}") for k in range(6)]
    rows += [(20, "short\nonly two documents hold this line"), (21, "only two documents hold this line\n")] + ODD_ROWS
    kept = drop_shared_lines(documents(spark, rows))
    assert kept.columns == [*documents(spark, []).columns, "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in kept.collect()), key=str) == expected(rows)


def test_no_documents(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0


def test_index_finds_every_key_at_its_own_place():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    marks, keepers = (keys % 1_000_003).astype(np.int32), np.arange(5000)
    index = LineIndex.from_bytes(LineIndex(keys, marks, keepers.astype(np.uint32), keepers).to_bytes())
    found, place = index.find(keys, marks)
    assert found.all() and sorted(place) == list(range(5000)) and (index.keepers[place] == keepers).all()
    assert not index.find(keys + np.uint64(1), marks)[0][:50].any()


def test_lines_of_one_hash_are_told_apart():
    keys, marks = np.array([5, 5, 9, 5], np.uint64), np.array([1, 2, 1, 3], np.int32)
    index = LineIndex(keys, marks, np.arange(4, dtype=np.uint32), np.array([70, 71, 72, 73]))
    found, place = index.find(keys, marks)
    assert found.all() and index.keepers[place].tolist() == [70, 71, 72, 73] and index.counts[place].tolist() == [0, 1, 2, 3]
    assert not index.find(np.array([5, 9], np.uint64), np.array([4, 2], np.int32))[0].any()
