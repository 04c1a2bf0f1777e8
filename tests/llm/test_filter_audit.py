import itertools
import re
from collections import Counter

import numpy as np

from workforce.llm.filter_audit import SURVIVAL_WORDS, PositionalCount, audit_orders, subset_survivors

LONG = " ".join(f"word{k}" for k in range(120))
# Invented rows: (doc_id, text, lang), with copies across languages, null and empty values and repeated rows.
ROWS = [
    (1, LONG, "en"), (2, LONG, "de"), (3, LONG + " #tag", "en"), (4, LONG.upper(), "en"), (5, None, None), (6, "", ""), (7, "a a a a a b", "en"),
    (8, "short", "de"), (9, "short", "en"), (10, "é\x85ü word", "fr"), (11, "word " * 400, "en"), (12, "word " * 400, "en"), (13, LONG, "en"),
]
LABELS = [(1, 1, 0), (2, 1, None), (7, 0, 1), (9, None, 1), (9, 1, None), (12, 1, 1), (None, 1, 1), (77, 1, 1)]


def failures(rows):
    seen, found = set(), []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        found.append((doc_id, lang or "", "".join(f for f, fails in tests.items() if fails)))
    return found


def one_by_one(rows, labels):
    """Apply every order to every part, filter by filter."""
    found, audit = failures(rows), {}
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    for part in {p for _, p, _ in found}:
        docs = [(i, f) for i, p, f in found if p == part]
        removed_by, steps = Counter(), {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                removed_by[f] += len(gone)
                fails, alone = sum(f in d[1] for d in docs), sum(f == d[1] for d in docs)
                lost = [sum(i in some for i, _ in gone) for some in (good, toxic)]
                steps[part, order, step] = (len(left), len(gone), fails - len(gone), alone, *lost)
        audit |= {key: (*values, removed_by[key[1][key[2] - 1]]) for key, values in steps.items()}
    return audit


def table(spark, rows):
    # Extra columns have names that the job uses itself.
    return spark.createDataFrame([(*r, k, "x") for k, r in enumerate(rows)], "doc_id long, text string, lang string, digest int, part string")


def test_audit_matches_filtering_one_by_one(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    audit = audit_orders(subset_survivors(table(spark, ROWS), labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit} == one_by_one(ROWS, LABELS)
    assert len(audit) == 600 * 4


def test_repeated_rows_and_null_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(5, LONG, "en"), (5, LONG, "en"), (None, LONG, "en")]
    survivors = subset_survivors(table(spark, rows), labels).first()
    assert (survivors["all"][0], survivors["all"][16], survivors["good"][0]) == (3, 1, 0)
    assert audit_orders(subset_survivors(table(spark, []), labels)).count() == 0


def test_survival_words():
    for failed, word in enumerate(SURVIVAL_WORDS.tolist()):
        assert [s for s in range(32) if word >> s & 1] == [s for s in range(32) if not s & failed]


def test_positional_count_equals_plain_sums():
    pick = np.random.default_rng(0)
    for sizes in ([0], [1], [2], [3, 1], [1000, 0, 7, 4096]):
        count, added = PositionalCount(), []
        for size in sizes:
            added.append(pick.integers(0, 2**32, size, dtype=np.uint32))
            count.add(added[-1])
        words = np.concatenate(added)
        assert count.totals().tolist() == [int((words >> np.uint32(k) & 1).sum()) for k in range(32)]
