import random
from collections import Counter

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm.decontamination import find_leaks, without_leaks

ITEM = " ".join(f"item{k}" for k in range(40))
ITEMS = [(1, ITEM), (2, "too short to count"), (3, None), (4, "again and again " * 8), (5, ITEM), (None, "an item of five words"), (7, "")]


def benchmark(spark, rows=ITEMS):
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "item_id long, text string, doc_id int")


def test_finds_whole_and_slightly_changed_items(spark):
    near = ITEM.replace("item0 ", "other ").replace("item39", "end")
    far = " ".join(f"item{k}" if k % 6 else "other" for k in range(40))
    rows = [
        (100, f"before {ITEM.upper()} after"),
        (101, f"{near}\nand more"),
        (102, far),
        (103, ITEM[: len(ITEM) // 2]),
        (104, "so again and again " + "again and again " * 8),
        (105, "too short to count"),
        (106, "here is an item of five words"),
        *ODD_ROWS,
    ]
    found = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 2)) for r in find_leaks(documents(spark, rows), benchmark(spark)).collect()}
    assert set(found) == {(100, 1), (100, 5), (101, 1), (101, 5), (104, 4), (106, None)}
    assert found[100, 1] == (1, 1.0) and found[106, None] == (2, 1.0) and found[101, 1][1] == round(34 / 38, 2)
    kept = without_leaks(documents(spark, rows), benchmark(spark))
    assert sorted(r.doc_id for r in kept.where("doc_id BETWEEN 100 AND 110").collect()) == [102, 103, 105]
    assert kept.count() == len(rows) - 4


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def alike(a, b):
    return (a & b).total() / (a | b).total() if a and b else 0


def test_finds_what_a_search_of_all_windows_finds(spark):
    pick = random.Random(8)
    word = lambda: f"w{pick.randrange(3000)}"
    items = [[word() for _ in range(pick.randrange(30, 120))] for _ in range(25)]
    rows = []
    for k in range(150):
        # Up to four words of the item are replaced, so many texts lie close to the limit.
        copy = list(pick.choice(items))
        for _ in range(k % 5):
            copy[pick.randrange(len(copy))] = word()
        rows.append((k, [word() for _ in range(pick.randrange(40))] + copy + [word() for _ in range(pick.randrange(40))]))
    expected = {
        (k, n)
        for k, text in rows
        for n, item in enumerate(items)
        if max(alike(shingles(text[i : i + len(item)]), shingles(item)) for i in range(max(1, len(text) - len(item) + 1))) >= 0.8
    }
    leaks = find_leaks(documents(spark, [(k, " ".join(t)) for k, t in rows]), benchmark(spark, [(n, " ".join(i)) for n, i in enumerate(items)]))
    found = {(r.doc_id, r.item_id) for r in leaks.collect()}
    assert 50 < len(expected) < 150 and found <= expected and len(found) >= 0.99 * len(expected)


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
    assert find_leaks(documents(spark, ODD_ROWS), benchmark(spark, [])).count() == 0
