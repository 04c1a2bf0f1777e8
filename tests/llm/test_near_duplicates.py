import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_ROWS, documents
from workforce.llm.components import connected_components
from workforce.llm.corpus import keyed_texts
from workforce.llm.near_duplicates import group_near_duplicates, link_near_duplicates, without_near_duplicates
from workforce.llm.shingle_ranks import _repeated, bucket_bits, dealt_shingles, from_planes, shingle_ranks


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def linked(nodes, edges):
    """The smallest node that each is linked with, by passing it on until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    alike = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if alike(sets[i], sets[j])]
    group = linked(range(len(rows)), pairs)
    ids = [-(2**63) if i is None else i for i, _ in rows]
    least = {g: min(ids[k] for k in group if group[k] == g) for g in group.values()}
    public = lambda i: None if i == -(2**63) else i
    return sorted([(public(ids[k]), len(sets[k]), public(least[group[k]])) for k in range(len(rows))], key=str)


def edited_copies(seed, texts=12, copies=12):
    """Texts and copies with more and more words changed or left out, so that many pairs lie close to the limit."""
    pick, rows = random.Random(seed), []
    for _ in range(texts):
        text = [f"w{pick.randrange(400)}" for _ in range(pick.randrange(4, 120))]
        for k in range(copies):
            copy = [w if pick.random() > 0.006 * k else f"x{pick.randrange(9)}" for w in text if pick.random() > 0.002 * k]
            rows.append((len(rows) * 3, " ".join(copy).title() if k % 3 else "\n".join(copy)))
    return rows


def test_groups_are_those_of_all_pairs(spark):
    rows = edited_copies(5) + [(k + 5000, "Same text in every one of these rows.") for k in range(40)] + ODD_ROWS
    found = group_near_duplicates(documents(spark, rows))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_links_are_all_similar_pairs_of_different_texts(spark):
    rows = edited_copies(7) + [(k + 5000, "Same text in every one of these rows.") for k in range(5)] + ODD_ROWS
    named = {}
    for i, text in rows:
        found = frozenset(shingles(text))
        named[found] = min(named.get(found, 2**62), -(2**63) if i is None else i)
    alike = lambda a, b: a != b and a and b and 100 * len(a & b) >= 80 * len(a | b)
    pairs, counts = link_near_duplicates(documents(spark, rows))
    expected_pairs = sorted((named[a], named[b]) for a in named for b in named if alike(a, b) and named[a] < named[b])
    assert len(expected_pairs) > 20 and sorted(map(tuple, pairs.collect())) == expected_pairs
    links = [(i, sum(bool(alike(frozenset(shingles(t)), s)) for s in named)) for i, t in rows]
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(links, key=str)


def test_one_document_of_each_group_stays(spark):
    kept = without_near_duplicates(documents(spark, [(3, "one two three"), (1, "ONE two  three"), (2, "four"), (5, None), (6, "")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6]
    assert kept.columns == documents(spark, []).columns


def test_no_documents(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    pick = random.Random(2)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)] + [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    real = [e for e in edges if e[0] != e[1]]
    nodes = {n for e in real for n in e}
    assert {r.node: r.root for r in found.collect()} == linked(nodes, real)


def test_largest_corpora_find_each_shingle_in_its_bucket():
    bits = bucket_bits(10**15)
    assert bits == bucket_bits(10**13) > bucket_bits(10**11) > bucket_bits(10**9)
    shingles = np.sort(np.random.default_rng(3).integers(0, 2**64, 5000, np.uint64, endpoint=False))
    ranks = []
    for row in dealt_shingles([8, 9], [shingles[::2], shingles[1::2]], bits).to_pylist():
        keys, low = np.frombuffer(row["keys"], np.uint32), np.frombuffer(row["low"], np.uint8)
        assert from_planes(row["sizes"]).sum() == len(keys)
        ranks += shingle_ranks(np.full(len(keys), 127, np.uint8), row["bucket"], keys, low).tolist()
    assert sorted(ranks) == [(127 << 56) + (s >> 8) for s in shingles.tolist()]


def test_each_task_reads_one_bucket_of_shingles(spark):
    texts = keyed_texts(documents(spark, edited_copies(3)))
    read = _repeated(texts, 5).select("bucket", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(read) == len({r.task for r in read}) == 32
