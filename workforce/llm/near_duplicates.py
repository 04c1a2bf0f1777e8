"""Groups of documents whose sets of five-word shingles are similar, without comparing all pairs.

Two sets of similarity t must share one of their rarest shingles, so only those prefixes are joined.  Lengths and
the positions of the shared shingle rule out most other pairs.  A short mark of all common shingles, which differs
in at most as many bits as the sets differ in shingles, rules out more, and the exact similarity decides.  Within the texts of a prefix shingle, each is first compared with one
representative.  Only texts that this leaves in different groups are compared with each other, so a large
group of copies costs one comparison each and no link between groups is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.llm.components import connected_components
from workforce.llm.corpus import keyed_texts, public_id, read_corpus_table
from workforce.llm.shingle_ranks import repeated_shingles, shingle_set_sizes

#: 64-bit words of a set's mark.
_MARKS = 4


def _with_mark(profiles: DataFrame) -> DataFrame:
    """Add ``mark``: for each part of the shingles whether the set has an odd number of them."""
    word = "aggregate(ranks, 0L, (m, r) -> m ^ IF((shiftright(r, 6) & {0}) = {1}, shiftleft(1L, CAST(r & 63 AS INT)), 0L))"
    return profiles.withColumn("mark", F.array(*(F.expr(word.format(_MARKS - 1, k)) for k in range(_MARKS))))


def _postings(profiles: DataFrame, percent: int) -> DataFrame:
    """The prefix shingles of each set, with their positions among all its shingles, rarest first.

    ``common`` counts the set's shingles that any other text has; the others are rarer and come before.
    """
    prefix = f"greatest(0L, common - CAST(ceil({percent} * n / 100) AS BIGINT) + 1)"
    placed = profiles.select("set_id", "n", "common", "mark", F.expr(f"posexplode(slice(ranks, 1, CAST({prefix} AS INT)))").alias("k", "rank"))
    return placed.select("rank", F.struct("set_id", "n", "common", "mark", (F.col("n") - F.col("common") + F.col("k")).alias("at")).alias("x"))


def _verified(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar enough."""
    side = lambda x: profiles.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("ranks").alias(f"ranks_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(f"{100 + percent} * size(array_intersect(ranks_a, ranks_b)) >= {percent} * (n_a + n_b)").select("a", "b")


def _may_link(percent: int) -> str:
    """The length, positional and suffix filters on two postings ``a`` and ``b`` of one shingle."""
    # Before the shingle at best all that is common can be shared, after it all.
    reach = "least(a.common, b.common, 1 + least(a.at, b.at) + least(a.n - a.at, b.n - b.at) - 1)"
    alike = f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
    # The sets differ at least in what is not common and in one shingle for each bit that their marks differ in.
    apart = "a.n - a.common + b.n - b.common + " + " + ".join(f"bit_count(a.mark[{k}] ^ b.mark[{k}])" for k in range(_MARKS))
    marks = f"{100 + percent} * (a.n + b.n - ({apart})) >= {2 * percent} * (a.n + b.n)"
    return f"a.set_id != b.set_id AND {alike} AND {100 + percent} * {reach} >= {percent} * (a.n + b.n) AND {marks}"


def _pairs(met: DataFrame) -> DataFrame:
    smaller, larger = F.least("a.set_id", "b.set_id"), F.greatest("a.set_id", "b.set_id")
    return met.select(smaller.alias("a"), larger.alias("b")).distinct()


def similar_sets(profiles: DataFrame, percent: int = 80) -> DataFrame:
    """``node`` and ``root`` of the shingle sets linked by a similarity of at least ``percent``."""
    postings = _postings(profiles, percent)
    # The set with the least share of shingles of its own: most likely the text that the others were made from.
    own = F.struct((1 - F.col("x.common") / F.col("x.n")).alias("own"), "x")
    shared = postings.groupBy("rank").agg(F.count(F.lit(1)).alias("sets"), F.min("x.n").alias("least_n"), F.min(own).alias("first"))
    shared = shared.where("sets > 1").select("rank", "least_n", F.col("first.x").alias("b"))
    postings = postings.withColumnRenamed("x", "a").join(shared, "rank").checkpoint()
    links = _verified(_pairs(postings.where(_may_link(percent))), profiles, percent).checkpoint()
    groups = connected_components(links)

    root = F.coalesce("root", "a.set_id").alias("root")
    placed = postings.join(groups, F.col("a.set_id") == groups["node"], "left").select("rank", "least_n", "a", root)
    # A set whose common shingles are too few for even the shortest partner has none here.
    partner = f"greatest(least_n, CAST(ceil({percent} * a.n / 100) AS BIGINT))"
    placed = placed.where(f"{100 + percent} * a.common >= {percent} * (a.n + {partner})")
    # The largest group of each shingle needs no comparison within itself, nor do shingles with one group.
    sizes = placed.groupBy("rank", "root").agg(F.count(F.lit(1)).alias("size"))
    top = sizes.groupBy("rank").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("size", "root")).alias("top"))
    split = placed.join(top.where("groups > 1").select("rank", F.col("top.root").alias("top")), "rank").checkpoint()
    others = split.where("root != top").select("rank", "a", F.col("root").alias("root_a"))
    every = split.select("rank", F.col("a").alias("b"), F.col("root").alias("root_b"), "top")
    apart = "root_a != root_b AND (root_b = top OR a.set_id < b.set_id)"
    across = _pairs(others.join(every, "rank").where(f"{apart} AND {_may_link(percent)}"))
    return connected_components(links.unionByName(_verified(across, profiles, percent)))


def _profiles(texts: DataFrame, percent: int) -> DataFrame:
    """The distinct shingle sets that have enough in common with others to be similar to one."""
    return _with_mark(repeated_shingles(texts, percent).withColumn("common", F.size("ranks").cast("long"))).checkpoint()


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.  A text of
    fewer than five words has its whole sequence as one shingle; null, empty and blank texts have none and stay
    alone.  Repeated rows are documents of their own with the same id; a null id counts as the smallest.  Other
    columns are not read.
    """
    texts = keyed_texts(docs)
    sets = shingle_set_sizes(texts).checkpoint()
    groups = similar_sets(_profiles(texts, percent), percent)
    labelled = sets.join(groups, sets["set_id"] == groups["node"], "left").select("_id", "n", F.coalesce("root", "set_id").alias("label"))
    smallest = labelled.where("label IS NOT NULL").groupBy("label").agg(F.min("_id").alias("component"))
    named = labelled.join(smallest, "label", "left").withColumn("component", F.coalesce("component", "_id"))
    return named.select(public_id(), F.col("n").alias("n_shingles"), public_id("component").alias("component_id"))


def link_near_duplicates(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """All links between different texts, and how many each row has.

    The first table has ``doc_id`` and ``other_id``, once for each pair of linked shingle sets, which go by the
    smallest ``doc_id`` that has them.  The second has ``doc_id`` and ``n_links``, the other sets that the row's own is
    linked to.  Rows count as in :func:`group_near_duplicates`, which is enough where only the groups matter: a group of
    many different texts has a link for almost every pair of them.
    """
    texts = keyed_texts(docs)
    sets = shingle_set_sizes(texts).checkpoint()
    profiles = _profiles(texts, percent)
    postings = _postings(profiles, percent)
    met = postings.withColumnRenamed("x", "a").join(postings.withColumnRenamed("x", "b"), "rank")
    links = _verified(_pairs(met.where(f"a.set_id < b.set_id AND {_may_link(percent)}")), profiles, percent).checkpoint()
    names = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("_id").alias("_id"))
    name = lambda x: names.select(F.col("set_id").alias(x), F.col("_id").alias(f"id_{x}"))
    named = links.join(name("a"), "a").join(name("b"), "b")
    pairs = named.select(F.least("id_a", "id_b").alias("_id"), F.greatest("id_a", "id_b").alias("_other"))
    ends = links.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count(F.lit(1)).alias("n_links"))
    counts = sets.join(ends, "set_id", "left").select(public_id(), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return pairs.select(public_id(), public_id("_other").alias("other_id")), counts


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Of each group the document with the smallest ``doc_id``, with all its columns; rows of one id stay together."""
    kept = group_near_duplicates(docs, percent).where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document of the table belongs to."""
    return group_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
