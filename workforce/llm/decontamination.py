"""Finding documents that contain items of a benchmark, so that a model isn't tested on what it was trained on.

An item is looked for in windows of its own size.  Only windows around a five-word shingle that the item has too
can be similar enough, so only those are fingerprinted.  A SimHash of 64 bits is cut into one block more
than the radius, so any two fingerprints within the radius agree on a block and meet in the join; the exact
similarity of the weighted shingles then decides.  Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workforce.llm.corpus import keyed_texts, public_id, read_corpus_table

_WORDS = 5
#: A benchmark with more shingles than this is joined by shuffling instead of being sent to every executor.
_MOST_BROADCAST = 1_000_000


def words_of(text: Column) -> Column:
    """Words between white space, A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, "[ \\t-\\r]+"), lambda w: w != "")


def shingle_hashes(words: str) -> Column:
    """The hash of every run of five words of the array column ``words``; none for fewer words."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(_WORDS))
    return F.expr(
        f"CASE WHEN size({words}) < {_WORDS} THEN array() "
        f"ELSE transform(sequence(0, size({words}) - {_WORDS}), i -> xxhash64({run})) END"
    )


def simhash(hashes: str) -> Column:
    """64 bits, each the majority of that bit over the hashes of an array column; repeats weigh more."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            CAST(aggregate({hashes}, 0, (n, h) -> n + 2 * CAST(shiftright(h, b) & 1 AS INT) - 1) > 0 AS BIGINT), b))"""
    )


def hamming_blocks(fingerprint: str, radius: int) -> Column:
    """``radius`` + 1 blocks of the bits, each with its number; within the radius one at least is the same."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(
        *(
            F.struct(F.lit(k).alias("number"), F.expr(f"shiftright({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over all shingles of two arrays, each shingle weighing as often as it occurs."""
    count = lambda x: f"size(filter({x}, y -> y = h))"
    repeats = f"size(array_distinct({a})) < size({a}) OR size(array_distinct({b})) < size({b})"
    shared = f"""CASE WHEN {repeats}
        THEN aggregate(array_intersect({a}, {b}), 0, (n, h) -> n + least({count(a)}, {count(b)}))
        ELSE size(array_intersect({a}, {b})) END"""
    return F.expr(f"({shared}) / (size({a}) + size({b}) - ({shared}))")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 19) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, first_word, similarity``, one row for each pair.

    ``first_word`` is where the best window starts (the first of equals), counted from 0.  Null texts count
    as empty; items and texts of fewer than five words have no shingles and match nothing.  Items with equal
    texts are all reported.  Repeated document rows give one row per id.  Other columns are not read.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    items = items.select("item_id", F.size("words").alias("n_words"), shingle_hashes("words").alias("item"))
    items = items.where("size(item) > 0").checkpoint()
    anchors = items.select("n_words", F.posexplode("item").alias("at", "hash")).distinct()
    if items.agg(F.coalesce(F.sum(F.size("item")), F.lit(0))).first()[0] <= _MOST_BROADCAST:
        anchors = F.broadcast(anchors)

    words = keyed_texts(docs).select("_id", words_of(F.col("_text")).alias("words"))
    shingles = words.select("_id", F.size("words").alias("n"), F.posexplode(shingle_hashes("words")).alias("p", "hash"))
    start = F.greatest(F.lit(0), F.least(F.col("p") - F.col("at"), F.col("n") - F.col("n_words"))).alias("start")
    windows = shingles.join(anchors, "hash").select("_id", "n_words", start).distinct()
    # A document's windows lie in its own text, so they are fewer than its words times the item lengths.
    wanted = windows.groupBy("_id").agg(F.collect_list(F.struct("n_words", "start")).alias("windows"))

    texts = keyed_texts(docs).join(wanted, "_id").select("_id", words_of(F.col("_text")).alias("words"), "windows")
    hashed = texts.select("_id", shingle_hashes("words").alias("hashes"), "windows")
    cut = hashed.select("_id", "hashes", F.explode("windows").alias("w")).select(
        "_id", "w.start", "w.n_words", F.expr(f"slice(hashes, w.start + 1, w.n_words - {_WORDS - 1})").alias("window")
    )
    marked = cut.withColumn("mark", simhash("window"))
    marked = marked.withColumn("blocks", hamming_blocks("mark", radius))
    known = items.withColumn("item_mark", simhash("item"))
    known = known.withColumn("item_blocks", hamming_blocks("item_mark", radius))
    met = marked.withColumn("block", F.explode("blocks")).join(
        known.withColumn("block", F.explode("item_blocks")), ["n_words", "block"]
    )
    # A pair that agrees on several blocks is verified at the first.
    met = met.where(f"bit_count(mark ^ item_mark) <= {radius} AND array_intersect(blocks, item_blocks)[0] = block")
    alike = met.withColumn("similarity", weighted_similarity("window", "item")).where(F.col("similarity") >= similarity)
    best = alike.groupBy("_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(public_id(), "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document of the table."""
    return find_leaks(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns; rows of one id go together."""
    found = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_leaked"]), "left_anti")
