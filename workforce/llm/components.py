"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Links for each task.  So few that one task holds them need no shuffles between the rounds.
_LINKS_A_TASK = 200_000


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of the edges (``a``, ``b``).

    Each round hangs the neighbours of a node on its smallest neighbour, first the larger ones, then the smaller
    ones, until the graph is a star around each root.  The rounds grow with the logarithm of the longest path,
    and no node's neighbours are ever gathered in one place.  Neither ids nor links reach Spark's driver.  If ``rounds``
    don't suffice, a RuntimeError is raised rather than unfinished groups returned.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    tasks = links.count() // _LINKS_A_TASK + 1
    state = None
    for _ in range(rounds):
        links = links.coalesce(tasks)
        ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        both = links.select(ways.alias("e")).select("e.a", "e.b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        # A node's own link to its smallest neighbour stays, and its other neighbours hang on that one too.
        hung = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = hung.distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"connected components did not settle in {rounds} rounds")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
