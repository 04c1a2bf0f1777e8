"""The trie of all beginnings that conversations share, with totals for every subtree.

A node is a distinct sequence of first turns, known by a hash of it.  Depth is cut into bands of a fixed height.  A node
adds its own figures to its ancestors within its band only; the nodes where bands meet form a trie of their own, whose
totals are found in the same way and then handed down.  So neither the ancestors that a node is sent to nor the
number of rounds grow with the depth, but for its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from workforce.llm.corpus import NULL_ID, public_id, stored
from workforce.operators.ordering import with_position

_BAND = 32
_KEY = ("kx", "ky")
#: Conversations whose ids are written out together; the ids of a node are hashed in runs of at most so many.
_RUN_BITS = 9
_NO_TURNS = "CAST(array() AS array<struct<kx:bigint,ky:bigint>>)"


def _own_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID))


def _turns(conversations: DataFrame) -> DataFrame:
    """Per turn its conversation ``c``, place ``i`` from 1, the number of turns there, two hashes and its length."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = conversations.select(
        _own_id("conv_id").alias("c"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.length(text).cast("long").alias("n"),
    )
    placed = with_position(rows, [F.asc_nulls_first("turn"), F.col("a"), F.col("b")], ["c"], "i", size_name="last")
    return placed.select("c", "i", "last", "n", F.xxhash64("i", "a", "b").alias("x"), F.xxhash64("i", "b", "a").alias("y"))


def _prefixes(turns: DataFrame) -> list[DataFrame]:
    """For every band level the prefixes of each conversation that end there: key, place ``i`` and ``path``.

    A prefix's key is the exclusive or of its turns' hashes.  ``path`` holds the keys of the ancestors from the last place
    before ``i`` that is a multiple of the band's height.  Level k has every (height to the power of k)-th turn.
    """
    levels, rows = [], turns
    while True:
        rows = rows.withColumn("g", F.shiftright(F.col("i") - 1, _BAND.bit_length() - 1))
        so_far = Window.partitionBy("c", "g").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = so_far.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumns({"x": F.bit_xor("x").over(so_far), "y": F.bit_xor("y").over(so_far)})
        rows = rows.withColumn("path", F.collect_list(F.struct("x", "y")).over(before)).checkpoint()
        levels.append(rows)
        if (rows.agg(F.max("i")).first()[0] or 0) <= _BAND:
            break
        rows = rows.where(F.col("i") % _BAND == 0).select("c", (F.col("i") / _BAND).cast("long").alias("i"), "x", "y")
    found: list[DataFrame] = []
    for rows in reversed(levels):
        if found:
            starts = found[0].select("c", F.col("i").alias("g"), F.col("kx").alias("sx"), F.col("ky").alias("sy"))
            rows = rows.join(starts, ["c", "g"], "left").fillna(0, ["sx", "sy"])
        else:
            rows = rows.withColumns({"sx": F.lit(0).cast("long"), "sy": F.lit(0).cast("long")})
        key = lambda x, y: F.struct(x.bitwiseXOR(F.col("sx")).alias("kx"), y.bitwiseXOR(F.col("sy")).alias("ky"))
        start = F.array(F.struct(F.col("sx").alias("kx"), F.col("sy").alias("ky")))
        rows = rows.withColumn("key", key(F.col("x"), F.col("y"))).select(
            "*", "key.*", F.concat(start, F.transform("path", lambda p: key(p["x"], p["y"]))).alias("ancestors")
        )
        found.insert(0, rows.drop("key", "path", "g", "x", "y", "sx", "sy").withColumnRenamed("ancestors", "path"))
    return found


def _subtree_sums(levels: list[DataFrame], values: list[str]) -> DataFrame:
    """Per node of the first level the sums of ``values`` over its subtree.

    Each level has the nodes' key, ``i`` and ``path``, the first one the values too.
    """
    nodes, higher = levels[0], levels[1:]
    own = F.array(F.struct(*_KEY))
    # Where a level is above this one, the ends of bands have their totals counted there.
    end = (F.col("i") % _BAND == 0) & (F.col("i") > 0) & F.lit(bool(higher))
    send = lambda rows, targets: rows.select(F.explode(targets).alias("to"), *values).select("to.*", *values)
    add = lambda rows: rows.groupBy(*_KEY).agg(*(F.sum(v).alias(v) for v in values))
    sums = add(send(nodes, F.when(end, own).otherwise(F.concat("path", own))))
    if not higher:
        return sums
    sums = sums.checkpoint()
    full = _subtree_sums([higher[0].join(sums, list(_KEY)), *higher[1:]], values).checkpoint()
    # The first of the ancestors is an end itself and complete.
    down = send(nodes.where(end).drop(*values).join(full, list(_KEY)), F.slice("path", 2, _BAND))
    return add(sums.join(full, list(_KEY), "left_anti").unionByName(down)).unionByName(full)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids ``c``, ascending and joined by commas.

    Ids are put in order and written out in runs.  A node's runs pass through one task in turn, as the hash demands, and
    only its state is kept between them.
    """
    named = F.transform(F.sort_array(F.collect_list("c")), lambda c: F.when(c != NULL_ID, c.cast("string")).otherwise(""))
    runs = ends.groupBy(*_KEY, F.shiftright("c", _RUN_BITS).alias("run")).agg(F.array_join(named, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(name).to_pylist() for name in (*_KEY, "ids"))):
                if (x, y) == at:
                    state.update(b"," + ids.encode())
                    continue
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = (x, y), hashlib.sha256(ids.encode())
            yield pa.record_batch(list(map(pa.array, zip(*done))) if done else [[], [], []], schema=kinds)
        if at:
            yield pa.record_batch([[at[0]], [at[1]], [state.hexdigest()]], schema=kinds)

    kinds = pa.schema([("kx", pa.int64()), ("ky", pa.int64()), ("ends", pa.string())])
    dealt = runs.repartition(*_KEY).sortWithinPartitions(*_KEY, "run")
    return dealt.mapInArrow(digest, "kx long, ky long, ends string")


def _parents(nodes: DataFrame, children: DataFrame, n_nodes: int) -> DataFrame:
    """Per node the smallest conversation of its parent."""
    named = nodes.select(F.col("kx").alias("px"), F.col("ky").alias("py"), F.col("c").alias("parent"))
    below = nodes.where("i > 0").select(*_KEY, F.element_at("path", -1).alias("p")).select(*_KEY, F.col("p.kx").alias("px"), F.col("p.ky").alias("py"))
    # At most a thousand nodes can have more than a thousandth of all nodes as children.  These are broadcast.
    large = children.where(F.col("n_children") > n_nodes / 1000).select(F.col("kx").alias("px"), F.col("ky").alias("py"))
    large = F.broadcast(named.join(F.broadcast(large), ["px", "py"]))
    near, far = below.join(large, ["px", "py"]), below.join(large, ["px", "py"], "left_anti").join(named, ["px", "py"])
    return near.unionByName(far).select(*_KEY, "parent")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by ``turn``, null first; those that share it go by a hash
    of role and text, and repeated rows are turns of their own.  A null role or text is empty, and rows without a
    ``conv_id`` are one conversation, the smallest.  ``conversations`` may name further ones, without turns.  No
    conversations give no rows.

    A node has the smallest ``conv_id`` that begins with it, its ``depth``, ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs`` (conversations beginning with it), ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (characters that its subtree's shared turns need not be stored again) and ``ends_sha256``
    (the ids of conversations that end there: ascending, joined by commas, hashed).
    """
    placed = _turns(turns)
    sizes = placed.where("i = 1").select("c", "last")
    if conversations is not None:
        sizes = sizes.unionByName(conversations.select(_own_id("conv_id").alias("c"), F.lit(0).cast("long").alias("last")))
        sizes = sizes.groupBy("c").agg(F.max("last").alias("last"))
    zero = F.lit(0).cast("long")
    roots = sizes.select("c", zero.alias("i"), "last", zero.alias("n"), zero.alias("kx"), zero.alias("ky"), F.expr(_NO_TURNS).alias("path"))
    prefixes = _prefixes(placed)
    members = prefixes[0].unionByName(roots)

    same = [F.first(name).alias(name) for name in ("i", "n", "path")]
    least = [F.count(F.lit(1)).alias("n_convs"), F.min("c").alias("c"), F.max("last").alias("last")]
    nodes = stored(members.groupBy(*_KEY).agg(*same, *least), "conversation-trie")
    # A node is a leaf if no conversation goes on after it.
    figures = {"n_leaves": (F.col("last") == F.col("i")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n")}
    root = nodes.where("i = 0").select(*_KEY, "i", "path")
    higher = [p.groupBy(*_KEY).agg(F.first("i").alias("i"), F.first("path").alias("path")).unionByName(root) for p in prefixes[1:]]
    sums = _subtree_sums([nodes.select(*_KEY, "i", "path", *(c.alias(a) for a, c in figures.items())), *higher], list(figures))

    parent = F.element_at("path", -1)
    children = nodes.where("i > 0").groupBy(parent["kx"].alias("kx"), parent["ky"].alias("ky")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = _parents(nodes, children, nodes.count())
    facts = nodes.select(*_KEY, "c", "i", "n_convs")
    for more in (sums, children, parents, _hashed_ids(members.where("i = last").select(*_KEY, "c"))):
        facts = facts.unionByName(more, allowMissingColumns=True)
    whole = facts.groupBy(*_KEY).agg(*(F.max(name).alias(name) for name in facts.columns if name not in _KEY))
    nothing = hashlib.sha256().hexdigest()
    return whole.select(
        public_id("c").alias("conv_id"), F.col("i").alias("depth"), public_id("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(nothing)).alias("ends_sha256"),
    )
