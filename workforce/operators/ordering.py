"""Exact row positions under a total order, without one task per group.

``Window.partitionBy(g).orderBy(...)`` sorts each group inside a single task,
so a department or class holding a third of all rows becomes one straggler
(and an unpartitioned window puts every row in one task).  ``with_position``
numbers rows instead by range-partitioning on (group, order) across the whole
cluster, sorting inside each range, and adding to each row the number of rows
of its group that fell into earlier ranges.  The only extra data is one row per
(range, group) pair, so the plan holds however large or skewed a group is.

The order must be total (end it with a unique key) for positions to repeat
across runs.  The ranged rows are checkpointed (eagerly) so that every use
sees one fixed ranging; this needs ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_LOCAL_BITS = 33


def with_position(
    df: DataFrame,
    order_by: list[Column],
    partition_by: list[str] = (),
    name: str = "position",
    size_name: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``partition_by`` group.

    ``order_by`` holds sort expressions (``F.desc_nulls_last("x")`` and the like)
    that end with a unique key.  With ``size_name`` the group's row count is
    added too.  The rows are materialised, so pass only the columns needed
    afterwards.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_keys = [F.asc_nulls_first(g) for g in groups] + list(order_by)
    ranged = (
        df.repartitionByRange(parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
        # Range bounds are sampled per exchange, so two reads of an unmaterialised
        # ranging could disagree.  A reliable checkpoint in the shared checkpoint
        # folder fixes one ranging for both the span counts and the rows, and a
        # lost executor re-reads it instead of re-ranging.
        .checkpoint(eager=True)
    )
    # One row per (range, group): where the group starts in the range and how many rows it has there.
    spans = ranged.groupBy("_pid", *groups).agg(
        F.min("_local").alias("_start"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("_pid")
    spans = spans.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if size_name:
        spans = spans.withColumn("_grp_size", F.sum("_cnt").over(Window.partitionBy(*[F.col(g) for g in groups])))
    renamed = spans.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(g).alias(f"_s_{i}") for i, g in enumerate(groups)],
        "_start",
        "_offset",
        *(["_grp_size"] if size_name else []),
    )
    cond = [ranged["_pid"] == renamed["_s_pid"]] + [
        ranged[g].eqNullSafe(renamed[f"_s_{i}"]) for i, g in enumerate(groups)
    ]
    out = ranged.join(renamed, on=cond, how="inner").withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_start") + F.lit(1)).cast("long")
    )
    if size_name:
        out = out.withColumn(size_name, F.col("_grp_size").cast("long"))
    drop = ["_mid", "_pid", "_local", "_s_pid", "_start", "_offset", "_grp_size"] + [
        f"_s_{i}" for i in range(len(groups))
    ]
    return out.drop(*[c for c in drop if c in out.columns])


def ntile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position in a group of ``size`` rows.

    Tiles differ in size by at most one and the larger tiles come first, as
    SQL's NTILE numbers them.
    """
    base = F.call_function("div", size, F.lit(tiles))
    rem = F.pmod(size, F.lit(tiles))
    big_rows = rem * (base + 1)
    in_big = F.call_function("div", position - 1, base + 1) + 1
    in_small = rem + F.call_function("div", position - big_rows - 1, F.greatest(base, F.lit(1))) + 1
    return F.when(position <= big_rows, in_big).otherwise(in_small).cast("int")


def running_total(
    df: DataFrame,
    order_by: list[Column],
    value_cols: list[str],
    prefix: str = "_before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over all rows strictly before each row in ``order_by``.

    An exact global prefix sum without an unpartitioned window: rows are
    range-partitioned and sorted, each range sums its own rows, the range
    totals (one row per range, a bounded table) give each range its offset,
    and a window inside each range adds the rest.  The order must be total.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"),
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_w_{v}") for v in value_cols]
    )
    # One offset row per range: the broadcast is bounded by the number of ranges.
    out = out.join(F.broadcast(offsets), out["_pid"] == offsets["_o_pid"])
    out = out.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{v}") + F.col(f"_w_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )
    return out
