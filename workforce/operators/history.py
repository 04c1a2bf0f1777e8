"""The history of every employee, from the snapshot and the feed of changes to it.

Rows are put in order over the whole cluster, by employee and time, and cut into ranges.  An employee's state at the start
of a range is what the earlier ranges know of it last, so one with very many changes spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.operators.changes import CHANGEABLE

#: Carried along with the values: whether the employee is in the snapshot, and when they were deleted.
_STATE = (*CHANGEABLE, "_known", "_end")
_RANGE = ["_range", "EmployeeID"]


def _events(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """The snapshot's rows without a time, and one row per employee and moment of change, with NULL for what stays."""
    update, delete = (F.lower("Operation") == name for name in ("update", "delete"))
    latest = (F.max(F.when(update & F.col(c).isNotNull(), F.struct("ChangeID", F.col(c).alias("value")))).alias(c) for c in CHANGEABLE)
    moments = updates.groupBy("EmployeeID", "ChangedAt").agg(*latest, F.max(delete).alias("_delete"))
    changes = moments.select(
        "EmployeeID", "ChangedAt", *(F.col(c)["value"].alias(c) for c in CHANGEABLE),
        F.lit(None).cast("boolean").alias("_known"), F.when(F.col("_delete"), F.col("ChangedAt")).alias("_end"),
    )
    never = F.lit(None).cast("timestamp")
    return employees.select("EmployeeID", never.alias("ChangedAt"), *CHANGEABLE, F.lit(True).alias("_known"), never.alias("_end")).unionByName(changes)


def employee_history(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each employee's changeable values, with the time from ``valid_from`` to ``valid_to``.

    Version 1 holds the snapshot's values, valid since ever.  Changes apply in order of ChangedAt, then ChangeID, whatever
    order they arrive in; those of one moment take effect together, and one that leaves all values as they were
    starts no version.  An employee's first deletion ends their last version, and later changes are ignored, as
    are those of employees that the snapshot doesn't have.  Versions still valid have no ``valid_to``.
    """
    order = [F.asc("EmployeeID"), F.asc_nulls_first("ChangedAt")]
    width = int(employees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _events(employees, updates).repartitionByRange(width, *order).sortWithinPartitions(*order)
    # Kept, as the bounds of the ranges are sampled anew in each run.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()

    # One row per range and employee: no employee has more rows than there are ranges.
    known = ranged.groupBy(*_RANGE).agg(*(F.max(F.when(F.col(c).isNotNull(), F.struct("ChangedAt", F.col(c).alias("value")))).alias(c) for c in _STATE))
    ranges = Window.partitionBy("EmployeeID").orderBy("_range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    carried = known.select(*_RANGE, F.struct(*(F.last(c, ignorenulls=True).over(earlier)["value"].alias(c) for c in _STATE)).alias("_carried"))

    here = Window.partitionBy(*_RANGE).orderBy(F.asc_nulls_first("ChangedAt"))
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*(F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col("_carried")[c]).alias(c) for c in _STATE))
    states = ranged.join(carried, _RANGE).select(*_RANGE, "ChangedAt", "_carried", state.alias("_now"))
    states = states.withColumn("_before", F.coalesce(F.lag("_now").over(here), F.col("_carried"))).where("_now._known AND _before._end IS NULL")
    values = lambda name: F.struct(*(F.col(name)[c].alias(c) for c in CHANGEABLE))
    # A deletion is kept for now, as it ends the version before it.
    starts = F.col("ChangedAt").isNull() | F.col("_now._end").isNotNull() | ~values("_now").eqNullSafe(values("_before"))
    steps = states.where(starts).select(*_RANGE, "ChangedAt", "_now.*").checkpoint()

    counts = steps.groupBy(*_RANGE).agg(F.count(F.lit(1)).alias("_n"), F.min("ChangedAt").alias("_first"))
    counts = counts.select(*_RANGE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"), F.lead("_first").over(ranges).alias("_next"))
    versions = steps.join(counts, _RANGE).select(
        "EmployeeID", (F.row_number().over(here) + F.col("_earlier")).cast("int").alias("version"), F.col("ChangedAt").alias("valid_from"),
        F.coalesce(F.lead("ChangedAt").over(here), F.col("_next")).alias("valid_to"), *CHANGEABLE, "_end",
    )
    return versions.where("_end IS NULL").drop("_end")
