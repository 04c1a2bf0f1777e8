"""Incremental merge of the employee change feed into a stored employee table.

The table is a set of Parquet partitions: the snapshot, then one small partition for each
batch of changes with the new rows of the employees that it touched.  Reading
takes the newest row of each employee.  A merge thus writes what has changed and
leaves all other files alone; :meth:`EmployeeTable.compact` folds the batches into
one new snapshot now and then.  Deleted employees stay as tombstone rows, hidden on
read, so a later change for them is recognised.  Every changeable column carries
the version it was set from, so applying a batch again after a crash changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.operators.changes import latest_changes, merge_changes, with_versions
from workforce.operators.joins import small_side

BATCH = "_batch"


class EmployeeTable:
    """A stored, versioned employee table that change-feed batches are merged into."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.data_dir = os.path.join(table_dir, "data")
        self.progress_dir = os.path.join(table_dir, "progress")

    def initialize(self, employees: DataFrame) -> None:
        """Write the snapshot as the starting table and reset progress."""
        rows = with_versions(employees).withColumns({"_deleted": F.lit(False), BATCH: F.lit(0)})
        rows.write.mode("overwrite").partitionBy(BATCH).parquet(self.data_dir)
        self._save_progress(0, None, 0, mode="overwrite")

    def _save_progress(self, batch: int, last_change_id, ignored: int, mode: str = "append") -> None:
        row = [(batch, last_change_id, ignored)]
        fields = "batch int, last_change_id bigint, ignored_changes bigint"
        self.spark.createDataFrame(row, fields).coalesce(1).write.mode(mode).parquet(self.progress_dir)

    def _last(self):
        return self.spark.read.parquet(self.progress_dir).orderBy(F.desc("batch")).first()

    def progress(self) -> tuple[int | None, int]:
        """(highest applied ChangeID, changes ignored so far because their employee was never in the table)."""
        row = self._last()
        return row["last_change_id"], row["ignored_changes"]

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.data_dir).filter(F.col(BATCH) <= self._last()["batch"])

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The newest row of each employee, tombstones included.

        Only employees with changes are reduced; the rest of the snapshot is read as it is.
        """
        changed = small_side(rows.filter(F.col(BATCH) > 0).select("EmployeeID").distinct())
        row = F.struct(*(c for c in rows.columns if c not in ("EmployeeID", BATCH)))
        newest = rows.join(changed, "EmployeeID", "left_semi").groupBy("EmployeeID").agg(F.max_by(row, BATCH).alias("r"))
        columns = [c for c in rows.columns if c != BATCH]
        untouched = rows.filter(F.col(BATCH) == 0).join(changed, "EmployeeID", "left_anti")
        return untouched.select(columns).unionByName(newest.select("EmployeeID", "r.*"))

    def table(self, with_version_columns: bool = False) -> DataFrame:
        df = self._newest(self._stored()).filter(~F.col("_deleted"))
        return df.select(*(c for c in df.columns if c != "_deleted" and (with_version_columns or not c.startswith("_v_"))))

    def merge(self, feed_batch: DataFrame) -> None:
        """Merge one batch of feed rows by writing the new rows of the employees that it changes."""
        state = self._last()
        touched = small_side(feed_batch.select("EmployeeID").distinct())
        scope = self._newest(self._stored().join(touched, "EmployeeID", "left_semi")).checkpoint()
        changes = latest_changes(feed_batch, scope.filter(~F.col("_deleted")).select("EmployeeID"))
        merged = merge_changes(scope.join(changes.select("EmployeeID"), "EmployeeID", "left_semi"), changes, keep_tombstones=True)
        # An employee deleted earlier is known, so its changes are not counted, however the feed is cut.
        unknown = feed_batch.join(scope.select("EmployeeID"), "EmployeeID", "left_anti").select("ChangeID").distinct().count()
        last = feed_batch.agg(F.max("ChangeID")).first()[0]
        if last is None:
            return
        (merged.withColumn(BATCH, F.lit(state["batch"] + 1)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.data_dir))
        last = max(last, state["last_change_id"] or last)
        self._save_progress(state["batch"] + 1, last, state["ignored_changes"] + unknown)

    def compact(self, table_dir: str) -> EmployeeTable:
        """Write the newest rows as the snapshot of a new table in ``table_dir``, with the progress made so far."""
        state, fresh = self._last(), EmployeeTable(self.spark, table_dir)
        self._newest(self._stored()).withColumn(BATCH, F.lit(0)).write.partitionBy(BATCH).parquet(fresh.data_dir)
        fresh._save_progress(0, state["last_change_id"], state["ignored_changes"], mode="overwrite")
        return fresh

    def apply_feed(self, updates: DataFrame, batch_size: int | None = None) -> None:
        """Merge every feed row above the recorded ChangeID.

        With ``batch_size`` the rows are merged in ChangeID ranges of that width,
        in order, recording progress after each; without it, in one batch.
        """
        last, _ = self.progress()
        pending = updates if last is None else updates.filter(F.col("ChangeID") > F.lit(last))
        if batch_size is None:
            self.merge(pending)
            return
        lo, end = pending.agg(F.min("ChangeID"), F.max("ChangeID")).first()
        while lo is not None and lo <= end:
            self.merge(pending.filter((F.col("ChangeID") >= lo) & (F.col("ChangeID") < lo + batch_size)))
            lo += batch_size
