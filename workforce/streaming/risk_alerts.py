"""Alerts when a change lifts a current employee into a higher flight-risk category, from the change feed read as a stream.

A change can arrive long after it took effect and alter what earlier ones meant.  So each micro-batch is added to a log of
changes, and the employees that it names are followed anew through all of theirs.  Their alerts replace those of earlier
batches, which withdraws the ones that a late change has disproved.

Both the log and the alerts are kept in one folder per batch, which a replay replaces; together with the stream's checkpoint,
a restart neither loses nor repeats a change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.operators.history import employee_history
from workforce.operators.risk import risk_rises
from workforce.sources.schemas import EMPLOYEE_UPDATES
from workforce.sources.tables import path_exists, stream_reader

#: Employees named by a batch have one row without an alert, so that it is known when they were last looked at.
_STORED = """EmployeeID bigint, batch_id bigint, alert struct<
    changed_at timestamp, Department string, JobRole string,
    score_before int, score_after int, category_before string, category_after string>"""


class RiskAlerts:
    """Restartable streaming job over change-feed files; ``employees`` is the snapshot from before the changes."""

    def __init__(self, spark: SparkSession, employees: DataFrame, state_dir: str, max_files_per_trigger: int = 100):
        self.spark = spark
        self.employees = employees
        self.changes_dir = os.path.join(state_dir, "changes")
        self.alerts_dir = os.path.join(state_dir, "alerts")
        self.checkpoint_dir = os.path.join(state_dir, "checkpoint")
        self.max_files_per_trigger = max_files_per_trigger

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(self.changes_dir, folder))
        named = self.spark.read.schema(EMPLOYEE_UPDATES).parquet(os.path.join(self.changes_dir, folder)).select("EmployeeID").distinct()
        changes = self.spark.read.schema(EMPLOYEE_UPDATES).parquet(self.changes_dir).join(named, "EmployeeID", "left_semi")
        people = self.employees.join(named, "EmployeeID", "left_semi")
        rises = risk_rises(people, employee_history(people, changes))
        alerts = rises.select("EmployeeID", F.struct(*(c for c in rises.columns if c != "EmployeeID")).alias("alert"))
        alerts.unionByName(named, allowMissingColumns=True).write.mode("overwrite").parquet(os.path.join(self.alerts_dir, folder))

    def run(self, source_path: str) -> None:
        """Take in every file available at ``source_path`` and stop; a rerun goes on from there."""
        feed = stream_reader(self.spark, "employee_updates", source_path, self.max_files_per_trigger)
        query = (
            feed.writeStream.option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._take_in).trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """The alerts that hold after all changes so far."""
        if path_exists(self.spark, self.alerts_dir):
            stored = self.spark.read.schema(_STORED).parquet(self.alerts_dir)
        else:
            stored = self.spark.createDataFrame([], _STORED)
        last = stored.where("alert IS NULL").groupBy("EmployeeID").agg(F.max("batch_id").alias("batch_id"))
        return stored.where("alert IS NOT NULL").join(last, ["EmployeeID", "batch_id"]).select("EmployeeID", "alert.*")
