"""Attendance read as a stream and totalled per employee and month, late rows held apart.

Each micro-batch's rows are appended as they are to a partition named by the
batch id, replaced on replay, so the stored log is exactly-once together with
the stream's checkpoint and the stream needs no state.  The totals and late-row
tables are built from the copy of each AttendanceID with the earliest
``LoadedAt``, so a re-delivered row counts once and its earliest arrival decides
whether it was late, whatever the file order or batching.

A row is late when ``LoadedAt`` is more than ``late_after_days`` days after
the first instant (UTC) of the month following its (Year, Month); rows with
no year or a month outside 1..12 are late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.functions.arrival import late_flag
from workforce.sources.schemas import ATTENDANCE
from workforce.sources.tables import path_exists, stream_reader

MEASURES = ("LeavesTaken", "LateMarks", "WFHDays")


def monthly_totals(earliest: DataFrame, late_after_days: int = 45) -> tuple[DataFrame, DataFrame]:
    """(totals, late rows) from one row per AttendanceID."""
    flagged = earliest.withColumn("_late", late_flag(late_after_days))
    on_time = ~F.col("_late")
    totals = flagged.groupBy("EmployeeID", "Year", "Month").agg(
        F.count_if(on_time).cast("long").alias("on_time_rows"),
        *[F.coalesce(F.sum(F.when(on_time, F.col(m))), F.lit(0)).cast("long").alias(n)
          for m, n in zip(MEASURES, ("leaves_taken", "late_marks", "wfh_days"))],
        F.count_if(F.col("_late")).cast("long").alias("late_rows"),
    )
    late = flagged.filter(F.col("_late")).drop("_late")
    return totals, late


class AttendanceMonthlyTotals:
    """Restartable streaming job over attendance files."""

    def __init__(self, spark: SparkSession, state_dir: str, late_after_days: int = 45, max_files_per_trigger: int = 100):
        self.spark = spark
        self.state_dir = state_dir
        self.late_after_days = late_after_days
        self.max_files_per_trigger = max_files_per_trigger
        self.log_dir = os.path.join(state_dir, "arrived_rows")
        self.totals_dir = os.path.join(state_dir, "totals")
        self.late_dir = os.path.join(state_dir, "late_rows")
        self.checkpoint_dir = os.path.join(state_dir, "checkpoint")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.log_dir))

    def run(self, source_path: str) -> None:
        """Process every file available at ``source_path`` and stop; a rerun resumes from the checkpoint.

        ``source_path`` is a folder of attendance files or a single attendance file.
        """
        stream = stream_reader(self.spark, "attendance", source_path, self.max_files_per_trigger)
        query = (
            stream.writeStream
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.publish()

    def earliest(self) -> DataFrame:
        """The earliest copy of every row that has arrived."""
        if not path_exists(self.spark, self.log_dir):
            return self.spark.createDataFrame([], ATTENDANCE)
        arrived = self.spark.read.schema(ATTENDANCE).parquet(self.log_dir)
        row = F.struct(*[F.col(c) for c in ATTENDANCE.fieldNames() if c != "AttendanceID"])
        return arrived.groupBy("AttendanceID").agg(F.min_by(row, F.col("LoadedAt")).alias("row")).select("AttendanceID", "row.*")

    def publish(self) -> None:
        """Rewrite the totals table and the late-row table from the current earliest copies."""
        totals, late = monthly_totals(self.earliest(), self.late_after_days)
        totals.write.mode("overwrite").parquet(self.totals_dir)
        late.write.mode("overwrite").parquet(self.late_dir)

    def totals(self) -> DataFrame:
        return self.spark.read.parquet(self.totals_dir)

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.late_dir)


ATTENDANCE_STREAM_MONTHLY_TOTALS_SQL = """
WITH e AS (SELECT * FROM attendance QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1),
f AS (SELECT *, CASE WHEN Year IS NULL OR Month IS NULL OR Month NOT BETWEEN 1 AND 12 THEN TRUE
                     ELSE epoch_us(LoadedAt) > (epoch(make_date(Year, Month, 1) + INTERVAL 1 MONTH) + 45 * 86400) * 1000000
                END AS late
      FROM e)
SELECT EmployeeID, Year, Month,
       COUNT(*) FILTER (WHERE NOT late) AS on_time_rows,
       COALESCE(SUM(LeavesTaken) FILTER (WHERE NOT late), 0) AS leaves_taken,
       COALESCE(SUM(LateMarks) FILTER (WHERE NOT late), 0) AS late_marks,
       COALESCE(SUM(WFHDays) FILTER (WHERE NOT late), 0) AS wfh_days,
       COUNT(*) FILTER (WHERE late) AS late_rows
FROM f GROUP BY EmployeeID, Year, Month
"""
