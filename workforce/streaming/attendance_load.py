"""Incremental, restartable load of attendance in arrival (``LoadedAt``) order.

New rows are taken in fixed ``LoadedAt`` windows (``window_days`` wide,
counted from the epoch, so batch boundaries never depend on where a run
started or stopped).  For each window, in order:

* rows with no year, no month or a month outside 1..12 go to the quarantine;
* the rest are reduced to the earliest copy per AttendanceID within the
  window, and only ids not already in the target are merged in (an anti join
  on AttendanceID, reading just that column of the target);
* both writes replace the window's own partition, then the window is
  recorded as done.

Because windows are processed in ``LoadedAt`` order, the first copy stored for
an id is its earliest, and the result does not depend on window size or on
where a stop and restart happen.  The last recorded window may still have been
open when it was loaded, so every run begins by redoing it.  A window's rows are
read by two bounds on ``LoadedAt``, so Parquet skips what lies outside.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from workforce.sources.schemas import ATTENDANCE
from workforce.sources.tables import path_exists

_DAY_MICROS = 86_400_000_000
COLUMNS = tuple(ATTENDANCE.fieldNames())


class IncrementalAttendanceLoad:
    def __init__(self, spark: SparkSession, target_dir: str, window_days: int = 7):
        self.spark = spark
        self.window_micros = window_days * _DAY_MICROS
        self.table_dir = os.path.join(target_dir, "attendance")
        self.quarantine_dir = os.path.join(target_dir, "quarantine")
        self.progress_dir = os.path.join(target_dir, "progress")

    def _window_of(self):
        return F.floor(F.unix_micros(F.col("LoadedAt")) / F.lit(self.window_micros)).cast("long")

    def last_window(self) -> int | None:
        """The last window recorded as loaded, or None before the first one."""
        if not path_exists(self.spark, self.progress_dir):
            return None
        return self.spark.read.parquet(self.progress_dir).agg(F.max("window")).first()[0]

    def _existing_ids(self, before_window: int) -> DataFrame | None:
        if self.last_window() is None:
            return None
        target = self._stored(self.table_dir)
        return target.filter(F.col("window") < before_window).select("AttendanceID")

    def _load_window(self, rows: DataFrame, window: int) -> None:
        valid = F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Month").between(1, 12)
        (rows.filter(~valid).withColumn("window", F.lit(window))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window")
         .parquet(self.quarantine_dir))
        row = F.struct(*[F.col(c) for c in COLUMNS if c != "AttendanceID"])
        earliest = (
            rows.filter(valid)
            .groupBy("AttendanceID")
            .agg(F.min_by(row, F.col("LoadedAt")).alias("r"))
            .select("AttendanceID", "r.*")
        )
        existing = self._existing_ids(window)
        new_rows = earliest if existing is None else earliest.join(existing, "AttendanceID", "left_anti")
        (new_rows.select(*COLUMNS).withColumn("window", F.lit(window))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window")
         .parquet(self.table_dir))
        self.spark.createDataFrame([(window,)], "window long").write.mode("append").parquet(self.progress_dir)

    def run(self, source: DataFrame, max_windows: int | None = None) -> int:
        """Load every pending window of ``source`` in order; return the number of windows loaded.

        ``max_windows`` stops early, as an interrupted run would.
        """
        done = self.last_window()
        pending = source if done is None else source.filter(F.col("LoadedAt") >= self._start_of(done))
        # One small row per window that has data: the batch schedule.
        windows = [r[0] for r in pending.select(self._window_of().alias("w")).distinct().orderBy("w").collect()]
        if max_windows is not None:
            windows = windows[:max_windows]
        for w in windows:
            self._load_window(source.filter(self._within(w)), w)
        return len(windows)

    def _start_of(self, window: int):
        return F.timestamp_micros(F.lit(window * self.window_micros))

    def _within(self, window: int):
        return (F.col("LoadedAt") >= self._start_of(window)) & (F.col("LoadedAt") < self._start_of(window + 1))

    def _stored(self, folder: str) -> DataFrame:
        """A stored table, without rows where nothing has been written yet."""
        fields = StructType([*ATTENDANCE.fields, StructField("window", LongType())])
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(folder)

    def table(self) -> DataFrame:
        return self._stored(self.table_dir).select(*COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._stored(self.quarantine_dir).select(*COLUMNS)


INCREMENTAL_ATTENDANCE_LOAD_SQL = """
SELECT AttendanceID, EmployeeID, Month, Year, LeavesTaken, LateMarks, WFHDays, WorkingDays, LoadedAt
FROM attendance
WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12
QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1
"""
