"""Exit events from the employee change feed, read as a stream.

Feed copies share a ChangeID and are identical, so streaming
``dropDuplicates`` on ChangeID keeps exactly one whichever copy arrives
first; it follows the filter, so its state holds exits only.  Exit events ('update' rows whose Attrition reads 'Yes') go to a
Parquet file sink, which together with the checkpoint records each batch
once, so a restart neither loses nor repeats events.  The monthly counts are
an aggregate over that event log, in the month each change took effect (UTC),
however late it arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from workforce.functions import is_yes
from workforce.sources.tables import stream_reader


def utc_month(col: str, session_tz: str):
    # Render the instant's UTC calendar month whatever the session time zone.
    return F.date_format(F.to_utc_timestamp(F.col(col), session_tz), "yyyy-MM")


def exit_events(feed: DataFrame, session_tz: str) -> DataFrame:
    return feed.filter(
        F.col("Attrition").isNotNull() & (F.lower(F.col("Operation")) == "update") & is_yes("Attrition")
    ).select(
        "ChangeID", "EmployeeID", utc_month("ChangedAt", session_tz).alias("change_month")
    )


def monthly_exits(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("change_month")
        .agg(F.count(F.lit(1)).alias("exit_events"), F.count_distinct("EmployeeID").alias("employees_exited"))
        .orderBy("change_month")
    )


class AttritionEventsStream:
    """Restartable streaming job over change-feed files."""

    def __init__(self, spark: SparkSession, state_dir: str, max_files_per_trigger: int = 100):
        self.spark = spark
        self.events_dir = os.path.join(state_dir, "exit_events")
        self.checkpoint_dir = os.path.join(state_dir, "checkpoint")
        self.max_files_per_trigger = max_files_per_trigger

    def run(self, source_path: str) -> None:
        tz = self.spark.conf.get("spark.sql.session.timeZone")
        feed = stream_reader(self.spark, "employee_updates", source_path, self.max_files_per_trigger)
        query = (
            exit_events(feed, tz).dropDuplicates(["ChangeID"]).writeStream.format("parquet")
            .option("path", self.events_dir)
            .option("checkpointLocation", self.checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def events(self) -> DataFrame:
        return self.spark.read.parquet(self.events_dir)

    def monthly(self) -> DataFrame:
        return monthly_exits(self.events())


ATTRITION_EVENTS_STREAM_SQL = """
WITH f AS (SELECT DISTINCT ON (ChangeID) * FROM employee_updates)
SELECT strftime(ChangedAt AT TIME ZONE 'UTC', '%Y-%m') AS change_month, COUNT(*) AS exit_events,
       COUNT(DISTINCT EmployeeID) AS employees_exited
FROM f WHERE lower(Operation) = 'update' AND lower(trim(Attrition, ' \t\r\n')) = 'yes'
GROUP BY 1 ORDER BY 1
"""
