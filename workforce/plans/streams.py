"""Streaming and incremental jobs, each run to completion over the current tables.

State and outputs live in a fresh folder under the shared checkpoint root; a
caller that keeps the folder can rerun the job to pick up new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.sources import read_table, shared_dir
from workforce.sources.tables import table_path
from workforce.streaming.attendance_load import IncrementalAttendanceLoad
from workforce.streaming.attendance_totals import AttendanceMonthlyTotals
from workforce.streaming.attrition_events import AttritionEventsStream
from workforce.streaming.risk_alerts import RiskAlerts


def attendance_stream_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance totals per employee and month from a stream, late rows held apart."""
    job = AttendanceMonthlyTotals(spark, shared_dir(spark, "attendance_totals", unique=True))
    job.run(table_path(tables_dir, "attendance"))
    return job.totals()


def attrition_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly exit events from the change feed, read as a stream."""
    job = AttritionEventsStream(spark, shared_dir(spark, "attrition_events", unique=True))
    job.run(table_path(tables_dir, "employee_updates"))
    return job.monthly()


def incremental_attendance_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance loaded window by window into a de-duplicated table."""
    job = IncrementalAttendanceLoad(spark, shared_dir(spark, "attendance_load", unique=True), window_days=183)
    job.run(read_table(spark, tables_dir, "attendance"))
    return job.table()


def risk_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for current employees whom a change in the feed, read as a stream, lifts into a higher risk category."""
    job = RiskAlerts(spark, read_table(spark, tables_dir, "employees"), shared_dir(spark, "risk_alerts", unique=True))
    job.run(table_path(tables_dir, "employee_updates"))
    return job.alerts()
