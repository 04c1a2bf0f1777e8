"""Attendance summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import attendance as ops
from workforce.operators import before_exit
from workforce.sources import read_table, read_tables


def attendance_by_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly leaves, late marks and home days, leavers against stayers."""
    return ops.attendance_by_attrition(
        read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "attendance")
    )


def attendance_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide attendance per month of 2025."""
    return ops.attendance_monthly_trend(read_table(spark, tables_dir, "attendance"))


def late_attendance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of attendance rows per month that arrived more than 45 days after the month ended."""
    return ops.late_attendance_share(read_table(spark, tables_dir, "attendance"))


def attendance_before_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance in the months before people leave, against colleagues who stay."""
    tables = read_tables(spark, tables_dir, ("employees", "employee_updates", "attendance"))
    return before_exit.attendance_before_exit(*tables.values())
