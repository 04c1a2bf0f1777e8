"""Headcount jobs over the employee snapshot and its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import headcount as ops
from workforce.operators import movements
from workforce.operators.history import employee_history
from workforce.sources import read_table


def tenure_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and mean tenure per education level."""
    return ops.tenure_by_education(read_table(spark, tables_dir, "employees"))


def cumulative_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hires per month of hire date and their running total."""
    return ops.cumulative_hires(read_table(spark, tables_dir, "employees"))


def headcount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and share of all employees per department."""
    return ops.headcount_share(read_table(spark, tables_dir, "employees"))


def retention_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each department's staff still there after each year of tenure."""
    return ops.retention_by_tenure(read_table(spark, tables_dir, "employees"))


def headcount_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly staff account per department for 2025: opening staff, joiners, moves, leavers, closing staff."""
    employees = read_table(spark, tables_dir, "employees")
    return movements.headcount_movements(employees, employee_history(employees, read_table(spark, tables_dir, "employee_updates")))
