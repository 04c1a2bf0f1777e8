"""Table checks and loads: integrity audit, repairs, validated load and the change-feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import quality, repair
from workforce.sources import HR_TABLES, read_table, read_tables, shared_dir
from workforce.sources.load import load_hr_tables as load_tables
from workforce.streaming.employee_merge import EmployeeTable


def audit_table_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, foreign-key and domain violations per table and check, without changing the tables."""
    return quality.audit_table_integrity(read_tables(spark, tables_dir, HR_TABLES))


def load_hr_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four HR tables into a fresh folder under the shared checkpoint root.

    Returns rows read, loaded and quarantined per table; the loaded tables are
    registered as temporary views under their own names.
    """
    target = shared_dir(spark, "hr_tables", unique=True)
    return load_tables(spark, read_tables(spark, tables_dir, HR_TABLES), target)


def clean_hr_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of repaired values; the clean tables go to a fresh folder under the shared checkpoint root."""
    return repair.clean_hr_tables(spark, read_tables(spark, tables_dir, HR_TABLES), shared_dir(spark, "clean_tables", unique=True))


def upsert_employee_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table with the 2025 change feed merged in.

    The snapshot is stored as a versioned table in a fresh folder under the shared
    checkpoint root, and merging the feed adds the rows that it changes.
    """
    employees = read_table(spark, tables_dir, "employees")
    table = EmployeeTable(spark, shared_dir(spark, "employee_table", unique=True))
    table.initialize(employees)
    table.apply_feed(read_table(spark, tables_dir, "employee_updates"))
    return table.table().select(*employees.columns)
