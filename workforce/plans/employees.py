"""Jobs with a row per employee: versions over time, a profile of their records and an anonymous extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import activity, anonymity, history
from workforce.sources import HR_TABLES, read_table, read_tables, shared_dir


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each employee's changeable values with the time it was valid."""
    return history.employee_history(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))


def employee_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, attendance shares and pay growth of every employee in one row."""
    tables = read_tables(spark, tables_dir, HR_TABLES)
    return activity.employee_activity_profile(*(tables[name] for name in HR_TABLES))


def anonymous_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employee rows for a public dashboard, each like at least four others.

    The extract and the number of employees withheld from it are written to ``out_dir`` (a fresh folder under the
    shared checkpoint root by default).
    """
    folder = out_dir or shared_dir(spark, "reports", "anonymous_extract", unique=True)
    return anonymity.anonymous_extract(read_table(spark, tables_dir, "employees"), folder)
