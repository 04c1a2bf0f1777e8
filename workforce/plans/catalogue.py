"""Role catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import catalogue as ops
from workforce.sources import read_table


def pay_against_role_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean income of each catalogued role against the role's monthly base pay."""
    return ops.pay_against_role_base(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "job_roles"))


def uncatalogued_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose department and role pair is missing from the role catalogue."""
    return ops.uncatalogued_roles(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "job_roles"))
