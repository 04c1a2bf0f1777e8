"""Rule-based risk jobs over current staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import risk as ops
from workforce.sources import read_table


def overworked_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current staff with overtime and the worst work-life balance."""
    return ops.overworked_employees(read_table(spark, tables_dir, "employees"))


def rule_based_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based flight-risk points and category for current staff."""
    return ops.rule_based_risk(read_table(spark, tables_dir, "employees"))
