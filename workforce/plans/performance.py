"""Review jobs over employees and performance reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import performance as ops
from workforce.sources import read_table


def rating_below_own_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2026 reviews rated below the employee's own mean rating."""
    return ops.rating_below_own_average(
        read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "performance_reviews")
    )


def top_feedback_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten department and role pairs with the best manager feedback."""
    return ops.top_feedback_roles(
        read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "performance_reviews")
    )


def largest_rating_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest changes in rating from the previous review."""
    return ops.largest_rating_drops(read_table(spark, tables_dir, "performance_reviews"))
