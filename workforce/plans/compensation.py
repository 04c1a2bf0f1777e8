"""Pay jobs over employees and salary history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.ml import pay_gap
from workforce.operators import compensation as ops
from workforce.sources import read_table


def income_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly income and headcount per job role."""
    return ops.income_by_role(read_table(spark, tables_dir, "employees"))


def above_department_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid above their department's mean income."""
    return ops.above_department_income(read_table(spark, tables_dir, "employees"))


def stagnant_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty employees with the least salary growth below ten percent."""
    return ops.stagnant_salaries(read_table(spark, tables_dir, "salary_history"))


def income_rank_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income rank and quartile of every employee within the department."""
    return ops.income_rank_quartile(read_table(spark, tables_dir, "employees"))


def top_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-paid employees per department."""
    return ops.top_earners(read_table(spark, tables_dir, "employees"))


def compensation_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of monthly income per department."""
    return ops.compensation_distribution(read_table(spark, tables_dir, "employees"))


def approx_compensation_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate income quartiles per department in one pass."""
    return ops.approx_compensation_quartiles(read_table(spark, tables_dir, "employees"))


def salary_raise_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises between consecutive salary changes per department."""
    return ops.salary_raise_by_department(
        read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "salary_history")
    )


def adjusted_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay gap between genders, before and after allowing for department, role and tenure."""
    return pay_gap.adjusted_pay_gap(read_table(spark, tables_dir, "employees"))
