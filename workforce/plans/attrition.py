"""Attrition-rate jobs over the employee snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.ml import drivers
from workforce.operators import attrition as ops
from workforce.sources import read_table


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def attrition_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide headcount, leavers and attrition rate."""
    return ops.attrition_overall(_employees(spark, tables_dir))


def attrition_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per department, worst first."""
    return ops.attrition_by_department(_employees(spark, tables_dir))


def high_attrition_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments whose rounded attrition rate is above 20 percent."""
    return ops.high_attrition_departments(_employees(spark, tables_dir))


def department_vs_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's attrition rate beside the company rate."""
    return ops.department_vs_company(_employees(spark, tables_dir))


def attrition_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition rate per observed overtime and work-life-balance combination."""
    return ops.attrition_by_factors(_employees(spark, tables_dir))


def replacement_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of replacing leavers at six months of income each, per department."""
    return ops.replacement_cost(_employees(spark, tables_dir))


def attrition_by_promotion_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition rate by years since last promotion, in four buckets."""
    return ops.attrition_by_promotion_gap(_employees(spark, tables_dir))


def attrition_by_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure and attrition for high against low training last year."""
    return ops.attrition_by_training(_employees(spark, tables_dir))


def attrition_by_commute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition rate by commute band, split by overtime."""
    return ops.attrition_by_commute(_employees(spark, tables_dir))


def eda_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department attrition rates to one decimal beside the company rate."""
    return ops.eda_snapshot(_employees(spark, tables_dir))


def attrition_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio of leaving for each known risk factor, the others held equal."""
    return drivers.attrition_drivers(read_table(spark, tables_dir, "employees"))
