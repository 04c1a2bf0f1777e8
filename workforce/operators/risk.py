"""Current staff at risk: overworked employees, rule-based risk points and risk bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from workforce.functions import is_no, is_yes
from workforce.functions.risk import risk_band, risk_points, rule_category, rule_category_rank


def overworked_employees(employees: DataFrame) -> DataFrame:
    """Current staff who work overtime and report the worst work-life balance (1)."""
    return (
        # The NULL checks are implied by the flag tests; stated plainly they reach the Parquet scan.
        employees.filter(F.col("Attrition").isNotNull() & F.col("OverTime").isNotNull())
        .filter(is_no("Attrition") & is_yes("OverTime") & (F.col("WorkLifeBalance") == 1))
        .select("EmployeeID", "Department", "JobRole", "MonthlyIncome", "WorkLifeBalance", "OverTime")
        .orderBy(F.asc_nulls_first("Department"), "EmployeeID")
    )


OVERWORKED_EMPLOYEES_SQL = """
SELECT EmployeeID, Department, JobRole, MonthlyIncome, WorkLifeBalance, OverTime
FROM employees
WHERE lower(trim(Attrition, ' \t\r\n')) = 'no' AND lower(trim(OverTime, ' \t\r\n')) = 'yes' AND WorkLifeBalance = 1
ORDER BY Department
"""


def rule_based_risk(employees: DataFrame) -> DataFrame:
    """Risk points (0..5) and category for every current employee, highest first.

    4 or more points is 'High Risk', 2 or more 'Medium Risk', else 'Low Risk'.
    """
    return (
        employees.filter(F.col("Attrition").isNotNull() & is_no("Attrition"))
        .select("EmployeeID", "Department", "JobRole", "MonthlyIncome", risk_points().alias("risk_score"))
        .withColumn("risk_category", rule_category(F.col("risk_score")))
        .orderBy(F.desc("risk_score"), "EmployeeID")
    )


def risk_rises(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Changes that lifted a current employee into a higher risk category, with points and category before and after.

    ``history`` holds the versions of :func:`workforce.operators.history.employee_history`; what it doesn't follow
    comes from ``employees``.  Someone who had left before the change, or has by then, raises no alert.
    """
    fixed = employees.select("EmployeeID", "WorkLifeBalance", "DistanceFromHomeKM")
    scored = history.where(is_no("Attrition")).join(fixed, "EmployeeID").withColumn("score", risk_points())
    scored = scored.withColumn("category", rule_category(F.col("score")))
    # Joined by version too, so an employee with very many versions spreads over all tasks.
    before = scored.select("EmployeeID", (F.col("version") + 1).alias("version"), F.col("score").alias("score_before"), F.col("category").alias("category_before"))
    return scored.join(before, ["EmployeeID", "version"]).where(rule_category_rank(F.col("category")) > rule_category_rank(F.col("category_before"))).select(
        "EmployeeID", F.col("valid_from").alias("changed_at"), "Department", "JobRole",
        "score_before", F.col("score").alias("score_after"), "category_before", F.col("category").alias("category_after"),
    )


def risk_bands(scored: DataFrame, score_col: str = "AttritionRiskScore", key: str = "EmployeeID") -> DataFrame:
    """Band scores into 'Low' (0, 0.3], 'Medium' (0.3, 0.6] and 'High' (0.6, 1]; 0 gets NULL."""
    return scored.select(key, score_col, risk_band(F.col(score_col)).alias("RiskCategory"))


def risk_watchlist(scored: DataFrame, score_col: str = "AttritionRiskScore", threshold: float = 0.6,
                   columns=("EmployeeID", "Department", "JobRole", "MonthlyIncome")) -> DataFrame:
    """One row per employee scoring above ``threshold``, highest score first."""
    score: Column = F.col(score_col)
    return (
        scored.filter(score > F.lit(threshold))
        .select(*columns, score_col)
        .orderBy(F.desc(score_col), "EmployeeID")
    )
