"""Headcount: by education, hires over time, shares per category, and who stays how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import is_yes, round_ratio


def tenure_by_education(employees: DataFrame) -> DataFrame:
    """Headcount and mean tenure (1 place, half away from zero) per education level."""
    return (
        employees.groupBy("Education")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.sum("TenureYears").alias("_sum"),
            F.count("TenureYears").alias("_n"),
        )
        .select("Education", "headcount", round_ratio("_sum", "_n", 1).alias("avg_tenure_years"))
        .orderBy(F.desc_nulls_last("avg_tenure_years"), F.asc_nulls_first("Education"))
    )


TENURE_BY_EDUCATION_SQL = """
SELECT Education, COUNT(*) AS headcount,
       CASE WHEN COUNT(TenureYears) > 0 THEN
         CAST(sign(SUM(TenureYears)) * ((2 * 10 * abs(SUM(TenureYears)) + COUNT(TenureYears)) // (2 * COUNT(TenureYears))) AS DOUBLE) / 10
       END AS avg_tenure_years
FROM employees
GROUP BY Education
ORDER BY avg_tenure_years DESC
"""


def cumulative_hires(employees: DataFrame) -> DataFrame:
    """Hires per calendar month of hire date and their running total.

    The running total counts every row ever hired and subtracts no exits.
    Rows with no hire date form one NULL month that sorts first.  The running
    sum is a window over one row per month, so its single partition stays small.
    """
    monthly = employees.groupBy(F.date_format("HireDate", "yyyy-MM").alias("hire_month")).agg(
        F.count(F.lit(1)).alias("hires")
    )
    running = Window.orderBy(F.asc_nulls_first("hire_month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_headcount", F.sum("hires").over(running).cast("long")).orderBy(
        F.asc_nulls_first("hire_month")
    )


CUMULATIVE_HIRES_SQL = """
WITH m AS (SELECT strftime(HireDate, '%Y-%m') AS hire_month, COUNT(*) AS hires FROM employees GROUP BY 1)
SELECT hire_month, hires,
       CAST(SUM(hires) OVER (ORDER BY hire_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_headcount
FROM m ORDER BY hire_month NULLS FIRST
"""


def headcount_share(df: DataFrame, by: str = "Department") -> DataFrame:
    """Rows and share of all rows per value of ``by`` (the data behind a pie chart)."""
    everyone = Window.partitionBy()
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("headcount"))
        .withColumn("share", F.col("headcount") / F.sum("headcount").over(everyone))
        .orderBy(F.desc("headcount"), F.asc_nulls_first(by))
    )


HEADCOUNT_SHARE_SQL = """
SELECT Department, COUNT(*) AS headcount, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM employees GROUP BY Department
"""


def retention_by_tenure(employees: DataFrame) -> DataFrame:
    """Share of a department's staff still there after each year of tenure, by the Kaplan-Meier estimate.

    Leavers count as leaving at their tenure.  Everyone else counts for as long as they have been employed so far, so that
    recent joiners don't make a department look worse.  Employees without a tenure are left out.
    """
    tenures = employees.where("TenureYears IS NOT NULL").groupBy("Department", "TenureYears").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_yes("Attrition")).alias("leavers")
    )
    # One row per department and year of tenure, however many employees there are.
    by_tenure = Window.partitionBy("Department").orderBy("TenureYears")
    at_risk = F.sum("_n").over(by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = tenures.withColumn("at_risk", at_risk).withColumn("_stayed", (F.col("at_risk") - F.col("leavers")) / F.col("at_risk"))
    retained = F.product("_stayed").over(by_tenure.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("Department", "TenureYears", "at_risk", "leavers", retained.alias("retained_share"))


RETENTION_BY_TENURE_SQL = """
WITH t AS (SELECT Department, TenureYears, COUNT(*) AS n, COUNT(*) FILTER (WHERE lower(trim(Attrition, ' \t\r\n')) = 'yes') AS leavers
           FROM employees WHERE TenureYears IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY Department ORDER BY TenureYears DESC) AS BIGINT) AS at_risk FROM t)
SELECT Department, TenureYears, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY Department ORDER BY TenureYears) AS retained_share
FROM r
"""
