"""The role catalogue against the employee table: pay against base and roles outside the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.functions import round_ratio


def pay_against_role_base(employees: DataFrame, job_roles: DataFrame) -> DataFrame:
    """Per catalogued role: headcount, mean monthly income and its ratio to the monthly base pay.

    ``income_to_base_pct`` = 100 x mean income / (AnnualBasePay / 12), rounded
    half away from zero to 1 place from the exact fraction; roles nobody holds
    show headcount 0 and NULL means.  Employees are aggregated per (Department,
    JobRole) before meeting the 29-row catalogue.
    """
    per_role = employees.groupBy("Department", "JobRole").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(F.col("MonthlyIncome").cast("long")).alias("_sum"),
        F.count("MonthlyIncome").alias("_n"),
    )
    joined = job_roles.join(per_role, ["Department", "JobRole"], "left")
    return joined.select(
        "Department",
        "JobRole",
        "RoleLevel",
        F.coalesce(F.col("headcount"), F.lit(0)).cast("long").alias("headcount"),
        round_ratio("_sum", "_n", 0).alias("avg_monthly_income"),
        (F.col("AnnualBasePay") / 12.0).alias("monthly_base_pay"),
        round_ratio(F.col("_sum") * 12, F.col("_n") * F.col("AnnualBasePay"), 1, scale=100).alias("income_to_base_pct"),
    ).orderBy("Department", "RoleLevel")


PAY_AGAINST_ROLE_BASE_SQL = """
WITH p AS (SELECT Department, JobRole, COUNT(*) AS headcount, SUM(CAST(MonthlyIncome AS BIGINT)) AS s,
                  COUNT(MonthlyIncome) AS n
           FROM employees GROUP BY Department, JobRole)
SELECT r.Department, r.JobRole, r.RoleLevel, COALESCE(p.headcount, 0) AS headcount,
       CASE WHEN p.n > 0 THEN CAST((2 * p.s + p.n) // (2 * p.n) AS DOUBLE) END AS avg_monthly_income,
       r.AnnualBasePay / 12.0 AS monthly_base_pay,
       CASE WHEN p.n > 0 THEN
         CAST((2 * 1000 * 12 * p.s + p.n * r.AnnualBasePay) // (2 * p.n * r.AnnualBasePay) AS DOUBLE) / 10
       END AS income_to_base_pct
FROM job_roles r LEFT JOIN p ON p.Department = r.Department AND p.JobRole = r.JobRole
ORDER BY r.Department, r.RoleLevel
"""


def uncatalogued_roles(employees: DataFrame, job_roles: DataFrame) -> DataFrame:
    """Per department: employee rows whose (Department, JobRole) is not in the catalogue.

    NULL roles or departments count as uncatalogued.  A left anti join against
    the catalogue, then a count per department and role.
    """
    outside = employees.join(job_roles.select("Department", "JobRole"), ["Department", "JobRole"], "left_anti")
    return (
        outside.groupBy("Department", "JobRole")
        .agg(F.count(F.lit(1)).alias("employees"))
        .orderBy(F.desc("employees"), F.asc_nulls_first("Department"), F.asc_nulls_first("JobRole"))
    )


UNCATALOGUED_ROLES_SQL = """
SELECT e.Department, e.JobRole, COUNT(*) AS employees
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM job_roles r WHERE r.Department = e.Department AND r.JobRole = e.JobRole)
GROUP BY e.Department, e.JobRole
ORDER BY employees DESC, e.Department NULLS FIRST, e.JobRole NULLS FIRST
"""
