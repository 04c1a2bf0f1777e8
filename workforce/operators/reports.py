"""Report datasets: table summary and the department summary sheet with its company row."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.functions import indicator, is_yes, round_ratio, round_ratio_half_even

COMPANY_ROW = "Company-wide"


def dataset_summary(tables: dict[str, DataFrame], names=None) -> DataFrame:
    """Row and column counts per table, plus the employees' attrition rate.

    The rate counts ``Attrition`` exactly equal to 'Yes' (no trimming or case
    folding) over all rows, rounded half to even to 1 place.
    """
    names = names or ("employees", "performance_reviews", "attendance", "salary_history")
    parts = []
    for name in names:
        df = tables[name]
        if name == "employees":
            agg = df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col("Attrition") == "Yes").alias("_yes"),
            ).select(
                "row_count",
                round_ratio_half_even("_yes", "row_count", 1, scale=100).alias("attrition_rate_pct"),
            )
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
                "attrition_rate_pct", F.lit(None).cast("double")
            )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                "attrition_rate_pct",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_SUMMARY_SQL = """
SELECT 'employees' AS table_name, COUNT(*) AS row_count, 21 AS column_count,
       CAST(round_even(CAST(1000 * COUNT(*) FILTER (WHERE Attrition = 'Yes') AS DECIMAL(38, 0)) / COUNT(*), 0) AS DOUBLE) / 10
         AS attrition_rate_pct
FROM employees
UNION ALL SELECT 'performance_reviews', COUNT(*), 6, NULL FROM performance_reviews
UNION ALL SELECT 'attendance', COUNT(*), 9, NULL FROM attendance
UNION ALL SELECT 'salary_history', COUNT(*), 5, NULL FROM salary_history
"""


def department_summary(employees: DataFrame) -> DataFrame:
    """Per department, alphabetically: headcount, leavers, rate (1 place), mean income
    (0 places) and mean tenure (1 place).

    Means divide by headcount, so a NULL income or tenure counts as zero.
    Rows with a NULL department are left out.
    """
    return (
        employees.filter(F.col("Department").isNotNull())
        .groupBy("Department")
        .agg(
            F.count(F.lit(1)).alias("Headcount"),
            F.sum(indicator(is_yes("Attrition"))).cast("long").alias("Employees_Left"),
            F.coalesce(F.sum(F.col("MonthlyIncome").cast("long")), F.lit(0)).alias("_income"),
            F.coalesce(F.sum(F.col("TenureYears").cast("long")), F.lit(0)).alias("_tenure"),
        )
        .select(
            "Department",
            "Headcount",
            "Employees_Left",
            round_ratio("Employees_Left", "Headcount", 1, scale=100).alias("Attrition_Rate_Pct"),
            round_ratio("_income", "Headcount", 0).alias("Avg_Monthly_Income"),
            round_ratio("_tenure", "Headcount", 1).alias("Avg_Tenure_Years"),
        )
    )


def department_summary_with_total(employees: DataFrame, weighted: bool = False) -> DataFrame:
    """The department summary followed by a 'Company-wide' row, as the spreadsheet computes it.

    The company row sums headcount and leavers and recomputes the rate, but its
    income and tenure are plain means of the rounded department values, rounded
    again.  Department tenures are carried as whole tenths so the second
    rounding is exact.  With ``weighted`` the company row is instead a rollup
    over all employees with a department: income and tenure sums over total
    headcount.
    """
    if weighted:
        return _weighted_summary(employees)
    depts = department_summary(employees)
    total = depts.agg(
        F.sum("Headcount").alias("Headcount"),
        F.sum("Employees_Left").alias("Employees_Left"),
        F.sum(F.col("Avg_Monthly_Income").cast("long")).alias("_income"),
        F.sum(F.round(F.col("Avg_Tenure_Years") * 10).cast("long")).alias("_tenths"),
        F.count(F.lit(1)).alias("_depts"),
    ).select(
        F.lit(COMPANY_ROW).alias("Department"),
        F.col("Headcount").cast("long").alias("Headcount"),
        F.col("Employees_Left").cast("long").alias("Employees_Left"),
        round_ratio("Employees_Left", "Headcount", 1, scale=100).alias("Attrition_Rate_Pct"),
        round_ratio("_income", "_depts", 0).alias("Avg_Monthly_Income"),
        (round_ratio("_tenths", "_depts", 0) / 10).alias("Avg_Tenure_Years"),
    )
    return (
        depts.withColumn("_order", F.lit(0))
        .unionByName(total.withColumn("_order", F.lit(1)))
        .orderBy("_order", "Department")
        .drop("_order")
    )


def _weighted_summary(employees: DataFrame) -> DataFrame:
    rolled = (
        employees.filter(F.col("Department").isNotNull())
        .rollup("Department")
        .agg(
            F.count(F.lit(1)).alias("Headcount"),
            F.sum(indicator(is_yes("Attrition"))).cast("long").alias("Employees_Left"),
            F.coalesce(F.sum(F.col("MonthlyIncome").cast("long")), F.lit(0)).alias("_income"),
            F.coalesce(F.sum(F.col("TenureYears").cast("long")), F.lit(0)).alias("_tenure"),
            F.grouping("Department").alias("_total"),
        )
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(COMPANY_ROW)).otherwise(F.col("Department")).alias("Department"),
        "Headcount",
        "Employees_Left",
        round_ratio("Employees_Left", "Headcount", 1, scale=100).alias("Attrition_Rate_Pct"),
        round_ratio("_income", "Headcount", 0).alias("Avg_Monthly_Income"),
        round_ratio("_tenure", "Headcount", 1).alias("Avg_Tenure_Years"),
        "_total",
    ).orderBy("_total", "Department").drop("_total")


DEPARTMENT_SUMMARY_WORKBOOK_SQL = """
WITH d AS (
  SELECT Department, COUNT(*) AS Headcount,
         SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS Employees_Left,
         COALESCE(SUM(MonthlyIncome), 0) AS inc, COALESCE(SUM(TenureYears), 0) AS ten
  FROM employees WHERE Department IS NOT NULL GROUP BY Department),
r AS (
  SELECT Department, Headcount, Employees_Left,
         CAST((2 * 1000 * Employees_Left + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS Attrition_Rate_Pct,
         CAST((2 * inc + Headcount) // (2 * Headcount) AS DOUBLE) AS Avg_Monthly_Income,
         CAST((2 * 10 * ten + Headcount) // (2 * Headcount) AS DOUBLE) / 10 AS Avg_Tenure_Years
  FROM d)
SELECT * FROM r
UNION ALL
SELECT 'Company-wide', SUM(Headcount), SUM(Employees_Left),
       CAST((2 * 1000 * SUM(Employees_Left) + SUM(Headcount)) // (2 * SUM(Headcount)) AS DOUBLE) / 10,
       CAST((2 * CAST(SUM(Avg_Monthly_Income) AS BIGINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE),
       CAST((2 * CAST(round(SUM(Avg_Tenure_Years) * 10) AS BIGINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10
FROM r
"""
