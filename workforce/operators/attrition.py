"""Attrition rates: company-wide, per department, and by the usual risk factors.

A leaver is an employee whose ``Attrition`` reads 'Yes' ignoring case and
surrounding white space.  Every row counts in a denominator, so a NULL or stray
flag lowers a rate rather than vanishing.  Rates are 100 x leavers / rows rounded
half away from zero from the exact fraction.

Each query aggregates the employee table once with map-side partial
aggregation; the shuffled data is one row per group per task, so the plans stay
cheap however large the table grows.  Where a query needs a company-wide figure
next to group figures it is derived from the already aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import indicator, is_yes, normalized_yes_no, round_ratio, round_ratio_half_even


def _leaver():
    return indicator(is_yes("Attrition"))


def _rates(df: DataFrame, keys, places: int = 2, rate_name: str = "attrition_rate_pct") -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(_leaver()).cast("long").alias("left_count"),
    ).withColumn(rate_name, round_ratio("left_count", "headcount", places, scale=100))


def attrition_overall(employees: DataFrame) -> DataFrame:
    """One row: total_employees, employees_left, attrition_rate_pct (2 places).

    On an empty table the row is (0, NULL, NULL), as SQL's SUM gives.
    """
    return employees.agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum(_leaver()).cast("long").alias("employees_left"),
    ).select(
        "total_employees",
        "employees_left",
        round_ratio("employees_left", "total_employees", 2, scale=100).alias("attrition_rate_pct"),
    )


ATTRITION_OVERALL_SQL = """
SELECT COUNT(*) AS total_employees,
       SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS employees_left,
       CAST((2 * 10000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // NULLIF(2 * COUNT(*), 0) AS DOUBLE) / 100 AS attrition_rate_pct
FROM employees
"""


def attrition_by_department(employees: DataFrame) -> DataFrame:
    """Department, headcount, left_count, attrition_rate_pct (2 places), worst first.

    NULL Department is one group; department names are compared exactly.
    """
    return (
        _rates(employees, ["Department"])
        .select("Department", "headcount", "left_count", "attrition_rate_pct")
        .orderBy(F.desc("attrition_rate_pct"), F.asc_nulls_first("Department"))
    )


ATTRITION_BY_DEPARTMENT_SQL = """
SELECT Department, COUNT(*) AS headcount,
       SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS left_count,
       CAST((2 * 10000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 100 AS attrition_rate_pct
FROM employees
GROUP BY Department
ORDER BY attrition_rate_pct DESC
"""


def high_attrition_departments(employees: DataFrame, min_pct: float = 20) -> DataFrame:
    """Departments whose rate, rounded to 2 places, is strictly above ``min_pct``.

    The comparison uses the rounded rate, so 20.004% (shown as 20.00) is dropped.
    """
    return (
        _rates(employees, ["Department"])
        .filter(F.col("attrition_rate_pct") > F.lit(float(min_pct)))
        .select("Department", "attrition_rate_pct")
        .orderBy(F.desc("attrition_rate_pct"), F.asc_nulls_first("Department"))
    )


HIGH_ATTRITION_DEPARTMENTS_SQL = """
SELECT Department, attrition_rate_pct FROM (
  SELECT Department,
         CAST((2 * 10000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
              // (2 * COUNT(*)) AS DOUBLE) / 100 AS attrition_rate_pct
  FROM employees GROUP BY Department)
WHERE attrition_rate_pct > 20
ORDER BY attrition_rate_pct DESC
"""


def department_vs_company(employees: DataFrame) -> DataFrame:
    """Each department's rate beside the company-wide rate, both to 2 places.

    The company figure is summed from the department aggregates, so the
    unpartitioned window runs over one row per department, never over employees.
    """
    everyone = Window.partitionBy()
    depts = employees.groupBy("Department").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_leaver()).cast("long").alias("left")
    )
    return (
        depts.withColumn("_all_left", F.sum("left").over(everyone))
        .withColumn("_all_n", F.sum("n").over(everyone))
        .select(
            "Department",
            round_ratio("left", "n", 2, scale=100).alias("dept_attrition_pct"),
            round_ratio("_all_left", "_all_n", 2, scale=100).alias("company_attrition_pct"),
        )
        .orderBy(F.desc("dept_attrition_pct"), F.asc_nulls_first("Department"))
    )


DEPARTMENT_VS_COMPANY_SQL = """
WITH d AS (
  SELECT Department, COUNT(*) AS n,
         SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS l
  FROM employees GROUP BY Department),
c AS (SELECT SUM(n) AS n, SUM(l) AS l FROM d)
SELECT d.Department,
       CAST((2 * 10000 * d.l + d.n) // (2 * d.n) AS DOUBLE) / 100 AS dept_attrition_pct,
       CAST((2 * 10000 * c.l + c.n) // (2 * c.n) AS DOUBLE) / 100 AS company_attrition_pct
FROM d, c
ORDER BY dept_attrition_pct DESC
"""


def attrition_by_factors(employees: DataFrame, factors=("OverTime", "WorkLifeBalance")) -> DataFrame:
    """Rate (1 place) for every observed combination of the factor columns.

    ``OverTime`` is normalised to 'Yes'/'No' when it matches loosely; other
    factors are taken as stored, NULL and out-of-range codes included.
    """
    df = employees
    if "OverTime" in factors:
        df = df.withColumn("OverTime", normalized_yes_no("OverTime"))
    return (
        _rates(df, list(factors), places=1, rate_name="attrition_pct")
        .select(*factors, "headcount", "left_count", "attrition_pct")
        .orderBy(F.desc("attrition_pct"), *[F.asc_nulls_first(c) for c in factors])
    )


ATTRITION_BY_FACTORS_SQL = """
SELECT OverTime, WorkLifeBalance, COUNT(*) AS headcount,
       SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS left_count,
       CAST((2 * 1000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 10 AS attrition_pct
FROM (SELECT CASE WHEN lower(trim(OverTime, ' \t\r\n')) = 'yes' THEN 'Yes'
                  WHEN lower(trim(OverTime, ' \t\r\n')) = 'no' THEN 'No'
                  ELSE OverTime END AS OverTime,
             WorkLifeBalance, Attrition FROM employees)
GROUP BY OverTime, WorkLifeBalance
ORDER BY attrition_pct DESC
"""


def replacement_cost(employees: DataFrame, months: int = 6) -> DataFrame:
    """Per department: ``months`` of monthly income per leaver, summed in 64 bits.

    Leavers with a NULL income count in ``employees_lost`` but add no cost; a
    department without leavers shows cost 0.
    """
    leaver = is_yes("Attrition")
    cost = F.when(leaver & F.col("MonthlyIncome").isNotNull(), F.col("MonthlyIncome").cast("long") * F.lit(months))
    return (
        employees.groupBy("Department")
        .agg(
            F.coalesce(F.sum(cost), F.lit(0)).cast("long").alias("estimated_replacement_cost"),
            F.sum(indicator(leaver)).cast("long").alias("employees_lost"),
        )
        .orderBy(F.desc("estimated_replacement_cost"), F.asc_nulls_first("Department"))
    )


REPLACEMENT_COST_SQL = """
SELECT Department,
       CAST(COALESCE(SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes'
                              THEN CAST(MonthlyIncome AS BIGINT) * 6 END), 0) AS BIGINT) AS estimated_replacement_cost,
       SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS employees_lost
FROM employees
GROUP BY Department
ORDER BY estimated_replacement_cost DESC
"""


# Promotion-gap bucket labels, in their sort order.
PROMOTION_GAP_LABELS = ("0 (Recently promoted)", "1-2 years", "3-4 years", "5+ years")


def promotion_gap_bucket(col="YearsSinceLastPromotion"):
    c = F.col(col)
    return (
        F.when(c == 0, F.lit(PROMOTION_GAP_LABELS[0]))
        .when(c.between(1, 2), F.lit(PROMOTION_GAP_LABELS[1]))
        .when(c.between(3, 4), F.lit(PROMOTION_GAP_LABELS[2]))
        .otherwise(F.lit(PROMOTION_GAP_LABELS[3]))
    )


def attrition_by_promotion_gap(employees: DataFrame) -> DataFrame:
    """Rate (1 place) per promotion-gap bucket; NULL and negative gaps fall to '5+ years'."""
    return (
        _rates(employees.withColumn("promotion_gap_bucket", promotion_gap_bucket()), ["promotion_gap_bucket"], 1,
               "attrition_pct")
        .select("promotion_gap_bucket", "headcount", "attrition_pct")
        .orderBy("promotion_gap_bucket")
    )


ATTRITION_BY_PROMOTION_GAP_SQL = """
SELECT promotion_gap_bucket, COUNT(*) AS headcount,
       CAST((2 * 1000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 10 AS attrition_pct
FROM (SELECT CASE WHEN YearsSinceLastPromotion = 0 THEN '0 (Recently promoted)'
                  WHEN YearsSinceLastPromotion BETWEEN 1 AND 2 THEN '1-2 years'
                  WHEN YearsSinceLastPromotion BETWEEN 3 AND 4 THEN '3-4 years'
                  ELSE '5+ years' END AS promotion_gap_bucket, Attrition
      FROM employees)
GROUP BY promotion_gap_bucket
ORDER BY promotion_gap_bucket
"""


def attrition_by_training(employees: DataFrame, high: int = 3) -> DataFrame:
    """High against low training last year: headcount, mean tenure (2 places), rate (1 place)."""
    bucket = (
        F.when(F.col("TrainingTimesLastYear") >= high, F.lit(f"High Training ({high}+)"))
        .otherwise(F.lit(f"Low Training (0-{high - 1})"))
    )
    return (
        employees.withColumn("training_bucket", bucket)
        .groupBy("training_bucket")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.sum("TenureYears").alias("tenure_sum"),
            F.count("TenureYears").alias("tenure_n"),
            F.sum(_leaver()).alias("left"),
        )
        .select(
            "training_bucket",
            "headcount",
            round_ratio("tenure_sum", "tenure_n", 2).alias("avg_tenure_years"),
            round_ratio("left", "headcount", 1, scale=100).alias("attrition_pct"),
        )
        .orderBy("training_bucket")
    )


ATTRITION_BY_TRAINING_SQL = """
SELECT training_bucket, COUNT(*) AS headcount,
       CASE WHEN COUNT(TenureYears) > 0 THEN
         CAST(sign(SUM(TenureYears)) * ((2 * 100 * abs(SUM(TenureYears)) + COUNT(TenureYears)) // (2 * COUNT(TenureYears))) AS DOUBLE) / 100
       END AS avg_tenure_years,
       CAST((2 * 1000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 10 AS attrition_pct
FROM (SELECT CASE WHEN TrainingTimesLastYear >= 3 THEN 'High Training (3+)' ELSE 'Low Training (0-2)' END
             AS training_bucket, TenureYears, Attrition FROM employees)
GROUP BY training_bucket
"""

# Commute bands in their sort order; exactly 25 km is Medium.
COMMUTE_LABELS = ("Far (25km+)", "Medium (11-25km)", "Near (<=10km)")


def commute_bucket(col="DistanceFromHomeKM"):
    c = F.col(col)
    return (
        F.when(c <= 10, F.lit("Near (<=10km)"))
        .when(c <= 25, F.lit("Medium (11-25km)"))
        .otherwise(F.lit("Far (25km+)"))
    )


def attrition_by_commute(employees: DataFrame) -> DataFrame:
    """Rate (1 place) by commute band and normalised overtime flag."""
    df = employees.withColumn("commute_bucket", commute_bucket()).withColumn(
        "OverTime", normalized_yes_no("OverTime")
    )
    return (
        _rates(df, ["commute_bucket", "OverTime"], 1, "attrition_pct")
        .select("commute_bucket", "OverTime", "attrition_pct", "headcount")
        .orderBy("commute_bucket", F.asc_nulls_first("OverTime"))
    )


ATTRITION_BY_COMMUTE_SQL = """
SELECT commute_bucket, OverTime,
       CAST((2 * 1000 * SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 10 AS attrition_pct,
       COUNT(*) AS headcount
FROM (SELECT CASE WHEN DistanceFromHomeKM <= 10 THEN 'Near (<=10km)'
                  WHEN DistanceFromHomeKM <= 25 THEN 'Medium (11-25km)'
                  ELSE 'Far (25km+)' END AS commute_bucket,
             CASE WHEN lower(trim(OverTime, ' \t\r\n')) = 'yes' THEN 'Yes'
                  WHEN lower(trim(OverTime, ' \t\r\n')) = 'no' THEN 'No'
                  ELSE OverTime END AS OverTime,
             Attrition FROM employees)
GROUP BY commute_bucket, OverTime
ORDER BY commute_bucket, OverTime
"""


def eda_snapshot(employees: DataFrame) -> DataFrame:
    """Exploratory department rates to 1 place (half to even), beside the company rate.

    Rows with a NULL department are left out of the department list but count in
    the company rate.  Sorted by the unrounded department rate, worst first.
    """
    everyone = Window.partitionBy()
    depts = employees.groupBy("Department").agg(
        F.count(F.lit(1)).alias("headcount"), F.sum(_leaver()).cast("long").alias("left")
    )
    return (
        depts.withColumn("_all_left", F.sum("left").over(everyone))
        .withColumn("_all_n", F.sum("headcount").over(everyone))
        .select(
            "Department",
            "headcount",
            round_ratio_half_even("left", "headcount", 1, scale=100).alias("attrition_rate_pct"),
            round_ratio_half_even("_all_left", "_all_n", 1, scale=100).alias("company_rate_pct"),
            (F.col("left") / F.col("headcount")).alias("_rate"),
        )
        .filter(F.col("Department").isNotNull())
        .orderBy(F.desc("_rate"), "Department")
        .drop("_rate")
    )


EDA_SNAPSHOT_SQL = """
WITH d AS (
  SELECT Department, COUNT(*) AS n,
         SUM(CASE WHEN lower(trim(Attrition, ' \t\r\n')) = 'yes' THEN 1 ELSE 0 END) AS l
  FROM employees GROUP BY Department),
c AS (SELECT SUM(n) AS n, SUM(l) AS l FROM d)
SELECT d.Department, d.n AS headcount,
       CAST(round_even(CAST(1000 * d.l AS DECIMAL(38, 0)) / d.n, 0) AS DOUBLE) / 10 AS attrition_rate_pct,
       CAST(round_even(CAST(1000 * c.l AS DECIMAL(38, 0)) / c.n, 0) AS DOUBLE) / 10 AS company_rate_pct
FROM d, c
WHERE d.Department IS NOT NULL
ORDER BY d.l / d.n DESC, d.Department
"""


def attrition_by_segment(employees: DataFrame, segments: DataFrame, label_col: str = "SegmentLabel") -> DataFrame:
    """Headcount, leavers and rate (1 place) per persona; employees without a persona form a NULL group."""
    df = employees.select("EmployeeID", "Attrition").join(segments.select("EmployeeID", label_col), "EmployeeID", "left")
    return (
        _rates(df, [label_col], places=1, rate_name="attrition_pct")
        .select(label_col, "headcount", "left_count", "attrition_pct")
        .orderBy(F.desc("attrition_pct"), F.asc_nulls_first(label_col))
    )
