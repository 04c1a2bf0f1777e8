"""Each employee's reviews, attendance and pay history in one row, to enrich models and lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from workforce.operators.repair import one_row_per_key


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def review_profile(reviews: DataFrame) -> DataFrame:
    """Per employee the number of reviews and the rating of the latest one that has a year and a rating."""
    rated = F.col("ReviewYear").isNotNull() & F.col("PerformanceRating").isNotNull()
    latest = F.max(F.when(rated, F.struct("ReviewYear", "ReviewID", "PerformanceRating")))
    return one_row_per_key(reviews, "ReviewID").groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("reviews"), latest["PerformanceRating"].alias("latest_rating")
    )


def attendance_profile(attendance: DataFrame) -> DataFrame:
    """Per employee the share of working days with leave, of late marks and of days at home."""
    shares = []
    for name, days in (("leave_share", "LeavesTaken"), ("late_share", "LateMarks"), ("home_share", "WFHDays")):
        both = F.col(days).isNotNull() & F.col("WorkingDays").isNotNull()
        shares.append(_ratio(F.sum(F.when(both, F.col(days))), F.sum(F.when(both, F.col("WorkingDays")))).alias(name))
    rows = attendance.select("AttendanceID", "EmployeeID", "LeavesTaken", "LateMarks", "WFHDays", "WorkingDays", "LoadedAt")
    return one_row_per_key(rows, "AttendanceID", ("LoadedAt",)).groupBy("EmployeeID").agg(*shares)


def pay_profile(salaries: DataFrame) -> DataFrame:
    """Per employee the number of dated amounts and the growth from the first to the last."""
    dated = one_row_per_key(salaries, "SalaryChangeID").where("EffectiveDate IS NOT NULL AND MonthlyIncome IS NOT NULL")
    row = F.struct("EffectiveDate", "SalaryChangeID", F.col("MonthlyIncome").cast("double").alias("amount"))
    first, last = F.min(row)["amount"], F.max(row)["amount"]
    return dated.groupBy("EmployeeID").agg(F.count(F.lit(1)).alias("pay_records"), (_ratio(last, first) - 1).alias("pay_growth"))


def employee_activity_profile(employees: DataFrame, reviews: DataFrame, attendance: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per employee, also without any records; rows repeated under one id count once.

    Every fact table is reduced to a row per employee before it is joined, so one with very many records weighs no
    more than others.  Records of unknown employees are left out.  Without suitable records counts are 0 and the other
    columns NULL.
    """
    found = employees.select("EmployeeID")
    for profile in (review_profile(reviews), attendance_profile(attendance), pay_profile(salaries)):
        found = found.join(profile, "EmployeeID", "left")
    return found.fillna(0, ["reviews", "pay_records"])


EMPLOYEE_ACTIVITY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM performance_reviews),
rp AS (SELECT EmployeeID, COUNT(*) AS reviews,
              arg_max(PerformanceRating, (ReviewYear, ReviewID)) FILTER (WHERE ReviewYear IS NOT NULL AND PerformanceRating IS NOT NULL) AS latest_rating
       FROM r GROUP BY EmployeeID),
a AS (SELECT * FROM attendance QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1),
ap AS (SELECT EmployeeID,
              SUM(LeavesTaken) FILTER (WHERE WorkingDays IS NOT NULL) AS leaves, SUM(WorkingDays) FILTER (WHERE LeavesTaken IS NOT NULL) AS leave_days,
              SUM(LateMarks) FILTER (WHERE WorkingDays IS NOT NULL) AS late, SUM(WorkingDays) FILTER (WHERE LateMarks IS NOT NULL) AS late_days,
              SUM(WFHDays) FILTER (WHERE WorkingDays IS NOT NULL) AS home, SUM(WorkingDays) FILTER (WHERE WFHDays IS NOT NULL) AS home_days
       FROM a GROUP BY EmployeeID),
s AS (SELECT DISTINCT * FROM salary_history WHERE EffectiveDate IS NOT NULL AND MonthlyIncome IS NOT NULL),
sp AS (SELECT EmployeeID, COUNT(*) AS pay_records, arg_min(MonthlyIncome, (EffectiveDate, SalaryChangeID)) AS first_pay,
              arg_max(MonthlyIncome, (EffectiveDate, SalaryChangeID)) AS last_pay
       FROM s GROUP BY EmployeeID)
SELECT EmployeeID, COALESCE(reviews, 0) AS reviews, latest_rating,
       CASE WHEN leave_days > 0 THEN CAST(leaves AS DOUBLE) / leave_days END AS leave_share,
       CASE WHEN late_days > 0 THEN CAST(late AS DOUBLE) / late_days END AS late_share,
       CASE WHEN home_days > 0 THEN CAST(home AS DOUBLE) / home_days END AS home_share,
       COALESCE(pay_records, 0) AS pay_records, CASE WHEN first_pay > 0 THEN last_pay / first_pay - 1 END AS pay_growth
FROM employees LEFT JOIN rp USING (EmployeeID) LEFT JOIN ap USING (EmployeeID) LEFT JOIN sp USING (EmployeeID)
"""
