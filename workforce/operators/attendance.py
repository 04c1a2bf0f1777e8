"""Attendance summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.functions import normalized_yes_no, round_ratio
from workforce.functions.arrival import late_flag

MEASURES = ("LeavesTaken", "LateMarks", "WFHDays")


def attendance_by_attrition(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Mean monthly leaves, late marks and home-working days per attendance row, by attrition flag.

    Repeated AttendanceIDs count once.  The means are weighted by attendance
    rows, so they are carried as sums and counts: attendance is first reduced
    to one row per employee (map-side partial aggregation collapses even an
    employee holding a large share of all rows), then joined to employees one
    row to one row, then summed per flag.
    """
    unique_rows = (
        attendance.filter(F.col("EmployeeID").isNotNull())
        .select("AttendanceID", "EmployeeID", *MEASURES)
        .dropDuplicates(["AttendanceID"])
    )
    per_employee = unique_rows.groupBy("EmployeeID").agg(
        *[F.sum(m).cast("long").alias(f"s_{m}") for m in MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in MEASURES],
    )
    flagged = per_employee.join(
        employees.select("EmployeeID", normalized_yes_no("Attrition").alias("Attrition")), "EmployeeID"
    )
    totals = flagged.groupBy("Attrition").agg(
        *[F.sum(f"s_{m}").alias(f"s_{m}") for m in MEASURES],
        *[F.sum(f"n_{m}").alias(f"n_{m}") for m in MEASURES],
    )
    return totals.select(
        "Attrition",
        round_ratio("s_LeavesTaken", "n_LeavesTaken", 2).alias("avg_monthly_leaves"),
        round_ratio("s_LateMarks", "n_LateMarks", 2).alias("avg_monthly_late_marks"),
        round_ratio("s_WFHDays", "n_WFHDays", 2).alias("avg_monthly_wfh_days"),
    ).orderBy(F.asc_nulls_first("Attrition"))


ATTENDANCE_BY_ATTRITION_SQL = """
WITH a AS (SELECT DISTINCT ON (AttendanceID) * FROM attendance WHERE EmployeeID IS NOT NULL),
j AS (
  SELECT CASE WHEN lower(trim(e.Attrition, ' \t\r\n')) = 'yes' THEN 'Yes'
              WHEN lower(trim(e.Attrition, ' \t\r\n')) = 'no' THEN 'No'
              ELSE e.Attrition END AS Attrition,
         a.LeavesTaken, a.LateMarks, a.WFHDays
  FROM a JOIN employees e ON e.EmployeeID = a.EmployeeID)
SELECT Attrition,
       CAST((2 * 100 * SUM(LeavesTaken) + COUNT(LeavesTaken)) // (2 * COUNT(LeavesTaken)) AS DOUBLE) / 100 AS avg_monthly_leaves,
       CAST((2 * 100 * SUM(LateMarks) + COUNT(LateMarks)) // (2 * COUNT(LateMarks)) AS DOUBLE) / 100 AS avg_monthly_late_marks,
       CAST((2 * 100 * SUM(WFHDays) + COUNT(WFHDays)) // (2 * COUNT(WFHDays)) AS DOUBLE) / 100 AS avg_monthly_wfh_days
FROM j GROUP BY Attrition
"""


def attendance_monthly_trend(attendance: DataFrame) -> DataFrame:
    """Company-wide attendance per month: rows, employees and mean leaves, late marks and home days.

    Repeated AttendanceIDs count once; rows with no year or a month outside
    1..12 are left out.  Means are per attendance row over non-NULL values,
    rounded half away from zero to 2 places.
    """
    valid = attendance.filter(F.col("Year").isNotNull() & F.col("Month").between(1, 12))
    unique_rows = valid.select("AttendanceID", "EmployeeID", "Year", "Month", *MEASURES).dropDuplicates(
        ["AttendanceID"]
    )
    # One row per (month, employee) first, so counting employees needs no distinct-aggregate expansion.
    per_employee = unique_rows.groupBy("Year", "Month", "EmployeeID").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(m).alias(f"s_{m}") for m in MEASURES],
        *[F.count(m).alias(f"n_{m}") for m in MEASURES],
    )
    monthly = per_employee.groupBy("Year", "Month").agg(
        F.sum("_rows").alias("rows"),
        F.count("EmployeeID").alias("employees"),
        *[F.sum(f"s_{m}").alias(f"s_{m}") for m in MEASURES],
        *[F.sum(f"n_{m}").alias(f"n_{m}") for m in MEASURES],
    )
    return monthly.select(
        "Year",
        "Month",
        F.col("rows").cast("long"),
        F.col("employees").cast("long"),
        round_ratio("s_LeavesTaken", "n_LeavesTaken", 2).alias("avg_leaves"),
        round_ratio("s_LateMarks", "n_LateMarks", 2).alias("avg_late_marks"),
        round_ratio("s_WFHDays", "n_WFHDays", 2).alias("avg_wfh_days"),
    ).orderBy("Year", "Month")


ATTENDANCE_MONTHLY_TREND_SQL = """
WITH a AS (SELECT DISTINCT ON (AttendanceID) * FROM attendance WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12)
SELECT Year, Month, COUNT(*) AS rows, COUNT(DISTINCT EmployeeID) AS employees,
       CAST((2 * 100 * SUM(LeavesTaken) + COUNT(LeavesTaken)) // (2 * COUNT(LeavesTaken)) AS DOUBLE) / 100 AS avg_leaves,
       CAST((2 * 100 * SUM(LateMarks) + COUNT(LateMarks)) // (2 * COUNT(LateMarks)) AS DOUBLE) / 100 AS avg_late_marks,
       CAST((2 * 100 * SUM(WFHDays) + COUNT(WFHDays)) // (2 * COUNT(WFHDays)) AS DOUBLE) / 100 AS avg_wfh_days
FROM a GROUP BY Year, Month ORDER BY Year, Month
"""


def late_attendance_share(attendance: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Per (Year, Month): attendance rows, late rows and the late share as a fraction.

    Repeated AttendanceIDs count once, the earliest ``LoadedAt`` deciding
    lateness (a row is late when it arrives more than ``late_after_days`` days
    after the month ends); rows with no year or a month outside 1..12 are left
    out.  The earliest copy is a ``min_by`` per AttendanceID, a hash aggregate
    with map-side partial aggregation.
    """
    valid = attendance.filter(F.col("Year").isNotNull() & F.col("Month").between(1, 12))
    earliest = valid.groupBy("AttendanceID").agg(
        F.min_by(F.struct("Year", "Month", "LoadedAt"), F.col("LoadedAt")).alias("r")
    ).select("r.*")
    return (
        earliest.withColumn("_late", late_flag(late_after_days))
        .groupBy("Year", "Month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .orderBy("Year", "Month")
    )


LATE_ATTENDANCE_SHARE_SQL = """
WITH e AS (SELECT * FROM attendance WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12
           QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1),
f AS (SELECT Year, Month,
             epoch_us(LoadedAt) > (epoch(make_date(Year, Month, 1) + INTERVAL 1 MONTH) + 45 * 86400) * 1000000 AS late
      FROM e)
SELECT Year, Month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / COUNT(*) AS late_share
FROM f GROUP BY Year, Month ORDER BY Year, Month
"""
