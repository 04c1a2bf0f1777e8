"""Attendance in the months before people leave, against colleagues who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import is_no, is_yes
from workforce.functions.months import month_number, utc_month_number
from workforce.operators.repair import one_row_per_key

_MEASURES = {"LeavesTaken": "leaves", "LateMarks": "late_marks", "WFHDays": "wfh_days"}


def exit_months(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Employees who stay, with a NULL ``exit``, and those whom the change feed marks as leavers, with the month of the first mark."""
    marked = updates.where((F.lower("Operation") == "update") & is_yes("Attrition")).groupBy("EmployeeID").agg(F.min("ChangedAt").alias("_at"))
    people = employees.select("EmployeeID", "Department", "Attrition").join(marked, "EmployeeID", "left")
    return people.where(F.col("_at").isNotNull() | is_no("Attrition")).select("EmployeeID", "Department", utc_month_number("_at").alias("exit"))


def attendance_before_exit(employees: DataFrame, updates: DataFrame, attendance: DataFrame, months: int = 12) -> DataFrame:
    """Mean leaves, late marks and home days per month before the exit, and what was usual then.

    Each employee's rows of a month count as one record, their means.  Usual is the mean record of the stayers of the
    same month and department, weighted as the leavers' records are.  Repeated rows count once, and rows without a valid month
    are left out.
    """
    rows = attendance.select("AttendanceID", "EmployeeID", "Year", "Month", *_MEASURES, "LoadedAt")
    dated = one_row_per_key(rows, "AttendanceID", ("LoadedAt",)).where("Year IS NOT NULL AND Month BETWEEN 1 AND 12")
    records = dated.groupBy("EmployeeID", month_number(F.col("Year"), F.col("Month")).alias("_month")).agg(*(F.avg(m).alias(m) for m in _MEASURES))
    # From here on the size depends on departments and months only.
    cells = records.join(exit_months(employees, updates), "EmployeeID").groupBy("Department", "_month", "exit").agg(
        F.count(F.lit(1)).alias("_n"), *(f(m).alias(f"{name}_{m}") for m in _MEASURES for name, f in (("sum", F.sum), ("count", F.count)))
    )
    colleagues = Window.partitionBy("Department", "_month")
    usual = {f"usual_{m}": F.max(F.when(F.col("exit").isNull(), F.try_divide(f"sum_{m}", f"count_{m}"))).over(colleagues) for m in _MEASURES}
    before = cells.withColumns(usual).withColumn("months_before", (F.col("exit") - F.col("_month")).cast("int"))
    known = lambda m: F.when(F.col(f"usual_{m}").isNotNull(), F.col("_n"))
    return before.where(F.col("months_before").between(0, months - 1)).groupBy("months_before").agg(
        F.sum("_n").alias("employees"),
        *(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"avg_{name}") for m, name in _MEASURES.items()),
        *((F.sum(F.col("_n") * F.col(f"usual_{m}")) / F.sum(known(m))).alias(f"usual_{name}") for m, name in _MEASURES.items()),
    )


ATTENDANCE_BEFORE_EXIT_SQL = """
WITH x AS (SELECT EmployeeID, MIN(ChangedAt) AS marked FROM employee_updates
           WHERE lower(Operation) = 'update' AND lower(trim(Attrition, ' \t\r\n')) = 'yes' GROUP BY EmployeeID),
p AS (SELECT EmployeeID, Department, year(marked AT TIME ZONE 'UTC') * 12 + month(marked AT TIME ZONE 'UTC') AS exit
      FROM employees LEFT JOIN x USING (EmployeeID) WHERE marked IS NOT NULL OR lower(trim(Attrition, ' \t\r\n')) = 'no'),
a AS (SELECT * FROM attendance QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1),
r AS (SELECT EmployeeID, Department, exit, Year * 12 + Month AS m, AVG(LeavesTaken) AS l, AVG(LateMarks) AS t, AVG(WFHDays) AS h
      FROM a JOIN p USING (EmployeeID) WHERE Year IS NOT NULL AND Month BETWEEN 1 AND 12 GROUP BY ALL),
u AS (SELECT Department, m, AVG(l) AS l, AVG(t) AS t, AVG(h) AS h FROM r WHERE exit IS NULL GROUP BY ALL)
SELECT CAST(exit - r.m AS INTEGER) AS months_before, COUNT(*) AS employees,
       AVG(r.l) AS avg_leaves, AVG(r.t) AS avg_late_marks, AVG(r.h) AS avg_wfh_days,
       AVG(u.l) AS usual_leaves, AVG(u.t) AS usual_late_marks, AVG(u.h) AS usual_wfh_days
FROM r LEFT JOIN u ON u.m = r.m AND u.Department IS NOT DISTINCT FROM r.Department
WHERE exit - r.m BETWEEN 0 AND 11 GROUP BY exit - r.m
"""
