"""The monthly account of staff per department: who was there, joined, moved and left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import is_no
from workforce.functions.months import utc_month_number

_FLOWS = ("joiners", "moved_in", "moved_out", "leavers")


def staff_changes(employees: DataFrame, history: DataFrame) -> DataFrame:
    """One row per employee and moment at which the department whose staff they are on changes.

    ``joined`` and ``left`` hold the departments after and before it, each wrapped in a struct, as a department can be
    NULL too; the struct is NULL for no staff at all.  A ``moment`` of NULL stands for having been there since ever.
    """
    hired = F.timestamp_seconds(F.unix_date("HireDate").cast("long") * 86_400)
    versions = history.where(is_no("Attrition")).join(employees.select("EmployeeID", hired.alias("_hired")), "EmployeeID")
    stays = versions.select("EmployeeID", F.struct("Department").alias("_staff"), F.greatest("valid_from", "_hired").alias("_from"), "valid_to")
    stays = stays.where("_from IS NULL OR valid_to IS NULL OR _from < valid_to")
    nobody = F.lit(None).cast("struct<Department:string>")
    edge = lambda moment, joined, left: F.struct(F.col(moment).alias("moment"), joined.alias("joined"), left.alias("left"))
    start, end = edge("_from", F.col("_staff"), nobody), edge("valid_to", nobody, F.col("_staff"))
    edges = stays.select("EmployeeID", F.explode(F.array(start, end)).alias("_edge")).select("EmployeeID", "_edge.*")
    # Stays of one employee don't overlap, so at most one ends and one starts at a moment.
    moments = edges.where("moment IS NOT NULL OR joined IS NOT NULL").groupBy("EmployeeID", "moment")
    return moments.agg(F.max("joined").alias("joined"), F.max("left").alias("left")).where(~F.col("joined").eqNullSafe(F.col("left")))


def headcount_movements(employees: DataFrame, history: DataFrame, year: int = 2025) -> DataFrame:
    """Opening staff, joiners, moves, leavers and closing staff per month (UTC) of ``year`` and department.

    ``history`` holds the versions of :func:`workforce.operators.history.employee_history`.  Employees are on staff from
    their hire date on, or always without one, while they haven't left.  Every change counts, also those that are
    taken back in the same month, so closing staff is opening staff plus what came minus what went.
    Months in which a department had neither staff nor changes have no row.
    """
    joined, left = F.col("joined").isNotNull(), F.col("left").isNotNull()
    flow = lambda side, **on: F.when(F.col(side).isNotNull(), F.struct(
        F.col(side)["Department"].alias("Department"), *(on.get(name, F.lit(False)).cast("long").alias(name) for name in _FLOWS)
    ))
    sides = F.array_compact(F.array(flow("joined", joiners=~left, moved_in=left), flow("left", leavers=~joined, moved_out=joined)))
    # Month 0 takes in everything before the year.
    month = F.greatest(F.lit(0), F.coalesce(utc_month_number("moment") - (year * 12 - 1), F.lit(0)))
    changes = staff_changes(employees, history).select(month.alias("_month"), F.explode(sides).alias("_flow")).where("_month <= 12")
    flows = changes.select("_month", "_flow.*").groupBy("Department", "_month").agg(*(F.sum(name).alias(name) for name in _FLOWS)).checkpoint()

    months = flows.select("Department").distinct().select("Department", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("_month"))
    every = flows.unionByName(months, allowMissingColumns=True).groupBy("Department", "_month").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _FLOWS)
    )
    net = F.col("joiners") + F.col("moved_in") - F.col("moved_out") - F.col("leavers")
    closing = F.sum(net).over(Window.partitionBy("Department").orderBy("_month"))
    account = every.withColumn("closing", closing).withColumn("opening", F.col("closing") - net).where("_month > 0")
    return account.where(F.greatest("opening", "closing", *_FLOWS) > 0).select(
        F.format_string(f"{year:04d}-%02d", "_month").alias("month"), "Department", "opening", *_FLOWS, "closing"
    )
