"""Employee rows for a public dashboard, in which nobody can be singled out.

Everyone is published as one of a group of at least ``k`` people with the same department, role, gender and age.  Where a
group is smaller, its people give up their role, then their age, then their gender, until enough of them are alike.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, functions as F

from workforce.operators.joins import small_side
from workforce.sources.csv import write_table_csv

HIDDEN = "*"
GROUPING = ("Department", "JobRole", "Gender", "AgeFrom")
#: The columns by which people are grouped, step by step; those left out are hidden.
STEPS = (GROUPING, ("Department", "Gender", "AgeFrom"), ("Department", "Gender"), ("Department",))
MEANS = ("TenureYears", "MonthlyIncome")
AS_STORED = ("OverTime", "JobSatisfaction", "PerformanceRating", "Attrition")

_SUMS = ("_n", *(f"_{what}_{c}" for c in MEANS for what in ("sum", "count")))


def _with_age_from(employees: DataFrame) -> DataFrame:
    return employees.withColumn("AgeFrom", (F.floor(F.col("Age") / 10) * 10).cast("int"))


def anonymous_groups(employees: DataFrame, k: int = 5) -> tuple[list[DataFrame], DataFrame]:
    """The groups of at least ``k`` people published at each of :data:`STEPS`, and what is left of each department after the last."""
    sums = [F.count(F.lit(1)).alias("_n")]
    for c in MEANS:
        sums += [F.sum(F.col(c).cast("decimal(38,0)")).alias(f"_sum_{c}"), F.count(c).alias(f"_count_{c}")]
    groups = _with_age_from(employees).groupBy(*STEPS[0]).agg(*sums).checkpoint()
    published = []
    for step, coarser in zip(STEPS, (*STEPS[1:], STEPS[-1])):
        published.append(groups.where(F.col("_n") >= k))
        groups = groups.where(F.col("_n") < k).groupBy(*coarser).agg(*(F.sum(c).alias(c) for c in _SUMS))
    return published, groups


def anonymous_rows(employees: DataFrame, published: list[DataFrame], k: int = 5) -> DataFrame:
    """One row per employee who is in a published group, with ``EmployeeID`` still there to put them in order."""
    hidden = {"JobRole": F.lit(HIDDEN), "Gender": F.lit(HIDDEN), "AgeFrom": F.lit(None).cast("int")}
    rows = _with_age_from(employees).select("EmployeeID", *GROUPING, *AS_STORED)
    for i, (step, groups) in enumerate(zip(STEPS, published)):
        means = [F.when(F.col(f"_count_{c}") >= k, F.col(f"_sum_{c}").cast("double") / F.col(f"_count_{c}")).alias(c) for c in MEANS]
        shown = [(F.col(c) if c in step else hidden[c]).alias(c) for c in GROUPING]
        side = small_side(groups.select(*(F.col(c).alias(f"_key_{c}") for c in step), F.struct(*shown, *means).alias(f"_step_{i}")))
        same = [rows[c].eqNullSafe(side[f"_key_{c}"]) for c in step]
        rows = rows.join(side, same, "left").drop(*(f"_key_{c}" for c in step))
    first = F.coalesce(*(F.col(f"_step_{i}") for i in range(len(STEPS))))
    return rows.select("EmployeeID", first.alias("_shown"), *AS_STORED).where("_shown IS NOT NULL").select("EmployeeID", "_shown.*", *AS_STORED)


def anonymous_extract(employees: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Write the extract and the number of employees withheld from it below ``out_dir``, and return the extract.

    Tenure and income are the means of the published group, or NULL if fewer than ``k`` of it have one; the other values are as stored.
    Employees of departments in which fewer than ``k`` people remain at the end are withheld.  The rows are
    in an order drawn from a secret that is forgotten afterwards, so it tells nothing about who they are.
    """
    published, left = anonymous_groups(employees, k)
    withheld = left.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("withheld_employees"))
    write_table_csv(withheld, os.path.join(out_dir, "withheld"), single_file=True)
    place = F.sha2(F.concat(F.lit(secrets.token_hex(16)), F.col("EmployeeID").cast("string")), 256)
    extract = os.path.join(out_dir, "extract")
    anonymous_rows(employees, published, k).orderBy(place).drop("EmployeeID").write.parquet(extract)
    return employees.sparkSession.read.parquet(extract)


ANONYMOUS_EXTRACT_SQL = """
WITH e AS (SELECT *, CAST(floor(Age / 10.0) * 10 AS INTEGER) AS AgeFrom FROM employees),
a AS (SELECT *, COUNT(*) OVER w AS n, CASE WHEN COUNT(TenureYears) OVER w >= 5 THEN AVG(TenureYears) OVER w END AS t,
             CASE WHEN COUNT(MonthlyIncome) OVER w >= 5 THEN AVG(MonthlyIncome) OVER w END AS i
      FROM e WINDOW w AS (PARTITION BY Department, JobRole, Gender, AgeFrom)),
b AS (SELECT * REPLACE ('*' AS JobRole, COUNT(*) OVER w AS n, CASE WHEN COUNT(TenureYears) OVER w >= 5 THEN AVG(TenureYears) OVER w END AS t,
             CASE WHEN COUNT(MonthlyIncome) OVER w >= 5 THEN AVG(MonthlyIncome) OVER w END AS i)
      FROM a WHERE n < 5 WINDOW w AS (PARTITION BY Department, Gender, AgeFrom)),
c AS (SELECT * REPLACE (CAST(NULL AS INTEGER) AS AgeFrom, COUNT(*) OVER w AS n, CASE WHEN COUNT(TenureYears) OVER w >= 5 THEN AVG(TenureYears) OVER w END AS t,
             CASE WHEN COUNT(MonthlyIncome) OVER w >= 5 THEN AVG(MonthlyIncome) OVER w END AS i)
      FROM b WHERE n < 5 WINDOW w AS (PARTITION BY Department, Gender)),
d AS (SELECT * REPLACE ('*' AS Gender, COUNT(*) OVER w AS n, CASE WHEN COUNT(TenureYears) OVER w >= 5 THEN AVG(TenureYears) OVER w END AS t,
             CASE WHEN COUNT(MonthlyIncome) OVER w >= 5 THEN AVG(MonthlyIncome) OVER w END AS i)
      FROM c WHERE n < 5 WINDOW w AS (PARTITION BY Department))
SELECT Department, JobRole, Gender, AgeFrom, t AS TenureYears, i AS MonthlyIncome, OverTime, JobSatisfaction, PerformanceRating, Attrition
FROM (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM d) WHERE n >= 5
"""
