"""Repairing the HR tables for analysis, with a log of every value that was changed.

Each table has rules for some of its columns: the spellings of its codes, or the range of its numbers.  A row is
repaired and its repairs noted in one step, so the clean table and the log can't disagree.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from workforce.functions.flags import FLAG_WHITESPACE
from workforce.sources.schemas import HR_TABLES, PRIMARY_KEYS


@dataclass(frozen=True)
class Spelling:
    """Text that equals one of ``values`` but for case and surrounding white space takes its spelling."""

    values: tuple[str, ...]

    def repaired(self, value: Column) -> Column:
        plain, found = F.lower(F.btrim(value, F.lit(FLAG_WHITESPACE))), value
        for spelling in self.values:
            found = F.when(plain == spelling.lower(), F.lit(spelling)).otherwise(found)
        return found


@dataclass(frozen=True)
class Between:
    """Numbers outside ``low`` to ``high`` become NULL."""

    low: int
    high: int

    def repaired(self, value: Column) -> Column:
        return F.when(value.between(self.low, self.high), value)


YES_NO, SCALE, RATING = Spelling(("Yes", "No")), Between(1, 4), Between(1, 5)
RULES = {
    "employees": {
        "OverTime": YES_NO,
        "Attrition": YES_NO,
        "WorkLifeBalance": SCALE,
        "EnvironmentSatisfaction": SCALE,
        "JobSatisfaction": SCALE,
        "PerformanceRating": RATING,
    },
    "performance_reviews": {"PerformanceRating": RATING},
    "attendance": {"Month": Between(1, 12)},
    "salary_history": {"ChangeType": Spelling(("Joining", "Hike"))},
}
_REPAIRS = "_repairs"


def one_row_per_key(df: DataFrame, key: str, first: tuple[str, ...] = ()) -> DataFrame:
    """Of the rows that share a ``key`` the one with the smallest ``first`` columns; ties go by the other columns.

    Copies are reduced where they are read, so a key may have any number of them.  Rows without a key all stay.
    """
    row = F.struct(*first, *(c for c in df.columns if c not in first))
    kept = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_row"))
    return kept.select("_row.*").select(df.columns).unionByName(df.where(F.col(key).isNull()))


def with_repairs(df: DataFrame, rules: dict) -> DataFrame:
    """``df`` with its values repaired, and ``_repairs``: name, old and new value of each one that changed."""
    repaired = {c: rule.repaired(F.col(c)) for c, rule in rules.items()}
    notes = F.array(*(
        F.when(~new.eqNullSafe(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), new.cast("string").alias("new_value")))
        for c, new in repaired.items()
    ))
    return df.withColumns({_REPAIRS: F.array_compact(notes), **repaired})


def clean_hr_tables(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write the four clean tables to ``target_dir/<table>`` and return the log, one row per value changed.

    Each primary key keeps one row, in attendance the one that arrived first.  Removed copies aren't logged.  Cleaning
    clean tables changes nothing.
    """
    log = None
    for table in HR_TABLES:
        key = PRIMARY_KEYS[table]
        rows = one_row_per_key(tables[table], key, ("LoadedAt",) if table == "attendance" else ())
        rows = with_repairs(rows, RULES[table]).checkpoint()
        rows.drop(_REPAIRS).write.mode("overwrite").parquet(os.path.join(target_dir, table))
        noted = rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.explode(_REPAIRS).alias("r"))
        noted = noted.select("table_name", "row_id", "r.*")
        log = noted if log is None else log.unionByName(noted)
    return log


CLEAN_HR_TABLES_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM employees),
r AS (SELECT DISTINCT * FROM performance_reviews),
a AS (SELECT AttendanceID, Month FROM attendance QUALIFY ROW_NUMBER() OVER (PARTITION BY AttendanceID ORDER BY LoadedAt) = 1),
s AS (SELECT DISTINCT * FROM salary_history),
found AS (
  SELECT 'employees' AS table_name, EmployeeID AS row_id, column_name, old_value,
         CASE lower(trim(old_value, E' \t\r\n')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE old_value END AS new_value
  FROM (SELECT EmployeeID, OverTime, Attrition FROM e) UNPIVOT (old_value FOR column_name IN (OverTime, Attrition))
  UNION ALL
  SELECT 'employees', EmployeeID, column_name, CAST(v AS VARCHAR), CASE WHEN v BETWEEN 1 AND 4 THEN CAST(v AS VARCHAR) END
  FROM (SELECT EmployeeID, WorkLifeBalance, EnvironmentSatisfaction, JobSatisfaction FROM e)
       UNPIVOT (v FOR column_name IN (WorkLifeBalance, EnvironmentSatisfaction, JobSatisfaction))
  UNION ALL
  SELECT 'employees', EmployeeID, 'PerformanceRating', CAST(PerformanceRating AS VARCHAR), NULL FROM e WHERE PerformanceRating NOT BETWEEN 1 AND 5
  UNION ALL
  SELECT 'performance_reviews', ReviewID, 'PerformanceRating', CAST(PerformanceRating AS VARCHAR), NULL FROM r WHERE PerformanceRating NOT BETWEEN 1 AND 5
  UNION ALL
  SELECT 'attendance', AttendanceID, 'Month', CAST(Month AS VARCHAR), NULL FROM a WHERE Month NOT BETWEEN 1 AND 12
  UNION ALL
  SELECT 'salary_history', SalaryChangeID, 'ChangeType', ChangeType,
         CASE lower(trim(ChangeType, E' \t\r\n')) WHEN 'joining' THEN 'Joining' WHEN 'hike' THEN 'Hike' ELSE ChangeType END
  FROM s WHERE ChangeType IS NOT NULL
)
SELECT * FROM found WHERE new_value IS DISTINCT FROM old_value
"""
