"""Integrity audit of the four HR tables: key, foreign-key and domain violations.

The audit only reads.  It reduces each table to one row per primary key that
carries the counts of out-of-range values along, so keys and domains take one
scan.  Foreign-key checks take another, as they reduce a fact table to one row
per EmployeeID with a row count, so that an employee holding a large share of
the rows does not skew the join to employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.operators.joins import in_parts, without_known
from workforce.sources.schemas import FACT_TABLES, HR_TABLES, PRIMARY_KEYS

# Longest text accepted per employee column, in characters.
TEXT_LIMITS = {
    "Gender": 10,
    "MaritalStatus": 15,
    "Department": 30,
    "JobRole": 40,
    "Education": 20,
    "BusinessTravel": 20,
    "OverTime": 3,
    "Attrition": 3,
}

# Allowed ranges of coded columns, inclusive.
EMPLOYEE_CODE_RANGES = {
    "WorkLifeBalance": (1, 4),
    "EnvironmentSatisfaction": (1, 4),
    "JobSatisfaction": (1, 4),
    "PerformanceRating": (1, 5),
}

# Allowed exact values of text codes; NULL is allowed.
EMPLOYEE_ALLOWED_TEXT = {"OverTime": ("Yes", "No"), "Attrition": ("Yes", "No")}
CHANGE_TYPES = ("Joining", "Hike")


def _outside(col: str, low: int, high: int):
    c = F.col(col)
    return c.isNotNull() & ((c < low) | (c > high))


def _not_in(col: str, allowed):
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*allowed)


def _domain_checks(table: str) -> list[tuple[str, object]]:
    if table == "employees":
        checks = [("age_null", F.col("Age").isNull())]
        checks += [(f"too_long_{c}", F.length(c) > n) for c, n in TEXT_LIMITS.items()]
        checks += [(f"bad_{c}", _outside(c, lo, hi)) for c, (lo, hi) in EMPLOYEE_CODE_RANGES.items()]
        checks += [(f"bad_{c}", _not_in(c, allowed)) for c, allowed in EMPLOYEE_ALLOWED_TEXT.items()]
        return checks
    if table == "performance_reviews":
        return [("bad_PerformanceRating", _outside("PerformanceRating", 1, 5))]
    if table == "attendance":
        return [("bad_Month", _outside("Month", 1, 12))]
    if table == "salary_history":
        return [("bad_ChangeType", _not_in("ChangeType", CHANGE_TYPES))]
    return []


def _long_form(table: str, wide: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, violations)").select(
        F.lit(table).alias("table_name"), "check_name", F.col("violations").cast("long")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_and_domain_counts(df: DataFrame, table: str, domains: list[tuple[str, object]]) -> DataFrame:
    """NULL and repeated keys and the given domain checks of one table, from one scan."""
    key, names = PRIMARY_KEYS[table], [name for name, _ in domains]
    checked = in_parts(df.select(F.col(key).alias("_key"), *(cond.alias(name) for name, cond in domains)), df.count(), "_key")
    per_key = checked.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"), *(F.count_if(name).alias(name) for name in names))
    counts = {
        "null_key": F.when(F.col("_key").isNull(), F.col("_rows")),
        "duplicate_key": F.when(F.col("_key").isNotNull(), F.col("_rows") - 1),
        **{name: F.col(name) for name in names},
    }
    wide = per_key.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in counts.items()))
    return _long_form(table, wide, list(counts))


def check_primary_keys(tables: dict[str, DataFrame], names=HR_TABLES) -> DataFrame:
    """Per table: rows with a NULL key (null_key) and rows beyond the first per key (duplicate_key)."""
    return _union([_key_and_domain_counts(tables[table], table, []) for table in names])


def check_foreign_keys(tables: dict[str, DataFrame], facts=FACT_TABLES) -> DataFrame:
    """Per fact table: rows whose non-NULL EmployeeID is not an employee (orphan_employee).

    Facts are first counted per EmployeeID (partial aggregation collapses a
    hot employee), then compared with the distinct employee ids.
    """
    employees = tables["employees"]
    employee_ids = in_parts(employees.select("EmployeeID").filter(F.col("EmployeeID").isNotNull()), employees.count(), "EmployeeID").distinct()
    parts = []
    for table in facts:
        per_employee = tables[table].filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
            F.count(F.lit(1)).alias("_rows")
        )
        orphans = without_known(per_employee, employee_ids, "EmployeeID").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_employee")
        )
        parts.append(_long_form(table, orphans, ["orphan_employee"]))
    return _union(parts)


def check_column_domains(tables: dict[str, DataFrame], names=HR_TABLES) -> DataFrame:
    """Per table and check: NULL ages, over-long text and codes outside their allowed ranges or values."""
    parts = []
    for table in names:
        checks = _domain_checks(table)
        if checks:
            wide = tables[table].agg(*[F.count_if(cond).alias(name) for name, cond in checks])
            parts.append(_long_form(table, wide, [n for n, _ in checks]))
    return _union(parts)


def audit_table_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, check_name) with the number of violating rows, zeros included.

    The same counts as :func:`check_primary_keys`, :func:`check_foreign_keys` and
    :func:`check_column_domains` give, the first and last of them from one scan of each table.
    """
    return _union([*(_key_and_domain_counts(tables[t], t, _domain_checks(t)) for t in HR_TABLES), check_foreign_keys(tables)])


AUDIT_TABLE_INTEGRITY_SQL = """
WITH e AS (SELECT * FROM employees), k AS (SELECT DISTINCT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)
SELECT 'employees' AS table_name, check_name, violations FROM (
  SELECT COUNT(*) FILTER (WHERE EmployeeID IS NULL) AS null_key,
         COUNT(EmployeeID) - COUNT(DISTINCT EmployeeID) AS duplicate_key,
         COUNT(*) FILTER (WHERE Age IS NULL) AS age_null,
         COUNT(*) FILTER (WHERE length(Gender) > 10) AS too_long_Gender,
         COUNT(*) FILTER (WHERE length(MaritalStatus) > 15) AS too_long_MaritalStatus,
         COUNT(*) FILTER (WHERE length(Department) > 30) AS too_long_Department,
         COUNT(*) FILTER (WHERE length(JobRole) > 40) AS too_long_JobRole,
         COUNT(*) FILTER (WHERE length(Education) > 20) AS too_long_Education,
         COUNT(*) FILTER (WHERE length(BusinessTravel) > 20) AS too_long_BusinessTravel,
         COUNT(*) FILTER (WHERE length(OverTime) > 3) AS too_long_OverTime,
         COUNT(*) FILTER (WHERE length(Attrition) > 3) AS too_long_Attrition,
         COUNT(*) FILTER (WHERE WorkLifeBalance NOT BETWEEN 1 AND 4) AS bad_WorkLifeBalance,
         COUNT(*) FILTER (WHERE EnvironmentSatisfaction NOT BETWEEN 1 AND 4) AS bad_EnvironmentSatisfaction,
         COUNT(*) FILTER (WHERE JobSatisfaction NOT BETWEEN 1 AND 4) AS bad_JobSatisfaction,
         COUNT(*) FILTER (WHERE PerformanceRating NOT BETWEEN 1 AND 5) AS bad_PerformanceRating,
         COUNT(*) FILTER (WHERE OverTime NOT IN ('Yes', 'No')) AS bad_OverTime,
         COUNT(*) FILTER (WHERE Attrition NOT IN ('Yes', 'No')) AS bad_Attrition
  FROM e) UNPIVOT (violations FOR check_name IN (*))
UNION ALL
SELECT 'performance_reviews', check_name, violations FROM (
  SELECT COUNT(*) FILTER (WHERE ReviewID IS NULL) AS null_key,
         COUNT(ReviewID) - COUNT(DISTINCT ReviewID) AS duplicate_key,
         COUNT(*) FILTER (WHERE PerformanceRating NOT BETWEEN 1 AND 5) AS bad_PerformanceRating,
         COUNT(*) FILTER (WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM k)) AS orphan_employee
  FROM performance_reviews) UNPIVOT (violations FOR check_name IN (*))
UNION ALL
SELECT 'attendance', check_name, violations FROM (
  SELECT COUNT(*) FILTER (WHERE AttendanceID IS NULL) AS null_key,
         COUNT(AttendanceID) - COUNT(DISTINCT AttendanceID) AS duplicate_key,
         COUNT(*) FILTER (WHERE Month NOT BETWEEN 1 AND 12) AS bad_Month,
         COUNT(*) FILTER (WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM k)) AS orphan_employee
  FROM attendance) UNPIVOT (violations FOR check_name IN (*))
UNION ALL
SELECT 'salary_history', check_name, violations FROM (
  SELECT COUNT(*) FILTER (WHERE SalaryChangeID IS NULL) AS null_key,
         COUNT(SalaryChangeID) - COUNT(DISTINCT SalaryChangeID) AS duplicate_key,
         COUNT(*) FILTER (WHERE ChangeType NOT IN ('Joining', 'Hike')) AS bad_ChangeType,
         COUNT(*) FILTER (WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM k)) AS orphan_employee
  FROM salary_history) UNPIVOT (violations FOR check_name IN (*))
"""
