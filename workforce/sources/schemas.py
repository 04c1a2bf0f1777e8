"""Fixed schemas of the HR tables.

Keys are 64-bit because employee and fact ids exceed 2^31.  Ordinal codes are
plain ints with their ranges checked by the integrity audit rather than by a
narrow type that would overflow on dirty input.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEES = _schema(
    ("EmployeeID", LongType()),
    ("Age", IntegerType()),
    ("Gender", StringType()),
    ("MaritalStatus", StringType()),
    ("Department", StringType()),
    ("JobRole", StringType()),
    ("Education", StringType()),
    ("HireDate", DateType()),
    ("TenureYears", IntegerType()),
    ("BusinessTravel", StringType()),
    ("DistanceFromHomeKM", IntegerType()),
    ("MonthlyIncome", IntegerType()),
    ("YearsSinceLastPromotion", IntegerType()),
    ("NumCompaniesWorked", IntegerType()),
    ("WorkLifeBalance", IntegerType()),
    ("EnvironmentSatisfaction", IntegerType()),
    ("JobSatisfaction", IntegerType()),
    ("OverTime", StringType()),
    ("PerformanceRating", IntegerType()),
    ("TrainingTimesLastYear", IntegerType()),
    ("Attrition", StringType()),
)

PERFORMANCE_REVIEWS = _schema(
    ("ReviewID", LongType()),
    ("EmployeeID", LongType()),
    ("ReviewYear", IntegerType()),
    ("PerformanceRating", IntegerType()),
    ("GoalsMetPercent", IntegerType()),
    ("ManagerFeedbackScore", IntegerType()),
)

ATTENDANCE = _schema(
    ("AttendanceID", LongType()),
    ("EmployeeID", LongType()),
    ("Month", IntegerType()),
    ("Year", IntegerType()),
    ("LeavesTaken", IntegerType()),
    ("LateMarks", IntegerType()),
    ("WFHDays", IntegerType()),
    ("WorkingDays", IntegerType()),
    ("LoadedAt", TimestampType()),
)

# Salary amounts are whole numbers stored as floats (41234.0).
SALARY_HISTORY = _schema(
    ("SalaryChangeID", LongType()),
    ("EmployeeID", LongType()),
    ("EffectiveDate", DateType()),
    ("MonthlyIncome", DoubleType()),
    ("ChangeType", StringType()),
)

EMPLOYEE_UPDATES = _schema(
    ("ChangeID", LongType()),
    ("EmployeeID", LongType()),
    ("Operation", StringType()),
    ("ChangedAt", TimestampType()),
    ("Department", StringType()),
    ("JobRole", StringType()),
    ("MonthlyIncome", IntegerType()),
    ("OverTime", StringType()),
    ("YearsSinceLastPromotion", IntegerType()),
    ("JobSatisfaction", IntegerType()),
    ("Attrition", StringType()),
)

JOB_ROLES = _schema(
    ("RoleID", LongType()),
    ("Department", StringType()),
    ("JobRole", StringType()),
    ("RoleLevel", IntegerType()),
    ("AnnualBasePay", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "employees": EMPLOYEES,
    "performance_reviews": PERFORMANCE_REVIEWS,
    "attendance": ATTENDANCE,
    "salary_history": SALARY_HISTORY,
    "employee_updates": EMPLOYEE_UPDATES,
    "job_roles": JOB_ROLES,
}

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "employees": "EmployeeID",
    "performance_reviews": "ReviewID",
    "attendance": "AttendanceID",
    "salary_history": "SalaryChangeID",
    "employee_updates": "ChangeID",
    "job_roles": "RoleID",
}

# The four core tables, dimension first, and the facts that refer to employees.
HR_TABLES = ("employees", "performance_reviews", "attendance", "salary_history")
FACT_TABLES = ("performance_reviews", "attendance", "salary_history")
