"""Integrity audit, report datasets, validated load and change-feed merge."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.operators import quality as quality_ops
from workforce.operators import reports as report_ops
from workforce.plans import quality, reports
from workforce.sources import HR_TABLES, SCHEMAS, read_table
from workforce.sources.load import load_hr_tables
from workforce.sources.schemas import EMPLOYEES, EMPLOYEE_UPDATES
from workforce.streaming.employee_merge import EmployeeTable

SQL_CASES = [
    (quality.audit_table_integrity, quality_ops.AUDIT_TABLE_INTEGRITY_SQL),
    (reports.dataset_summary, report_ops.DATASET_SUMMARY_SQL),
    (reports.department_summary_workbook, report_ops.DEPARTMENT_SUMMARY_WORKBOOK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_oracle_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql))


def test_workbook_company_row_averages_department_means(spark):
    # Made-up employees for the test.
    rows = [(1, 30, "A", 100, 1, "No"), (2, 30, "B", 200, 1, "Yes"), (3, 30, "B", 200, 1, "No"),
            (4, 30, "B", 200, 1, "No")]
    emp = spark.createDataFrame(rows, "EmployeeID long, Age int, Department string, MonthlyIncome int, "
                                      "TenureYears int, Attrition string")
    out = {r["Department"]: r for r in report_ops.department_summary_with_total(emp).collect()}
    assert out["Company-wide"]["Avg_Monthly_Income"] == 150.0
    assert out["Company-wide"]["Headcount"] == 4 and out["Company-wide"]["Employees_Left"] == 1
    assert out["Company-wide"]["Attrition_Rate_Pct"] == 25.0


def test_load_rejects_and_counts(spark, scratch):
    d = sf_dir("odd")
    tables = {t: read_table(spark, d, t) for t in ("employees", "performance_reviews", "attendance", "salary_history")}
    counts = {r["table_name"]: r for r in load_hr_tables(spark, tables, scratch).collect()}
    for t, df in tables.items():
        assert counts[t]["rows_read"] == df.count()
        assert counts[t]["rows_read"] == counts[t]["rows_loaded"] + counts[t]["rows_quarantined"]
    att = spark.read.parquet(f"{scratch}/attendance")
    assert att.count() == att.select("AttendanceID").distinct().count()
    # The kept attendance copy is the earliest one.
    earliest = tables["attendance"].groupBy("AttendanceID").agg(F.min("LoadedAt").alias("m"))
    assert att.join(earliest, "AttendanceID").filter(F.col("LoadedAt") != F.col("m")).count() == 0
    emp_ids = spark.read.parquet(f"{scratch}/employees").select("EmployeeID")
    orphans = att.filter(F.col("EmployeeID").isNotNull()).join(emp_ids, "EmployeeID", "left_anti").count()
    assert orphans == 0
    sal = spark.read.parquet(f"{scratch}/salary_history")
    assert dict(sal.dtypes)["MonthlyIncome"] == "int"
    # A rerun writes the same tables.
    before = sorted(att.collect())
    load_hr_tables(spark, tables, scratch)
    assert sorted(spark.read.parquet(f"{scratch}/attendance").collect()) == before


# Employees and feed rows below are made up for the tests.
def _employee(eid, dept="Sales", role="Sales Executive", income=100, attrition="No"):
    return (eid, 30, "Male", "Single", dept, role, "Bachelor's", dt.date(2020, 1, 1), 5, "Non-Travel", 5, income,
            1, 1, 3, 3, 3, "No", 3, 2, attrition)


def _change(cid, eid, op, day, dept=None, role=None, income=None, attrition=None):
    return (cid, eid, op, dt.datetime(2025, 1, day), dept, role, income, None, None, None, attrition)


def test_weighted_company_row_uses_all_employees(spark):
    # Made-up employees for the test.
    rows = [(1, 30, "A", 100, 1, "No"), (2, 30, "B", 200, 3, "Yes"), (3, 30, "B", 200, 1, "No"),
            (4, 30, "B", 200, 1, "No")]
    emp = spark.createDataFrame(rows, "EmployeeID long, Age int, Department string, MonthlyIncome int, "
                                      "TenureYears int, Attrition string")
    out = {r["Department"]: r for r in report_ops.department_summary_with_total(emp, weighted=True).collect()}
    assert out["Company-wide"]["Avg_Monthly_Income"] == 175.0 and out["Company-wide"]["Avg_Tenure_Years"] == 1.5
    assert out["B"]["Headcount"] == 3 and out["Company-wide"]["Headcount"] == 4


def test_check_parts_make_up_the_audit(spark):
    from workforce.sources import HR_TABLES, read_tables

    tables = read_tables(spark, sf_dir("odd"), HR_TABLES)
    keys = {(r[0], r[1]): r[2] for r in quality_ops.check_primary_keys(tables).collect()}
    refs = {(r[0], r[1]): r[2] for r in quality_ops.check_foreign_keys(tables).collect()}
    doms = {(r[0], r[1]): r[2] for r in quality_ops.check_column_domains(tables).collect()}
    audit = {(r[0], r[1]): r[2] for r in quality_ops.audit_table_integrity(tables).collect()}
    assert {**keys, **refs, **doms} == audit
    assert {c for _, c in keys} == {"null_key", "duplicate_key"} and {c for _, c in refs} == {"orphan_employee"}
    assert keys[("performance_reviews", "duplicate_key")] > 0 and refs[("attendance", "orphan_employee")] > 0


def test_published_tables_answer_sql(spark):
    from workforce.sources.load import publish_tables

    emp = read_table(spark, sf_dir("sf0.001"), "employees")
    publish_tables({"employees": emp}, prefix="published_")
    n = spark.sql("SELECT COUNT(*) AS n FROM published_employees").first()["n"]
    assert n == emp.count()


def test_merge_across_batches_keeps_newest_and_deletions(spark, scratch):
    emp = spark.createDataFrame([_employee(1), _employee(2)], EMPLOYEES)
    table = EmployeeTable(spark, scratch)
    table.initialize(emp)
    table.merge(spark.createDataFrame(
        [_change(10, 1, "update", 20, income=300), _change(11, 2, "delete", 5)], EMPLOYEE_UPDATES))
    # A change that took effect earlier arrives later: it must not overwrite the newer income.
    table.merge(spark.createDataFrame(
        [_change(12, 1, "update", 3, income=150, dept="HR", role="HR Manager"), _change(13, 2, "update", 9, income=1)],
        EMPLOYEE_UPDATES))
    out = {r["EmployeeID"]: r for r in table.table().collect()}
    assert set(out) == {1}
    assert out[1]["MonthlyIncome"] == 300 and out[1]["Department"] == "HR"
    last, ignored = table.progress()
    # Employee 2 was deleted, not unknown.
    assert last == 13 and ignored == 0


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_load_keeps_the_copy_that_can_be_loaded(spark, scratch):
    # Made-up copies of one employee, one of them without an age, and a salary with a decimal part.
    people = spark.createDataFrame([(1, None, *_employee(1)[2:]), _employee(1), _employee(2)], EMPLOYEES)
    tables = {t: read_table(spark, sf_dir("sf0.001"), t).limit(0) for t in HR_TABLES} | {"employees": people}
    tables["salary_history"] = spark.createDataFrame([(5, 99, None, 10.5, "Hike"), (6, 1, None, 10.5, "Hike")], SCHEMAS["salary_history"])
    counts = {r.table_name: (r.rows_loaded, r.rows_quarantined) for r in load_hr_tables(spark, tables, scratch).collect()}
    assert counts == {"employees": (2, 1), "salary_history": (1, 1), "attendance": (0, 0), "performance_reviews": (0, 0)}
    assert spark.read.parquet(f"{scratch}/employees").where("Age IS NULL").count() == 0
    assert spark.read.parquet(f"{scratch}/salary_history").first()["MonthlyIncome"] == 11
    assert "10.5" in spark.read.parquet(f"{scratch}/quarantine").where("table_name = 'salary_history'").first()["record"]
