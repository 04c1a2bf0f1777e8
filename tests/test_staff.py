"""Retention, movements, attendance before exits, pay gaps and anonymous rows, against SQL and plain versions."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.ml.pay_gap import adjusted_pay_gap
from workforce.operators import anonymity, before_exit, headcount as headcount_ops
from workforce.plans import attendance, employees, headcount
from workforce.sources import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize(
    "job, sql",
    [
        (headcount.retention_by_tenure, headcount_ops.RETENTION_BY_TENURE_SQL),
        (attendance.attendance_before_exit, before_exit.ATTENDANCE_BEFORE_EXIT_SQL),
        (employees.anonymous_extract, anonymity.ANONYMOUS_EXTRACT_SQL),
    ],
    ids=["retention", "before_exit", "anonymous"],
)
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, sf_dir(folder)), duck(sf_dir(folder), sql))


def plain_gap(rows):
    """One regression on all rows, with a column for every department and role."""
    rows = [r for r in rows if (r["Attrition"] or "").strip().lower() == "no" and (r["MonthlyIncome"] or 0) > 0 and r["Gender"] and r["TenureYears"] is not None]
    pairs = {p: i for i, p in enumerate(dict.fromkeys((r["Department"], r["JobRole"]) for r in rows))}
    others = sorted({r["Gender"] for r in rows} - {"Male"})
    x = np.zeros((len(rows), len(pairs) + 1 + len(others)))
    for i, r in enumerate(rows):
        x[i, pairs[r["Department"], r["JobRole"]]] = 1
        x[i, len(pairs)] = r["TenureYears"]
        if r["Gender"] != "Male":
            x[i, len(pairs) + 1 + others.index(r["Gender"])] = 1
    pay = np.array([r["MonthlyIncome"] for r in rows], float)
    b, *_ = np.linalg.lstsq(x, np.log(pay), rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((np.log(pay) - x @ b) ** 2).sum() / (len(x) - x.shape[1]))
    is_male = np.array([r["Gender"] == "Male" for r in rows])
    for k, gender in enumerate(others, len(pairs) + 1):
        one = x[:, k] == 1
        yield gender, one.sum(), 100 * (pay[one].mean() / pay[is_male].mean() - 1), *(100 * (math.exp(b[k] + z * errors[k]) - 1) for z in (0, -1.96, 1.96))


@FOLDERS
def test_pay_gap_matches_one_large_regression(spark, folder):
    people = read_table(spark, sf_dir(folder), "employees")
    found, plain = sorted(map(tuple, adjusted_pay_gap(people).collect())), list(plain_gap(people.collect()))
    assert [r[0] for r in found] == [r[0] for r in plain] and found
    assert np.allclose([r[1:] for r in found], [r[1:] for r in plain], rtol=1e-6, atol=1e-6)


def test_pay_gaps_that_the_data_leave_open(spark):
    schema = "Department string, JobRole string, Gender string, TenureYears int, MonthlyIncome int, Attrition string"
    gap = lambda rows: [tuple(r) for r in adjusted_pay_gap(spark.createDataFrame(rows, schema)).collect()]
    assert gap([]) == [] == gap([("A", "R", "Male", 1, 10, "No")])
    # Men and women share no role; then nobody is a man; then all have one tenure, which leaves the gap known.
    assert gap([("A", "R", "Male", 1, 10, "No"), ("A", "S", "Female", 2, 5, "no ")]) == [("Female", 1, -50.0, None, None, None)]
    assert gap([("A", "R", "Female", 1, 10, "No"), ("A", "R", "Female", 2, 5, "No")]) == [("Female", 2, None, None, None, None)]
    (row,) = gap([("A", None, g, 3, pay, "No") for g, pay in (("Male", 100), ("Male", 100), ("Female", 80), ("Female", 80))])
    assert row[:2] == ("Female", 2) and np.allclose(row[2:], -20)


@FOLDERS
def test_anonymous_rows_are_never_alone(spark, folder, scratch):
    found = employees.anonymous_extract(spark, sf_dir(folder), scratch)
    assert found.groupBy(*anonymity.GROUPING).count().where("count < 5").count() == 0
    withheld = spark.read.option("header", True).csv(f"{scratch}/withheld").first()["withheld_employees"]
    assert found.count() + int(withheld) == read_table(spark, sf_dir(folder), "employees").count()
