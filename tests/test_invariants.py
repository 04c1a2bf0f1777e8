"""Results do not depend on partitioning, and group counts add up to the table."""

from collections import Counter

import pytest

from tests.conftest import sf_dir
from workforce.operators import attendance, attrition, compensation, headcount, performance
from workforce.sources import read_table

EMPLOYEE_OPS = [
    attrition.attrition_by_department,
    attrition.attrition_by_factors,
    attrition.eda_snapshot,
    compensation.income_rank_quartile,
    compensation.top_earners,
    compensation.compensation_distribution,
    headcount.cumulative_hires,
]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("op", EMPLOYEE_OPS, ids=[o.__name__ for o in EMPLOYEE_OPS])
def test_same_result_for_any_partitioning(spark, op):
    emp = read_table(spark, sf_dir("odd"), "employees")
    assert _rows(op(emp.repartition(7))) == _rows(op(emp.repartition(2, "Department")))


def test_fact_queries_for_any_partitioning(spark):
    d = sf_dir("odd")
    emp, rev, att = (read_table(spark, d, t) for t in ("employees", "performance_reviews", "attendance"))
    a = performance.rating_below_own_average(emp.repartition(5), rev.repartition(9))
    b = performance.rating_below_own_average(emp.repartition(3, "Department"), rev.repartition(2))
    assert _rows(a) == _rows(b)
    a = attendance.attendance_by_attrition(emp.repartition(4), att.repartition(11))
    b = attendance.attendance_by_attrition(emp.repartition(1), att.repartition(3, "Month"))
    assert _rows(a) == _rows(b)


def test_group_counts_add_up(spark):
    emp = read_table(spark, sf_dir("odd"), "employees")
    n = emp.count()
    assert sum(r["headcount"] for r in attrition.attrition_by_department(emp).collect()) == n
    assert sum(r["headcount"] for r in attrition.attrition_by_commute(emp).collect()) == n
    assert sum(r["headcount"] for r in headcount.tenure_by_education(emp).collect()) == n
    hires = headcount.cumulative_hires(emp).collect()
    assert hires[-1]["running_headcount"] == n
