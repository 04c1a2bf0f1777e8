"""Queries checked against oracle SQL run by DuckDB over the same tables."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.operators import attendance as att_ops
from workforce.operators import catalogue as catalogue_ops
from workforce.operators import compensation as comp_ops
from workforce.operators import headcount as head_ops
from workforce.operators import performance as perf_ops
from workforce.operators import risk as risk_ops
from workforce.plans import attendance, catalogue, compensation, headcount, performance, risk

CASES = [
    (compensation.income_by_role, comp_ops.INCOME_BY_ROLE_SQL, False),
    (compensation.above_department_income, comp_ops.ABOVE_DEPARTMENT_INCOME_SQL, False),
    (compensation.stagnant_salaries, comp_ops.STAGNANT_SALARIES_SQL, True),
    (compensation.income_rank_quartile, comp_ops.INCOME_RANK_QUARTILE_SQL, False),
    (compensation.top_earners, comp_ops.TOP_EARNERS_SQL, False),
    (compensation.compensation_distribution, comp_ops.COMPENSATION_DISTRIBUTION_SQL, False),
    (headcount.tenure_by_education, head_ops.TENURE_BY_EDUCATION_SQL, False),
    (headcount.cumulative_hires, head_ops.CUMULATIVE_HIRES_SQL, True),
    (headcount.headcount_share, head_ops.HEADCOUNT_SHARE_SQL, False),
    (risk.overworked_employees, risk_ops.OVERWORKED_EMPLOYEES_SQL, False),
    (performance.rating_below_own_average, perf_ops.RATING_BELOW_OWN_AVERAGE_SQL, False),
    (performance.top_feedback_roles, perf_ops.TOP_FEEDBACK_ROLES_SQL, True),
    (performance.largest_rating_drops, perf_ops.LARGEST_RATING_DROPS_SQL, True),
    (attendance.attendance_by_attrition, att_ops.ATTENDANCE_BY_ATTRITION_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, folder, job, sql, ordered):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql), ordered=ordered)


ADDED = [
    (catalogue.pay_against_role_base, catalogue_ops.PAY_AGAINST_ROLE_BASE_SQL, True),
    (catalogue.uncatalogued_roles, catalogue_ops.UNCATALOGUED_ROLES_SQL, False),
    (attendance.attendance_monthly_trend, att_ops.ATTENDANCE_MONTHLY_TREND_SQL, True),
    (attendance.late_attendance_share, att_ops.LATE_ATTENDANCE_SHARE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_queries_match_oracle_sql(spark, folder, job, sql, ordered):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d, sql), ordered=ordered)


def test_salary_raises_against_brute_force(spark):
    import pandas as pd

    d = sf_dir("odd")
    got = {r["Department"]: r for r in compensation.salary_raise_by_department(spark, d).collect()}
    sal = duck(d, "SELECT DISTINCT * FROM salary_history WHERE EmployeeID IS NOT NULL AND EffectiveDate IS NOT NULL "
                  "AND MonthlyIncome IS NOT NULL")
    emp = duck(d, "SELECT EmployeeID, Department FROM employees")
    sal = sal.sort_values(["EmployeeID", "EffectiveDate", "SalaryChangeID"])
    sal["prev"] = sal.groupby("EmployeeID")["MonthlyIncome"].shift(1)
    sal = sal[sal["prev"] > 0].copy()
    sal["raise_pct"] = (sal["MonthlyIncome"] - sal["prev"]) * 100.0 / sal["prev"]
    joined = sal.merge(emp, on="EmployeeID")
    for dept, grp in joined.groupby("Department", dropna=False):
        key = None if pd.isna(dept) else dept
        row = got[key]
        assert row["raises"] == len(grp)
        assert abs(row["mean_raise_pct"] - grp["raise_pct"].mean()) < 1e-9
        assert abs(row["cut_share"] - (grp["raise_pct"] < 0).mean()) < 1e-12
        values = sorted(grp["raise_pct"])
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - row["approx_median_raise_pct"]) < 1e-12]
        assert ranks and min(abs(r - 0.5 * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_rule_based_risk_points_and_categories(spark):
    # (OverTime, WorkLifeBalance, JobSatisfaction, YearsSinceLastPromotion, DistanceFromHomeKM, Attrition)
    rows = [
        (1, None, None, None, None, None, "No"),
        (2, " yes", 1, 0, 4, 26, " NO "),
        (3, "Yes", 1, 2, 4, 25, "No"),
        (4, "No", 1, 3, 4, 25, "no"),
        (5, "No", 2, 2, 3, 25, "No"),
        (6, "Yes", 1, 1, 9, 99, "Yes"),
        (7, "Yes", 1, 1, 9, 99, None),
    ]
    names = "EmployeeID long, OverTime string, WorkLifeBalance int, JobSatisfaction int, YearsSinceLastPromotion int, DistanceFromHomeKM int, Attrition string"
    people = spark.createDataFrame(rows, names).selectExpr("*", "'D' AS Department", "'R' AS JobRole", "1 AS MonthlyIncome")
    found = [(r.EmployeeID, r.risk_score, r.risk_category) for r in risk_ops.rule_based_risk(people).collect()]
    assert found == [(2, 5, "High Risk"), (3, 4, "High Risk"), (4, 2, "Medium Risk"), (5, 1, "Low Risk"), (1, 0, "Low Risk")]
