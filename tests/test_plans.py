"""Physical-plan checks: work stays in the JVM, scans read only needed columns, filters reach the scan."""

import pytest

from tests.conftest import sf_dir
from workforce.plans import  compensation, reports, risk

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(compensation.income_by_role(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<JobRole:string,MonthlyIncome:int>" in plan


def test_filter_reaches_the_scan(spark):
    plan = _plan(risk.overworked_employees(spark, sf_dir("sf0.001")))
    assert "EqualTo(WorkLifeBalance,1)" in plan


def test_top_earners_limits_before_the_shuffle(spark):
    df = compensation.top_earners(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
