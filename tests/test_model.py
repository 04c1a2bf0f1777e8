"""Model pieces: code dictionary, exact split, class weights, AUC, personas and the forest."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.ml import  metrics, parts, pipeline
from workforce.plans import model as jobs


def test_auc_against_brute_force(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    df = spark.createDataFrame(rows, "label int, score double")
    assert metrics.roc_auc(df, "score", "label").first()["auc"] == 0.875
    import random

    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(metrics.roc_auc(df, "score", "label").first()["auc"] - brute) < 1e-12


@pytest.fixture
def fits(monkeypatch):
    """Trees and parts of the table in each fit of a forest."""
    seen, fit = [], RandomForestClassifier.fit

    def recorded(self, df):
        seen.append((self.getNumTrees(), df.rdd.getNumPartitions()))
        return fit(self, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", recorded)
    return seen


def test_parts_of_the_training_table_grow_in_number_not_in_size(spark, fits, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_A_TASK", 20)
    employees = jobs._employees(spark, sf_dir("sf0.001"))
    pipeline.fit_attrition_model(employees, num_trees=2, max_depth=2)
    assert fits == [(2, math.ceil(employees.count() / 20))]


def test_approximate_quartiles_rank_error(spark):
    from workforce.plans import compensation

    d = sf_dir("odd")
    approx = {r["Department"]: r for r in compensation.approx_compensation_quartiles(spark, d).collect()}
    incomes = {}
    for r in jobs._employees(spark, d).select("Department", "MonthlyIncome").collect():
        if r["MonthlyIncome"] is not None:
            incomes.setdefault(r["Department"], []).append(r["MonthlyIncome"])
    assert set(approx) == set(incomes)
    for dept, values in incomes.items():
        values.sort()
        n = len(values)
        row = approx[dept]
        assert row["n"] == n and row["q1"] <= row["median"] <= row["q3"]
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (dept, col)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_segment_attrition_counts_every_employee(spark):
    d = sf_dir("sf0.001")
    rows = jobs.segment_attrition(spark, d).collect()
    assert sum(r["headcount"] for r in rows) == jobs._employees(spark, d).count()
    assert all(0 <= r["left_count"] <= r["headcount"] for r in rows)
    assert {r["SegmentLabel"] for r in rows} - {None} == {
        "Stable Core", "High Performer / Flight Risk", "Disengaged", "Early-Career Builder"}


def test_model_dashboard_figures_are_consistent(spark):
    d = sf_dir("sf0.001")
    kpi = jobs.model_dashboard_kpis(spark, d).first()
    cube = {r["slice_id"]: r for r in jobs.model_sliced_kpis(spark, d).filter("slice_id = 7").collect()}
    total = cube[7]
    assert kpi["headcount"] == total["headcount"] == jobs._employees(spark, d).count()
    assert kpi["high_risk_count"] == total["high_risk_count"]
    assert abs(kpi["attrition_rate"] - total["attrition_rate"]) < 1e-12


def test_a_kept_model_scores_people_it_has_never_seen(spark, scratch):
    emp = jobs._employees(spark, sf_dir("sf0.001"))
    fitted = pipeline.fit_attrition_model(emp, num_trees=10)
    fitted.save(scratch)
    newer = emp.unionByName(emp.withColumns({"EmployeeID": F.col("EmployeeID") + 10**12, "JobRole": F.lit("A new role")}))
    scores = pipeline.score_current_employees(pipeline.AttritionModel.load(spark, scratch), newer).collect()
    assert len(scores) == 2 * emp.where(F.lower(F.trim("Attrition")) == "no").count()
    before = {r.EmployeeID: r.AttritionRiskScore for r in pipeline.score_current_employees(fitted, emp).collect()}
    assert all(abs(before[r.EmployeeID] - r.AttritionRiskScore) < 1e-12 for r in scores if r.EmployeeID in before)


def test_fits_follow_the_table(spark, scratch):
    emp = jobs._employees(spark, sf_dir("sf0.001"))
    emp.limit(300).write.parquet(f"{scratch}/employees.parquet")
    assert jobs.personas(spark, scratch).count() == 300
    emp.limit(100).withColumn("EmployeeID", F.col("EmployeeID") + 10**12).write.mode("append").parquet(f"{scratch}/employees.parquet")
    assert jobs.personas(spark, scratch).count() == 400


def test_band_transitions_cover_people_current_in_both_snapshots(spark):
    d = sf_dir("sf0.001")
    moves = jobs.risk_band_transitions(spark, d)
    later = jobs._later_employees(spark, d)
    current = lambda df: df.where(F.lower(F.trim("Attrition")) == "no").select("EmployeeID")
    assert moves.count() == current(later).join(current(jobs._employees(spark, d)), "EmployeeID").count() > 0
    assert moves.where("score_before NOT BETWEEN 0 AND 1 OR score_after NOT BETWEEN 0 AND 1").count() == 0
    assert jobs.score_later_snapshot(spark, d).count() == current(later).count()
