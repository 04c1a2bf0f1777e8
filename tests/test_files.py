"""CSV exchange files and the report and model outputs written to disk."""

import csv
import io
import os
import random

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from workforce.ml import pipeline
from workforce.plans import reports
from workforce.sources import read_table


def _csv_files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".csv"))


def test_department_workbook_files(spark, scratch):
    paths = reports.write_department_workbook(spark, sf_dir("sf0.001"), scratch)
    for p in paths.values():
        assert _csv_files(p)
    with open(os.path.join(paths["summary"], _csv_files(paths["summary"])[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("Department,Headcount,Employees_Left")
    assert lines[-1].startswith("Company-wide,")


def test_model_outputs(spark, scratch):
    emp = read_table(spark, sf_dir("sf0.001"), "employees")
    fitted = pipeline.fit_attrition_model(emp, num_trees=20)
    risk = pipeline.score_current_employees(fitted, emp)
    high = pipeline.write_risk_table(risk, os.path.join(scratch, "risk"))
    assert high == risk.filter(F.col("RiskCategory") == "High").count()
    back = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(scratch, "risk"))
    assert back.count() == risk.count() and back.columns == list(pipeline.RISK_COLUMNS)
    paths = pipeline.write_model_report(fitted, pipeline.evaluate(fitted), os.path.join(scratch, "report"))
    text = spark.read.text(paths["report"]).collect()
    assert any("roc_auc" in r.value for r in text)
    assert spark.read.option("header", True).csv(paths["confusion_matrix"]).count() == 4
    assert spark.read.option("header", True).csv(paths["feature_importance"]).count() == 12
    segmented = pipeline.segment_employees(emp, restarts=2)
    seg_paths = pipeline.write_segments(segmented, emp, os.path.join(scratch, "segments"))
    assert spark.read.option("header", True).csv(seg_paths["segments"]).count() == emp.count()
    assert spark.read.option("header", True).csv(seg_paths["profiles"]).count() == 4


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from workforce import cli

    assert "attrition_by_department" in cli.jobs() and "score_attrition_risk" in cli.jobs()
    assert cli.main(["list"]) == 0
    assert "income_rank_quartile" in capsys.readouterr().out
    assert cli.main(["run", "attrition_overall", "--tables", sf_dir("sf0.001"), "--show", "1"]) == 0


def test_jobs_write_their_report_files(spark, scratch):
    from workforce.plans import model

    d = sf_dir("sf0.001")
    risk = model.score_attrition_risk(spark, d, out_dir=os.path.join(scratch, "risk"))
    back = spark.read.option("header", True).csv(os.path.join(scratch, "risk"))
    assert back.count() == risk.count()
    model.evaluate_attrition_model(spark, d, out_dir=os.path.join(scratch, "metrics"))
    assert spark.read.text(os.path.join(scratch, "metrics", "model_metrics")).count() > 10
    reports.department_summary_workbook(spark, d, out_dir=os.path.join(scratch, "book"))
    assert _csv_files(os.path.join(scratch, "book", "summary"))
