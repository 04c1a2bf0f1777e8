"""History, activity, repairs and drivers, against plain versions of the same and on odd rows."""

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.ml import drivers
from workforce.operators import activity, repair
from workforce.operators.history import employee_history
from workforce.plans import employees as jobs
from workforce.plans import quality
from workforce.sources import HR_TABLES, read_table, read_tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(jobs.employee_activity_profile, activity.EMPLOYEE_ACTIVITY_PROFILE_SQL), (quality.clean_hr_tables, repair.CLEAN_HR_TABLES_SQL)]
)
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, sf_dir(folder)), duck(sf_dir(folder), sql))


def test_clean_tables_stay_as_they_are(spark, scratch):
    tables = read_tables(spark, sf_dir("odd"), HR_TABLES)
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    log = repair.clean_hr_tables(spark, tables, first)
    assert log.count() > 0 and log.count() == log.select("table_name", "row_id", "column_name").distinct().count()
    clean = {name: spark.read.parquet(os.path.join(first, name)) for name in HR_TABLES}
    assert repair.clean_hr_tables(spark, clean, second).count() == 0
    for name, df in clean.items():
        again = spark.read.parquet(os.path.join(second, name))
        assert again.schema == df.schema == tables[name].schema and df.exceptAll(again).count() == 0 == again.exceptAll(df).count()


def test_rows_without_a_key_all_stay(spark):
    df = spark.createDataFrame([(None, 2), (None, 2), (1, 5), (1, 4), (1, None)], "k long, v int")
    assert sorted(map(str, repair.one_row_per_key(df.where("k IS NULL OR v > 0"), "k").collect())) == sorted(
        ["Row(k=1, v=4)", "Row(k=None, v=2)", "Row(k=None, v=2)"]
    )


def row_by_row_fit(x, y):
    """Gradient steps on single rows' likelihood, without grouping."""
    b, rate = np.zeros(x.shape[1]), 4 / np.linalg.eigvalsh(x.T @ x / len(x)).max()
    for _ in range(200_000):
        slope = x.T @ (y - 1 / (1 + np.exp(-(x @ b)))) / len(x)
        if np.abs(slope).max() < 1e-12:
            break
        b += rate * slope
    return b


def test_drivers_match_a_fit_to_single_rows(spark):
    people = read_table(spark, sf_dir("sf0.001"), "employees")
    found = {r["factor"]: r for r in drivers.attrition_drivers(people).collect()}
    flags = [F.coalesce(c, F.lit(False)).cast("int").alias(k) for k, c in drivers.risk_factors().items()]
    left = (F.lower(F.trim("Attrition")) == "yes").cast("int")
    rows = np.array(people.select(*flags, F.coalesce(left, F.lit(0))).collect(), float)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :-1]]), rows[:, -1]
    b = row_by_row_fit(x, y)
    p = 1 / (1 + np.exp(-(x @ b)))
    s = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    for k, name in enumerate(drivers.risk_factors(), 1):
        row = found[name]
        assert (row["employees"], row["leavers"]) == (x[:, k].sum(), y[x[:, k] == 1].sum())
        ratios = [np.exp(b[k] + z * s[k]) for z in (0, -1.96, 1.96)]
        assert np.allclose([row["odds_ratio"], row["odds_low"], row["odds_high"]], ratios, rtol=1e-6)


def test_constant_factors_and_endless_odds(spark):
    people = spark.createDataFrame(
        [("Yes", 1, None, 4, 1, "yes "), ("No", 1, None, 0, 9, "No"), ("Yes", 1, None, 5, 1, None), ("No", 1, None, 1, 2, "YES"), (None, 1, None, 9, 3, "Yes"), (None, 1, None, 9, 3, "?")],
        "OverTime string, WorkLifeBalance int, JobSatisfaction int, YearsSinceLastPromotion int, DistanceFromHomeKM int, Attrition string",
    )
    found = {r["factor"]: tuple(r)[1:] for r in drivers.attrition_drivers(people).collect()}
    assert found["poor_balance"] == (6, 3, None, None, None) and found["low_satisfaction"] == (0, 0, None, None, None)
    assert found["overtime"][:2] == (2, 1) and found["overtime"][2] > 0
    for none in (people.limit(0), people.withColumn("Attrition", F.lit("No"))):
        assert {tuple(r)[3:] for r in drivers.attrition_drivers(none).collect()} == {(None, None, None)}
