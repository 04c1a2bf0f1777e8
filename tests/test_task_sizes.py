"""What one task holds in memory stays bounded as tables grow."""

import pytest
from pyspark.sql import functions as F
from workforce.operators.quality import audit_table_integrity, check_foreign_keys
from workforce.sources import HR_TABLES, SCHEMAS
from workforce.sources.load import classify_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark):
    # Made-up rows: employee 1 has most of the facts, and one fact in ten names nobody.
    def rows(name, n):
        ids = F.when(F.col("id") % 10 == 9, F.col("id") + 1000).when(F.col("id") % 10 > 2, 1).otherwise(F.col("id"))
        known = {SCHEMAS[name].fields[0].name: F.col("id"), "Age": F.lit(30), "LoadedAt": F.lit("2025-02-01")}
        if name != "employees":
            known["EmployeeID"] = ids
        values = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        return spark.range(n).select(*values)

    return {name: rows(name, 200) for name in HR_TABLES}


def test_facts_are_counted_before_they_meet_the_employees(spark, tables):
    found = check_foreign_keys(tables)
    plan = _plan(found)
    assert "LeftAnti" not in plan and "Broadcast" not in plan
    assert {r["violations"] for r in found.collect()} == {20}
    assert {r["violations"] for r in audit_table_integrity(tables).where("check_name = 'duplicate_key'").collect()} == {0}


def test_rows_of_a_busy_employee_are_not_gathered_to_find_unknown_ones(spark, tables):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        checked = classify_rows(tables)["attendance"]
        assert "SortMergeJoin" not in _plan(checked)
        assert checked.where("_reason = 'orphan_employee'").count() == 20
    finally:
        spark.conf.set(limit, before)
