"""Streaming and incremental jobs: exact results, restarts and batch-size independence."""

import os
import shutil

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from workforce.sources import read_table
from workforce.sources.schemas import ATTENDANCE
from workforce.streaming import attendance_load, attendance_totals, attrition_events
from workforce.streaming.attendance_load import IncrementalAttendanceLoad
from workforce.streaming.attendance_totals import AttendanceMonthlyTotals
from workforce.streaming.attrition_events import AttritionEventsStream


def test_attendance_totals_match_sql(spark, scratch):
    d = sf_dir("odd")
    job = AttendanceMonthlyTotals(spark, os.path.join(scratch, "state"))
    job.run(os.path.join(d, "attendance.parquet"))
    assert_same_rows(job.totals(), duck(d, attendance_totals.ATTENDANCE_STREAM_MONTHLY_TOTALS_SQL))


def test_attendance_totals_survive_restart_and_split_files(spark, scratch):
    # Split the table into three files that arrive one per batch, with a restart in between.
    d = sf_dir("odd")
    rows = read_table(spark, d, "attendance").withColumn("_part", F.pmod(F.col("AttendanceID"), F.lit(3)))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    for part in range(3):
        rows.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(scratch, f"p{part}"))
        produced = [f for f in os.listdir(os.path.join(scratch, f"p{part}")) if f.endswith(".parquet")]
        shutil.copy(os.path.join(scratch, f"p{part}", produced[0]), os.path.join(incoming, f"part{part}.parquet"))
        job = AttendanceMonthlyTotals(spark, os.path.join(scratch, "state"))
        job.run(incoming)
    assert_same_rows(job.totals(), duck(d, attendance_totals.ATTENDANCE_STREAM_MONTHLY_TOTALS_SQL))
    assert job.late_rows().count() == job.totals().agg(F.sum("late_rows")).first()[0]


def test_attrition_events_match_sql_and_rerun(spark, scratch):
    d = sf_dir("odd")
    job = AttritionEventsStream(spark, scratch)
    job.run(os.path.join(d, "employee_updates.parquet"))
    job.run(os.path.join(d, "employee_updates.parquet"))  # nothing new: nothing counted twice
    assert_same_rows(job.monthly(), duck(d, attrition_events.ATTRITION_EVENTS_STREAM_SQL), ordered=True)


def test_incremental_load_matches_sql_for_any_batching(spark, scratch):
    d = sf_dir("odd")
    source = read_table(spark, d, "attendance")
    expected = duck(d, attendance_load.INCREMENTAL_ATTENDANCE_LOAD_SQL)
    wide = IncrementalAttendanceLoad(spark, os.path.join(scratch, "wide"), window_days=90)
    wide.run(source)
    assert_same_rows(wide.table(), expected)
    narrow = IncrementalAttendanceLoad(spark, os.path.join(scratch, "narrow"), window_days=20)
    assert narrow.run(source, max_windows=4) == 4  # stop part-way, as a crash would
    narrow.run(source)
    assert_same_rows(narrow.table(), expected)
    table = narrow.table()
    assert table.count() == table.select("AttendanceID").distinct().count()
    bad = narrow.quarantine().filter(F.col("Month").between(1, 12) & F.col("Year").isNotNull()).count()
    assert bad == 0 and narrow.quarantine().count() > 0
    assert list(table.columns) == ATTENDANCE.fieldNames()


def test_a_growing_table_loads_as_if_it_had_been_whole(spark, scratch):
    source = read_table(spark, sf_dir("odd"), "attendance")
    middle = source.agg(F.expr("percentile_approx(unix_micros(LoadedAt), 0.5)")).first()[0]
    load = IncrementalAttendanceLoad(spark, scratch, window_days=90)
    load.run(source.where(F.unix_micros("LoadedAt") < middle))
    load.run(source)
    assert_same_rows(load.table(), duck(sf_dir("odd"), attendance_load.INCREMENTAL_ATTENDANCE_LOAD_SQL))


def test_empty_tables_give_empty_results(spark, scratch):
    source = spark.createDataFrame([], ATTENDANCE)
    load = IncrementalAttendanceLoad(spark, os.path.join(scratch, "load"))
    assert load.run(source) == 0 and load.table().count() == load.quarantine().count() == 0
    source.write.parquet(os.path.join(scratch, "attendance.parquet"))
    job = AttendanceMonthlyTotals(spark, os.path.join(scratch, "state"))
    job.run(os.path.join(scratch, "attendance.parquet"))
    assert job.totals().count() == 0


def test_folder_tables_stream_by_path_and_by_uri(spark, scratch):
    folder = os.path.join(scratch, "employee_updates.parquet")
    read_table(spark, sf_dir("sf0.001"), "employee_updates").repartition(3).write.parquet(folder)
    found = []
    for k, path in enumerate((folder, f"file://{folder}")):
        job = AttritionEventsStream(spark, os.path.join(scratch, f"state{k}"))
        job.run(path)
        found.append(job.events().count())
    assert found[0] == found[1] > 0
