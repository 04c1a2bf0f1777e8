"""Results stay exact when one key holds a third of all rows."""

import random

from pyspark.sql import functions as F

from workforce.operators.attendance import attendance_by_attrition
from workforce.operators.compensation import income_rank_quartile
from workforce.sources.schemas import ATTENDANCE


def test_attendance_means_with_a_hot_employee(spark):
    # Made-up attendance: employee 1 holds a third of the rows, with some repeated deliveries.
    rng = random.Random(5)
    employees = spark.createDataFrame([(i, "Yes" if i % 4 == 0 else " no") for i in range(1, 301)],
                                      "EmployeeID long, Attrition string")
    rows = []
    for i in range(3000):
        emp = 1 if i < 1000 else rng.randint(2, 300)
        rows.append((i, emp, 1 + i % 12, 2025, rng.randint(0, 8), rng.randint(0, 10), rng.randint(0, 20), 22, None))
    rows += [r for r in rows[:50]]
    att = spark.createDataFrame(rows, ATTENDANCE).withColumn("LoadedAt", F.current_timestamp())
    got = {r["Attrition"]: r for r in attendance_by_attrition(employees, att).collect()}
    flag = {i: ("Yes" if i % 4 == 0 else "No") for i in range(1, 301)}
    seen, sums = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        s = sums.setdefault(flag[r[1]], [0, 0])
        s[0] += r[4]
        s[1] += 1
    for k, (total, n) in sums.items():
        expected = int(total * 100 / n + 0.5 + 1e-12) / 100
        assert abs(got[k]["avg_monthly_leaves"] - expected) < 1e-9


def test_ranks_with_a_hot_department_and_tied_incomes(spark):
    # Made-up employees: one department holds most rows, many share one income.
    rows = [(i, "Big" if i % 10 else "Small", "R", 50000 if i % 3 == 0 else 40000 + i) for i in range(2000)]
    df = spark.createDataFrame(rows, "EmployeeID long, Department string, JobRole string, MonthlyIncome int")
    got = {r["EmployeeID"]: r for r in income_rank_quartile(df).collect()}
    for dept in ("Big", "Small"):
        members = sorted((r for r in rows if r[1] == dept), key=lambda r: (-r[3], r[0]))
        n = len(members)
        for pos, r in enumerate(members, start=1):
            rank = 1 + sum(1 for x in members if x[3] > r[3])
            base, rem = divmod(n, 4)
            tile = (pos - 1) // (base + 1) + 1 if pos <= rem * (base + 1) else rem + (pos - rem * (base + 1) - 1) // base + 1
            assert (got[r[0]]["income_rank_in_dept"], got[r[0]]["income_quartile"]) == (rank, tile)
