"""Pay: means by role, pay above the department mean, salary growth, pay ranks and spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import round_ratio
from workforce.operators.joins import small_side
from workforce.operators.ordering import ntile_of, with_position


def income_by_role(employees: DataFrame) -> DataFrame:
    """Mean monthly income (whole units, half away from zero) and headcount per job role.

    Leavers are included; the mean skips NULL incomes and is NULL when a role has none.
    """
    return (
        employees.groupBy("JobRole")
        .agg(
            F.sum(F.col("MonthlyIncome").cast("long")).alias("_sum"),
            F.count("MonthlyIncome").alias("_n"),
            F.count(F.lit(1)).alias("headcount"),
        )
        .select("JobRole", round_ratio("_sum", "_n", 0).alias("avg_income"), "headcount")
        .orderBy(F.desc_nulls_last("avg_income"), F.asc_nulls_first("JobRole"))
    )


INCOME_BY_ROLE_SQL = """
SELECT JobRole,
       CASE WHEN COUNT(MonthlyIncome) > 0 THEN
         CAST((2 * SUM(CAST(MonthlyIncome AS HUGEINT)) + COUNT(MonthlyIncome)) // (2 * COUNT(MonthlyIncome)) AS DOUBLE)
       END AS avg_income,
       COUNT(*) AS headcount
FROM employees
GROUP BY JobRole
ORDER BY avg_income DESC
"""


def above_department_income(employees: DataFrame) -> DataFrame:
    """Employees paid strictly more than their department's exact mean income.

    The comparison is ``income x n > total`` in whole numbers, so the mean is
    never rounded.  The per-department totals are counted and broadcast while
    they are few, so the employees are not shuffled by department.
    """
    known = employees.filter(F.col("Department").isNotNull())
    totals = known.groupBy("Department").agg(
        F.sum(F.col("MonthlyIncome").cast("long")).alias("_total"), F.count("MonthlyIncome").alias("_n")
    )
    return (
        known.filter(F.col("MonthlyIncome").isNotNull())
        .join(small_side(totals), "Department")
        .filter(F.col("MonthlyIncome").cast("decimal(38,0)") * F.col("_n") > F.col("_total"))
        .select("EmployeeID", "Department", "MonthlyIncome")
        .orderBy("Department", F.desc("MonthlyIncome"), "EmployeeID")
    )


ABOVE_DEPARTMENT_INCOME_SQL = """
SELECT e.EmployeeID, e.Department, e.MonthlyIncome
FROM employees e
WHERE e.Department IS NOT NULL AND e.MonthlyIncome IS NOT NULL
  AND e.MonthlyIncome > (SELECT AVG(CAST(e2.MonthlyIncome AS HUGEINT)) FROM employees e2 WHERE e2.Department = e.Department)
ORDER BY e.Department, e.MonthlyIncome DESC
"""


def stagnant_salaries(salary_history: DataFrame, max_pct: float = 10, n: int = 20) -> DataFrame:
    """The ``n`` employees with the smallest growth from lowest to highest recorded salary.

    ``starting_salary`` and ``latest_salary`` are the minimum and maximum amounts,
    so a pay cut reads as growth.  Growth is rounded to 1 place before the
    ``< max_pct`` test.  Repeated rows share a SalaryChangeID and carry the same
    amount, and a minimum or maximum does not change with repeats, so no
    de-duplication shuffle is needed.
    """
    amount = F.round(F.col("MonthlyIncome")).cast("long")
    growth = (
        salary_history.filter(F.col("EmployeeID").isNotNull() & F.col("MonthlyIncome").isNotNull())
        .groupBy("EmployeeID")
        .agg(F.min(amount).alias("starting_salary"), F.max(amount).alias("latest_salary"))
        .filter(F.col("starting_salary") > 0)
        .withColumn(
            "pct_growth",
            round_ratio(F.col("latest_salary") - F.col("starting_salary"), F.col("starting_salary"), 1, scale=100),
        )
    )
    return growth.filter(F.col("pct_growth") < F.lit(float(max_pct))).orderBy("pct_growth", "EmployeeID").limit(n)


STAGNANT_SALARIES_SQL = """
WITH s AS (
  SELECT EmployeeID, MIN(CAST(round(MonthlyIncome) AS BIGINT)) AS starting_salary,
         MAX(CAST(round(MonthlyIncome) AS BIGINT)) AS latest_salary
  FROM (SELECT DISTINCT * FROM salary_history)
  WHERE EmployeeID IS NOT NULL AND MonthlyIncome IS NOT NULL
  GROUP BY EmployeeID),
g AS (
  SELECT *, CAST((2 * 1000 * (latest_salary - starting_salary) + starting_salary) // (2 * starting_salary) AS DOUBLE) / 10
            AS pct_growth
  FROM s WHERE starting_salary > 0)
SELECT * FROM g WHERE pct_growth < 10 ORDER BY pct_growth, EmployeeID LIMIT 20
"""


def income_rank_quartile(employees: DataFrame, tiles: int = 4) -> DataFrame:
    """Rank with gaps and quartile of each employee's income within the department.

    Rank 1 is the highest paid and NULL incomes rank last, tied among
    themselves.  The quartile numbers rows by income descending, then
    EmployeeID, into ``tiles`` near-equal tiles, larger first.  Positions come
    from :func:`with_position`, so a large department is spread over many
    tasks; the rank of a tie group is the position of its first row.
    """
    order = [F.desc_nulls_last("MonthlyIncome"), F.asc("EmployeeID")]
    # The positions are materialised, so only the needed columns go in.
    needed = employees.select("EmployeeID", "Department", "JobRole", "MonthlyIncome")
    placed = with_position(needed, order, ["Department"], name="_pos", size_name="_size")
    first_of_tie = placed.groupBy("Department", "MonthlyIncome").agg(F.min("_pos").alias("_first")).select(
        F.col("Department").alias("_t_dept"), F.col("MonthlyIncome").alias("_t_income"), "_first"
    )
    cond = [
        F.col("Department").eqNullSafe(F.col("_t_dept")),
        F.col("MonthlyIncome").eqNullSafe(F.col("_t_income")),
    ]
    return placed.join(first_of_tie, cond).select(
        "EmployeeID",
        "Department",
        "JobRole",
        "MonthlyIncome",
        F.col("_first").cast("int").alias("income_rank_in_dept"),
        ntile_of(F.col("_pos"), F.col("_size"), tiles).alias("income_quartile"),
    )


INCOME_RANK_QUARTILE_SQL = """
SELECT EmployeeID, Department, JobRole, MonthlyIncome,
       CAST(RANK() OVER (PARTITION BY Department ORDER BY MonthlyIncome DESC NULLS LAST) AS INTEGER) AS income_rank_in_dept,
       CAST(NTILE(4) OVER (PARTITION BY Department ORDER BY MonthlyIncome DESC NULLS LAST, EmployeeID) AS INTEGER)
         AS income_quartile
FROM employees
"""


def top_earners(employees: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-paid rows per department; ties do not extend the list.

    Filtering on ``row_number`` lets Spark keep only the top ``n`` per
    department inside each task before the shuffle, so the exchange carries a
    few rows per department whatever the table size.
    """
    w = Window.partitionBy("Department").orderBy(F.desc_nulls_last("MonthlyIncome"), F.asc("EmployeeID"))
    return (
        employees.select("EmployeeID", "Department", "JobRole", "MonthlyIncome")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
    )


TOP_EARNERS_SQL = """
SELECT * FROM (
  SELECT EmployeeID, Department, JobRole, MonthlyIncome,
         CAST(ROW_NUMBER() OVER (PARTITION BY Department ORDER BY MonthlyIncome DESC NULLS LAST, EmployeeID) AS INTEGER) AS rn
  FROM employees)
WHERE rn <= 3
"""


def compensation_distribution(employees: DataFrame, by: str = "Department") -> DataFrame:
    """Box-plot statistics of monthly income per group.

    Everything is computed from the number of employees per group and distinct
    income, which is far smaller than the table.  Quartiles interpolate linearly
    at position 1 + p(n - 1).  Whiskers
    are the extreme incomes inside the 1.5 IQR fences; outliers lie outside.
    """
    incomes = employees.filter(F.col("MonthlyIncome").isNotNull()).groupBy(by, "MonthlyIncome").agg(F.count(F.lit(1)).alias("_k"))
    incomes = incomes.checkpoint()
    stats = incomes.groupBy(by).agg(
        F.sum("_k").alias("n"),
        F.min("MonthlyIncome").alias("min_income"),
        F.max("MonthlyIncome").alias("max_income"),
        F.percentile(F.col("MonthlyIncome"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_k")).alias("_q"),
    )
    stats = stats.select(
        by,
        "n",
        "min_income",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max_income",
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    fenced = (
        incomes.join(stats.select(F.col(by).alias("_g"), "_lo", "_hi"), incomes[by].eqNullSafe(F.col("_g")))
        .groupBy("_g")
        .agg(
            F.min(F.when(F.col("MonthlyIncome") >= F.col("_lo"), F.col("MonthlyIncome"))).alias("lower_whisker"),
            F.max(F.when(F.col("MonthlyIncome") <= F.col("_hi"), F.col("MonthlyIncome"))).alias("upper_whisker"),
            F.sum(F.when((F.col("MonthlyIncome") < F.col("_lo")) | (F.col("MonthlyIncome") > F.col("_hi")), F.col("_k")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )
    return (
        stats.join(fenced, stats[by].eqNullSafe(fenced["_g"]))
        .select(by, "n", "min_income", "q1", "median", "q3", "max_income", "lower_whisker", "upper_whisker",
                F.col("outliers").cast("long").alias("outliers"))
        .orderBy(F.asc_nulls_first(by))
    )


COMPENSATION_DISTRIBUTION_SQL = """
WITH s AS (
  SELECT Department, COUNT(*) AS n, MIN(MonthlyIncome) AS min_income,
         quantile_cont(MonthlyIncome, 0.25) AS q1, quantile_cont(MonthlyIncome, 0.5) AS median,
         quantile_cont(MonthlyIncome, 0.75) AS q3, MAX(MonthlyIncome) AS max_income
  FROM employees WHERE MonthlyIncome IS NOT NULL GROUP BY Department),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.Department, f.n, f.min_income, f.q1, f.median, f.q3, f.max_income,
       MIN(CASE WHEN e.MonthlyIncome >= f.lo THEN e.MonthlyIncome END) AS lower_whisker,
       MAX(CASE WHEN e.MonthlyIncome <= f.hi THEN e.MonthlyIncome END) AS upper_whisker,
       COUNT(CASE WHEN e.MonthlyIncome < f.lo OR e.MonthlyIncome > f.hi THEN 1 END) AS outliers
FROM f JOIN employees e ON e.Department IS NOT DISTINCT FROM f.Department AND e.MonthlyIncome IS NOT NULL
GROUP BY f.Department, f.n, f.min_income, f.q1, f.median, f.q3, f.max_income
"""


def approx_compensation_quartiles(employees: DataFrame, by: str = "Department", accuracy: int = 10000) -> DataFrame:
    """Approximate income quartiles per group in one pass.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; with ``accuracy`` 10,000 the rank error is at most n / 10,000,
    and each answer is an income that occurs in the group.
    """
    return (
        employees.filter(F.col("MonthlyIncome").isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("MonthlyIncome", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            by,
            "n",
            F.col("_q")[0].cast("int").alias("q1"),
            F.col("_q")[1].cast("int").alias("median"),
            F.col("_q")[2].cast("int").alias("q3"),
        )
        .orderBy(F.asc_nulls_first(by))
    )


def salary_raise_by_department(employees: DataFrame, salary_history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Raises between consecutive salary changes, per department of the employee snapshot.

    Repeated SalaryChangeIDs count once; each employee's changes are ordered by
    (EffectiveDate, SalaryChangeID) and each change after the first gives
    raise_pct = 100 x (amount - previous) / previous (corrections give
    negative raises; a previous amount of 0 or less gives none).  Per
    department: raises, mean raise, approximate median raise (a bounded
    sketch, so a large department never gathers its values in one task) and the
    share of raises that are cuts.  Unknown employees are left out.
    """
    w = Window.partitionBy("EmployeeID").orderBy("EffectiveDate", "SalaryChangeID")
    changes = (
        salary_history.filter(
            F.col("EmployeeID").isNotNull() & F.col("EffectiveDate").isNotNull() & F.col("MonthlyIncome").isNotNull()
        )
        .repartition("EmployeeID")
        .dropDuplicates(["EmployeeID", "SalaryChangeID"])
        .withColumn("_prev", F.lag("MonthlyIncome").over(w))
        .filter(F.col("_prev") > 0)
        .withColumn("raise_pct", (F.col("MonthlyIncome") - F.col("_prev")) * 100.0 / F.col("_prev"))
    )
    return (
        changes.join(employees.select("EmployeeID", "Department"), "EmployeeID")
        .groupBy("Department")
        .agg(
            F.count(F.lit(1)).alias("raises"),
            F.avg("raise_pct").alias("mean_raise_pct"),
            F.percentile_approx("raise_pct", 0.5, accuracy).alias("approx_median_raise_pct"),
            (F.count_if(F.col("raise_pct") < 0) / F.count(F.lit(1))).alias("cut_share"),
        )
        .orderBy(F.asc_nulls_first("Department"))
    )
