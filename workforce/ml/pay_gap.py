"""The pay gap between genders, before and after allowing for department, role and tenure.

The regression has one constant per department and role.  Measuring every variable from its mean within its role gives the
same coefficients without those constants, so one aggregate per role, summed up, is all that the fit needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from workforce.functions import is_no

_SCHEMA = "Gender string, employees long, raw_gap_pct double, adjusted_gap_pct double, gap_low_pct double, gap_high_pct double"


def fit_within_groups(moments: np.ndarray, rows: int, groups: int) -> list[tuple[float, float | None] | None]:
    """Least-squares coefficients with their standard errors, from sums of products within groups; the outcome comes last.

    None stands for a coefficient that the data leave open, and for an error without spare rows to estimate it from.
    """
    spread = np.sqrt(np.diag(moments)[:-1])
    scale = np.where(spread > 1e-9 * max(rows, 1) ** 0.5, spread, np.inf)
    x = moments[:-1, :-1] / np.outer(scale, scale)
    xy, yy = moments[:-1, -1] / scale, moments[-1, -1]
    inverse = np.linalg.pinv(x, rcond=1e-10, hermitian=True)
    b, known = inverse @ xy, np.abs(np.diag(inverse @ x) - 1) < 1e-6
    spare = rows - groups - int(np.linalg.matrix_rank(x, tol=1e-10, hermitian=True))
    variance = max(yy - xy @ b, 0) / spare if spare > 0 else None
    errors = [None if variance is None else float(np.sqrt(variance * v) / s) for v, s in zip(np.diag(inverse), scale)]
    return [(float(c / s), e) if k else None for c, s, e, k in zip(b, scale, errors, known)]


def adjusted_pay_gap(employees: DataFrame, reference: str = "Male") -> DataFrame:
    """Per other gender the percentage by which its pay differs from the ``reference`` gender's; negative means less.

    ``raw_gap_pct`` compares mean incomes.  ``adjusted_gap_pct`` compares people of equal department, role and tenure, by a
    regression of the logarithm of income, with its 95 % interval.  Current employees with an income above 0, a gender and a
    tenure count.  Figures that the data leave open are NULL: without anyone of the ``reference`` gender, or
    where no role has people of both.
    """
    paid = employees.where(is_no("Attrition") & F.expr("MonthlyIncome > 0 AND Gender IS NOT NULL AND TenureYears IS NOT NULL"))
    # One row per gender.
    means = {r["Gender"]: (r["n"], r["mean"]) for r in paid.groupBy("Gender").agg(F.count(F.lit(1)).alias("n"), F.avg("MonthlyIncome").alias("mean")).collect()}
    others = sorted(g for g in means if g != reference)
    if not others:
        return employees.sparkSession.createDataFrame([], _SCHEMA)

    variables = [F.col("TenureYears").cast("double"), *((F.col("Gender") == g).cast("double") for g in others), F.log("MonthlyIncome")]
    names = [f"_{i}" for i in range(len(variables))]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    roles = paid.select("Department", "JobRole", *(v.alias(n) for v, n in zip(variables, names))).groupBy("Department", "JobRole").agg(
        F.count(F.lit(1)).alias("_n"), *(F.covar_pop(a, b).alias(a + b) for a, b in pairs)
    )
    total = roles.agg(F.count(F.lit(1)).alias("_groups"), F.sum("_n").alias("_rows"), *(F.sum(F.col("_n") * F.col(a + b)).alias(a + b) for a, b in pairs)).first()
    moments = np.array([[total[min(a, b, key=names.index) + max(a, b, key=names.index)] for b in names] for a in names])
    fitted = fit_within_groups(moments, total["_rows"], total["_groups"])[1:]

    percent = lambda log_ratio: float(100 * np.expm1(log_ratio))
    found = []
    for gender, fit in zip(others, fitted):
        n, mean = means[gender]
        raw = 100 * (mean / means[reference][1] - 1) if reference in means else None
        b, error = fit or (None, None)
        bounds = (None, None) if error is None else (percent(b - 1.96 * error), percent(b + 1.96 * error))
        found.append((gender, n, raw, None if b is None else percent(b), *bounds))
    return employees.sparkSession.createDataFrame(found, _SCHEMA)
