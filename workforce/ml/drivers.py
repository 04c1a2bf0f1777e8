"""How strongly known risk factors raise the odds of leaving, each with the others held equal.

With yes/no factors the employees fall into a few groups of equal factors.  One pass over the table counts them, and
the logistic regression is fitted to the counts, which gives the same result as a fit to all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from workforce.functions import is_yes

_SCHEMA = "factor string, employees long, leavers long, odds_ratio double, odds_low double, odds_high double"


def risk_factors() -> dict:
    """The known factors as conditions on the employee table; a missing value means that the factor is absent."""
    return {
        "overtime": is_yes("OverTime"),
        "poor_balance": F.col("WorkLifeBalance") == 1,
        "low_satisfaction": F.col("JobSatisfaction") <= 2,
        "no_promotion": F.col("YearsSinceLastPromotion") >= 4,
        "long_commute": F.col("DistanceFromHomeKM") > 25,
    }


def fit_counts(x: np.ndarray, n: np.ndarray, left: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors of a logistic regression on groups of ``n`` equal rows, ``left`` of them positive.

    Newton steps, halved where they don't raise the likelihood.  None if no finite maximum is found.
    """
    b = np.zeros(x.shape[1])
    likelihood = lambda b: left @ (x @ b) - n @ np.logaddexp(0, x @ b)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ b)))
        information = (x * (n * p * (1 - p))[:, None]).T @ x
        if np.linalg.cond(information) > 1e12:
            return None
        step = np.linalg.solve(information, x.T @ (left - n * p))
        if np.abs(step).max() < 1e-10:
            return b, np.sqrt(np.diag(np.linalg.inv(information)))
        while likelihood(b + step) < likelihood(b) - 1e-9 * n.sum() and np.abs(step).max() > 1e-10:
            step = step / 2
        b = b + step
    return None


def attrition_drivers(employees: DataFrame, factors: dict | None = None) -> DataFrame:
    """Per factor the employees with it, the leavers among them, and the odds ratio with its 95 % interval.

    A factor that all or no employees have stays out of the fit and has NULL ratios.  So have all factors where the
    likelihood has no finite maximum: without leavers or stayers, with factors that always occur together, or with one
    that decides who leaves.
    """
    factors = factors or risk_factors()
    flags = [F.coalesce(condition, F.lit(False)).cast("int").alias(name) for name, condition in factors.items()]
    groups = employees.select(*flags, is_yes("Attrition").cast("int").alias("_left")).groupBy(*factors)
    # At most two to the power of the factors, however many employees there are.
    rows = groups.agg(F.count(F.lit(1)).alias("_n"), F.sum("_left").alias("_left")).collect()
    counts = np.array([tuple(r) for r in rows], float).reshape(len(rows), len(factors) + 2)
    x, n, left = counts[:, :-2], counts[:, -2], counts[:, -1]
    with_factor, leavers = n @ x, left @ x
    varies = (with_factor > 0) & (with_factor < n.sum())
    fitted = fit_counts(np.column_stack([np.ones(len(x)), x[:, varies]]), n, left) if len(x) else None
    ratios = {}
    if fitted:
        names = [name for name, v in zip(factors, varies) if v]
        ratios = {k: [float(np.exp(b + z * s)) for z in (0, -1.96, 1.96)] for k, b, s in zip(names, fitted[0][1:], fitted[1][1:])}
    found = [(k, int(a), int(b), *ratios.get(k, (None, None, None))) for k, a, b in zip(factors, with_factor, leavers)]
    return employees.sparkSession.createDataFrame(found, _SCHEMA)
