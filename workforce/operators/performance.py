"""Performance reviews: ratings below one's own average, feedback by role, rating changes.

Reviews repeated under the same ReviewID are exact copies.  Each query first
hash-partitions reviews by EmployeeID; the de-duplication on
(EmployeeID, ReviewID), the per-employee window and the join to employees
then all reuse that one partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from workforce.functions import round_ratio


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews of known-or-unknown non-NULL employees, one row per ReviewID, partitioned by EmployeeID."""
    return (
        reviews.filter(F.col("EmployeeID").isNotNull())
        .repartition("EmployeeID")
        .dropDuplicates(["EmployeeID", "ReviewID"])
    )


def rating_below_own_average(employees: DataFrame, reviews: DataFrame, year: int = 2026) -> DataFrame:
    """Reviews of ``year`` rated strictly below the employee's own mean rating.

    The mean covers every year, that year included, and is rounded half away
    from zero to 2 places before the comparison.  Only employees present in
    ``employees`` appear; an employee with two reviews that year can appear twice.
    """
    per_emp = Window.partitionBy("EmployeeID")
    rated = (
        distinct_reviews(reviews)
        .withColumn("_sum", F.sum("PerformanceRating").over(per_emp))
        .withColumn("_n", F.count("PerformanceRating").over(per_emp))
        .withColumn("avg_rating", round_ratio("_sum", "_n", 2))
        .drop("_sum", "_n")
    )
    below = rated.filter(
        (F.col("ReviewYear") == year)
        & F.col("PerformanceRating").isNotNull()
        & (F.col("PerformanceRating") < F.col("avg_rating"))
    )
    return below.join(employees.select("EmployeeID", "Department", "JobRole"), "EmployeeID").select(
        "ReviewID",
        "EmployeeID",
        "Department",
        "JobRole",
        "ReviewYear",
        F.col("PerformanceRating").alias("latest_rating"),
        "avg_rating",
    )


RATING_BELOW_OWN_AVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM performance_reviews WHERE EmployeeID IS NOT NULL),
a AS (
  SELECT EmployeeID,
         CASE WHEN COUNT(PerformanceRating) > 0 THEN
           CAST((2 * 100 * SUM(PerformanceRating) + COUNT(PerformanceRating)) // (2 * COUNT(PerformanceRating)) AS DOUBLE) / 100
         END AS avg_rating
  FROM r GROUP BY EmployeeID)
SELECT r.ReviewID, e.EmployeeID, e.Department, e.JobRole, r.ReviewYear, r.PerformanceRating AS latest_rating, a.avg_rating
FROM employees e JOIN r ON e.EmployeeID = r.EmployeeID AND r.ReviewYear = 2026
JOIN a ON a.EmployeeID = e.EmployeeID
WHERE r.PerformanceRating < a.avg_rating
"""


def top_feedback_roles(employees: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (Department, JobRole) pairs with the highest mean manager feedback per review.

    The mean is weighted by reviews and rounded to 2 places; headcount counts
    distinct reviewed employees.  Reviews of unknown employees are dropped.
    """
    joined = distinct_reviews(reviews).join(employees.select("EmployeeID", "Department", "JobRole"), "EmployeeID")
    # One row per (pair, employee) first, so headcount is a plain count rather than a distinct count.
    per_employee = joined.groupBy("Department", "JobRole", "EmployeeID").agg(
        F.sum("ManagerFeedbackScore").alias("_sum"), F.count("ManagerFeedbackScore").alias("_n")
    )
    return (
        per_employee.groupBy("Department", "JobRole")
        .agg(
            F.sum("_sum").alias("_sum"),
            F.sum("_n").alias("_n"),
            F.count(F.lit(1)).alias("headcount"),
        )
        .select("Department", "JobRole", round_ratio("_sum", "_n", 2).alias("avg_feedback_score"), "headcount")
        .orderBy(F.desc_nulls_last("avg_feedback_score"), F.asc_nulls_first("Department"), F.asc_nulls_first("JobRole"))
        .limit(n)
    )


TOP_FEEDBACK_ROLES_SQL = """
WITH r AS (SELECT DISTINCT * FROM performance_reviews WHERE EmployeeID IS NOT NULL)
SELECT e.Department, e.JobRole,
       CASE WHEN COUNT(r.ManagerFeedbackScore) > 0 THEN
         CAST((2 * 100 * SUM(r.ManagerFeedbackScore) + COUNT(r.ManagerFeedbackScore)) // (2 * COUNT(r.ManagerFeedbackScore)) AS DOUBLE) / 100
       END AS avg_feedback_score,
       COUNT(DISTINCT e.EmployeeID) AS headcount
FROM employees e JOIN r ON e.EmployeeID = r.EmployeeID
GROUP BY e.Department, e.JobRole
ORDER BY avg_feedback_score DESC NULLS LAST, e.Department NULLS FIRST, e.JobRole NULLS FIRST
LIMIT 10
"""


def largest_rating_drops(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most negative changes in rating from an employee's previous review.

    "Previous" is the review just before in (ReviewYear, ReviewID) order, which
    may be several years back or in the same year; changes may be positive.
    """
    w = Window.partitionBy("EmployeeID").orderBy("ReviewYear", "ReviewID")
    clean = distinct_reviews(reviews).filter(
        F.col("ReviewYear").isNotNull() & F.col("PerformanceRating").isNotNull()
    )
    return (
        clean.withColumn("prev_year_rating", F.lag("PerformanceRating").over(w))
        .filter(F.col("prev_year_rating").isNotNull())
        .select(
            "EmployeeID",
            "ReviewID",
            "ReviewYear",
            "PerformanceRating",
            "prev_year_rating",
            (F.col("PerformanceRating") - F.col("prev_year_rating")).alias("rating_change"),
        )
        .orderBy("rating_change", "EmployeeID", "ReviewYear", "ReviewID")
        .limit(n)
    )


LARGEST_RATING_DROPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM performance_reviews
           WHERE EmployeeID IS NOT NULL AND ReviewYear IS NOT NULL AND PerformanceRating IS NOT NULL),
l AS (SELECT EmployeeID, ReviewID, ReviewYear, PerformanceRating,
             LAG(PerformanceRating) OVER (PARTITION BY EmployeeID ORDER BY ReviewYear, ReviewID) AS prev_year_rating
      FROM r)
SELECT *, PerformanceRating - prev_year_rating AS rating_change
FROM l WHERE prev_year_rating IS NOT NULL
ORDER BY rating_change, EmployeeID, ReviewYear, ReviewID
LIMIT 20
"""
