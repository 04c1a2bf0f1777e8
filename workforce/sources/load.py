"""Validated load of the four HR tables with a quarantine for rejected rows.

Rows are rejected when the primary key is NULL, when they repeat a key already
kept (one copy per key survives; for attendance the earliest ``LoadedAt``),
when an employee has no age, when a fact names an employee that was not
loaded, or when a salary amount is too large for a whole number of the table.  NULL employee ids in facts and out-of-range codes are loaded as they
are and left to the integrity audit.  Rejected rows go to one quarantine table
with the table name, the reason and the row as JSON.

Loads are deterministic: a rerun on the same input writes the same tables, and
only the four tables and the quarantine under the target folder are replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from workforce.operators.joins import in_parts, small_side, without_known
from workforce.sources.schemas import FACT_TABLES, HR_TABLES, PRIMARY_KEYS

QUARANTINE = "quarantine"

#: Up to so many unknown employee ids are sent to every executor; they take some 40 bytes each.
MOST_BROADCAST_ORPHANS = 2_000_000


def _keep_one_per_key(df: DataFrame, table: str) -> DataFrame:
    """Number the copies of each key (``_copy`` 1 is kept); NULL keys bypass the window.

    Rows without a key are rejected anyway, and leaving them out of the window
    keeps them from forming one oversized partition.
    """
    key = PRIMARY_KEYS[table]
    order = [F.asc_nulls_last("LoadedAt")] if table == "attendance" else []
    # A copy without an age would be rejected, so one that has it goes first.
    order += [F.col("Age").isNull()] if table == "employees" else []
    # Copies are otherwise identical, so ordering by every column just makes the choice repeatable.
    order += [F.asc_nulls_first(c) for c in df.columns if c != key]
    keyed = in_parts(df.filter(F.col(key).isNotNull()), df.count(), key).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return keyed.unionByName(df.filter(F.col(key).isNull()).withColumn("_copy", F.lit(1)))


def _whole(amount: str) -> Column:
    """A salary amount as a whole number, rounded half away from zero; NULL if it is too large for one."""
    return F.round(amount).try_cast("int")


def _oversized(df: DataFrame) -> Column:
    amount = "MonthlyIncome"
    return F.col(amount).isNotNull() & _whole(amount).isNull() if amount in df.columns else F.lit(False)


def classify_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``_reason`` column to each table: NULL for rows to load, else why the row is rejected."""
    out = {}
    emp = _keep_one_per_key(tables["employees"], "employees")
    emp = emp.withColumn(
        "_reason",
        F.when(F.col("EmployeeID").isNull(), F.lit("null_key"))
        .when(F.col("_copy") > 1, F.lit("duplicate_key"))
        .when(F.col("Age").isNull(), F.lit("null_age")),
    ).drop("_copy")
    out["employees"] = emp
    loaded_ids = emp.filter(F.col("_reason").isNull()).select(F.col("EmployeeID").alias("_known_id"))
    for table in FACT_TABLES:
        key = PRIMARY_KEYS[table]
        df = tables[table]
        df = _keep_one_per_key(df, table)
        # Orphan ids are found on distinct ids (a hot employee collapses map-side), so the rows
        # meet only the small orphan set and stay where they are, those of a hot employee too.
        fact_ids = df.select(F.col("EmployeeID").alias("_known_id")).filter(F.col("_known_id").isNotNull()).distinct()
        orphan_ids = without_known(fact_ids, loaded_ids, "_known_id").withColumn("_orphan", F.lit(True))
        orphan_ids = small_side(orphan_ids, most_rows=MOST_BROADCAST_ORPHANS)
        df = df.join(orphan_ids, df["EmployeeID"] == orphan_ids["_known_id"], "left")
        df = df.withColumn(
            "_reason",
            F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(F.col("_copy") > 1, F.lit("duplicate_key"))
            .when(F.coalesce(F.col("_orphan"), F.lit(False)), F.lit("orphan_employee"))
            .when(_oversized(df), F.lit("oversized_amount")),
        ).drop("_copy", "_known_id", "_orphan")
        out[table] = df
    return out


def publish_tables(tables: dict[str, DataFrame], database: str | None = None, prefix: str = "") -> None:
    """Make tables queryable by SQL under their names.

    Without ``database`` they become temporary views of this session; with one,
    each named table in that database is replaced (other tables there are
    left alone).
    """
    for name, df in tables.items():
        if database is None:
            df.createOrReplaceTempView(f"{prefix}{name}")
        else:
            df.write.mode("overwrite").saveAsTable(f"{database}.{prefix}{name}")


def _as_loaded(df: DataFrame, table: str) -> DataFrame:
    """Salary amounts become whole numbers, rounded half away from zero; the quarantine keeps them as read."""
    return df.withColumn("MonthlyIncome", _whole("MonthlyIncome")) if table == "salary_history" else df


def load_hr_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target_dir: str,
    view_prefix: str = "",
) -> DataFrame:
    """Load the four tables into ``target_dir`` and return rows read, loaded and quarantined per table.

    Employees are written first so that the facts are checked against the
    loaded employees.  Each loaded table is registered as a temporary view
    (``<view_prefix><table>``) for SQL use.
    """
    # Each classified table is written once to the shared folder; the loaded rows and the
    # quarantine are derived from there.
    classified = {t: df.checkpoint() for t, df in classify_rows(tables).items()}
    quarantine_parts = []
    for table in HR_TABLES:
        df = classified[table]
        path = os.path.join(target_dir, table)
        _as_loaded(df.filter(F.col("_reason").isNull()).drop("_reason"), table).write.mode("overwrite").parquet(path)
        quarantine_parts.append(
            df.filter(F.col("_reason").isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.col("_reason").alias("reason"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_reason"])).alias("record"),
            )
        )
    quarantine = quarantine_parts[0]
    for q in quarantine_parts[1:]:
        quarantine = quarantine.unionByName(q)
    quarantine.write.mode("overwrite").parquet(os.path.join(target_dir, QUARANTINE))

    counts = []
    rejected = spark.read.parquet(os.path.join(target_dir, QUARANTINE)).groupBy("table_name").count()
    loaded_tables = {t: spark.read.parquet(os.path.join(target_dir, t)) for t in HR_TABLES}
    publish_tables(loaded_tables, prefix=view_prefix)
    for table, loaded in loaded_tables.items():
        counts.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(table).alias("table_name"),
                                                                               "rows_loaded"))
    loaded_counts = counts[0]
    for c in counts[1:]:
        loaded_counts = loaded_counts.unionByName(c)
    return (
        loaded_counts.join(rejected, "table_name", "left")
        .select(
            "table_name",
            (F.col("rows_loaded") + F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("rows_read"),
            F.col("rows_loaded").cast("long"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows_quarantined"),
        )
        .orderBy("table_name")
    )
