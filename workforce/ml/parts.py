"""How many parts a table is trained on in."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows in one task's part at most.
ROWS_A_TASK = 250_000


def training_parts(spark: SparkSession, rows: int) -> int:
    """Parts of a training table: enough to keep every core busy, and more as the table grows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))
