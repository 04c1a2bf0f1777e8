"""Workforce analytics on Spark.

Turnover rates and replacement costs, pay rankings, hiring and rating trends,
rule-based and random-forest flight-risk scores, k-means employee personas,
dashboard datasets, table integrity checks, incremental and streaming loads,
and reproducible synthetic HR tables, all as DataFrame jobs.

Layout:
    functions/   column-expression helpers (flags, exact rounding, risk rules, keyed draws)
    sources/     table schemas, readers, CSV sinks and the validated loader
    operators/   DataFrame -> DataFrame queries grouped by subject
    ml/          feature coding, exact stratified split, forest, metrics, clustering
    streaming/   Structured Streaming and incremental jobs with saved progress
    plans/       jobs of (spark, tables_dir) that read the tables and run an operator
"""

__version__ = "0.1.0"
