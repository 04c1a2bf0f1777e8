"""Jobs of (spark, tables_dir): read the tables a query needs and run it.

``tables_dir`` is a folder holding one Parquet file per table
(``employees.parquet``, ``attendance.parquet`` and so on).
"""
