"""Report jobs: table summary and the department summary workbook."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from workforce.operators import headcount, reports
from workforce.sources import HR_TABLES, read_table, read_tables, shared_dir
from workforce.sources.csv import write_table_csv


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns per table and the overall attrition rate."""
    return reports.dataset_summary(read_tables(spark, tables_dir, HR_TABLES))


def department_summary_workbook(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Department summary sheet with the company-wide row.

    Also writes the sheet, the raw employee rows and the chart data as CSV to
    ``out_dir`` (a fresh folder under the shared checkpoint root by default).
    """
    write_department_workbook(spark, tables_dir, out_dir or shared_dir(spark, "reports", "workbook", unique=True))
    return reports.department_summary_with_total(read_table(spark, tables_dir, "employees"))


def write_department_workbook(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the summary sheet, the raw employee rows and the chart data as CSV files.

    Chart data: headcount share per department (pie chart), attrition rate and
    mean income per department (bar charts).  Returns the written paths.
    """
    employees = read_table(spark, tables_dir, "employees")
    summary = reports.department_summary_with_total(employees)
    paths = {
        "summary": os.path.join(out_dir, "summary"),
        "raw_data": os.path.join(out_dir, "raw_data"),
        "headcount_share": os.path.join(out_dir, "chart_headcount_share"),
        "department_bars": os.path.join(out_dir, "chart_department_bars"),
    }
    write_table_csv(summary, paths["summary"], single_file=True)
    write_table_csv(employees, paths["raw_data"], order_by="EmployeeID")
    write_table_csv(headcount.headcount_share(employees.filter("Department IS NOT NULL")), paths["headcount_share"],
                    single_file=True)
    bars = reports.department_summary(employees).select("Department", "Attrition_Rate_Pct", "Avg_Monthly_Income")
    write_table_csv(bars, paths["department_bars"], order_by="Department", single_file=True)
    return paths
