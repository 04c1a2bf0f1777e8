"""Command line: run one job over a tables folder and show or write its result.

    python -m workforce list
    python -m workforce run attrition_by_department --tables /data/hr --show 20
    python -m workforce run score_attrition_risk --tables /data/hr --out /reports/risk --format csv

Spark settings come from spark-submit or ``spark-defaults.conf`` as usual;
jobs that checkpoint or keep state need ``spark.checkpoint.dir`` to name a
shared folder.
"""

from __future__ import annotations

import argparse
import sys

from workforce.plans import (
    attendance,
    attrition,
    catalogue,
    compensation,
    employees,
    headcount,
    model,
    performance,
    quality,
    reports,
    risk,
    streams,
    synthesis,
)

_MODULES = (attrition, compensation, headcount, performance, attendance, risk, quality, reports, model, streams,
            catalogue, synthesis, employees)


def jobs() -> dict:
    """Every job of (spark, tables_dir) by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = fn.__code__.co_varnames[: fn.__code__.co_argcount]
                if params[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="workforce", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one Parquet file or folder per table")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--reports", help="folder for the report files of jobs that write them")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from workforce.session import build_session

    spark = build_session(f"workforce-{args.job}")
    job = registry[args.job]
    takes_reports = "out_dir" in job.__code__.co_varnames[: job.__code__.co_argcount]
    result = job(spark, args.tables, out_dir=args.reports) if takes_reports and args.reports else job(spark, args.tables)
    if args.out:
        if args.format == "csv":
            from workforce.sources.csv import as_csv_safe, write_table_csv

            write_table_csv(as_csv_safe(result), args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
