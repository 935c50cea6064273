"""Command line: ``python -m orderlake COMMAND --tables FOLDER ...``.

Commands:

- ``quality``: run the twenty checks; print totals and failed checks; exit 1 on a failure.
- ``daily-run``: land, silver, gold and checks into ``--lake``; exit 1 on a failed check.
- ``report NAME``: run one report and write it as Parquet to ``--out`` (or show it).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("quality")
    q.add_argument("--tables", required=True)
    d = sub.add_parser("daily-run")
    d.add_argument("--tables", required=True)
    d.add_argument("--lake", required=True)
    d.add_argument("--run-date")
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate()
    from orderlake.plans import batch, reports

    if args.command == "quality":
        failures, _ = batch.report_checks(reports.quality_suite_report(spark, args.tables))
        return 1 if failures else 0
    if args.command == "daily-run":
        try:
            summary = batch.run_daily_batch(spark, args.tables, run_date=args.run_date, lake=args.lake)
        except batch.QualityGateError as err:
            print(err, file=sys.stderr)
            return 1
        summary.show(truncate=False)
        return 0
    report = getattr(reports, args.name.replace("-", "_"), None)
    if report is None or args.name.startswith("_"):
        parser.error(f"unknown report {args.name}")
    df = report(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
