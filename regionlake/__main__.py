"""Command line: ``python -m regionlake run-all|staging|warehouse|files|update|query``.

``run-all`` stages a raw folder and builds the warehouse, failing after the
reports are written when any check failed.  ``files`` stages the publishers'
delimited files instead of Parquet tables.  ``update`` is the daily run: it
loads only files that arrived since the last one.  ``query`` runs one job by name
and prints its first rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from regionlake.operators.quality import enforce
from regionlake.plans import analysis, checks, daily, increments, models, news, profiling, refresh, series, spans, staging, warehouse
from regionlake.session import build_session
from regionlake.streaming import cases as cases_stream
from regionlake.streaming import news as news_stream

JOB_MODULES = (
    staging, warehouse, analysis, news, profiling, checks, increments, models, refresh, series, spans, news_stream, cases_stream,
)


def job(name: str):
    """The job function ``name(spark, raw_dir, ...)`` from the plan and streaming modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="regionlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("run-all", "staging", "warehouse"):
        p = sub.add_parser(command)
        p.add_argument("--raw", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--end", type=dt.date.fromisoformat, help="last calendar day, yyyy-mm-dd; by default the end of the last reported month")
    f = sub.add_parser("files", help="stage the publishers' CSV and tab-separated files")
    f.add_argument("--raw", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--news-days", nargs="+", metavar="yyyymmdd", help="daily news files to load; all by default")
    f.add_argument("--strict-dates", action="store_true", help="stop at an invalid news or policy date")
    u = sub.add_parser("update", help="stage the files that arrived since the last run and bring the warehouse up to date")
    u.add_argument("--raw", required=True, help="folder with a folder of Parquet files for each raw table")
    u.add_argument("--out", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--raw", required=True)
    q.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "query":
        job(args.name)(spark, args.raw).show(args.show, truncate=False)
        return
    if args.command == "update":
        daily.update(spark, args.raw, args.out).show(truncate=False)
        return
    if args.command == "files":
        staging.stage_files(spark, args.raw, f"{args.out}/staged", args.news_days, args.strict_dates).show(1000, truncate=False)
        return
    reports = []
    if args.command in ("run-all", "staging"):
        reports.append(staging.run_staging_pipeline(spark, args.raw, f"{args.out}/staged", enforce_checks=False))
    if args.command in ("run-all", "warehouse"):
        reports.append(
            warehouse.run_warehouse_pipeline(
                spark, args.raw, f"{args.out}/staged", f"{args.out}/warehouse", end=args.end, enforce_checks=False
            )
        )
    # every stage is built and reported before a failed check ends the run
    for result in reports:
        result.show(truncate=False)
    for result in reports:
        enforce(result)


if __name__ == "__main__":
    main()
