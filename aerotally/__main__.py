"""Command-line runner.

    python -m aerotally refresh --data <folder> [--namespace prod] [--strict]
    python -m aerotally refresh --csv <folder> [--namespace prod] [--strict]
    python -m aerotally show <job> --data <folder> [--rows 20]
    python -m aerotally list

``refresh`` runs the weekday job on ``<folder>/feed_lines.parquet`` (or on
the CSV files ``<folder>/<feed>*.csv`` with ``--csv``) and prints the check report (``--strict`` exits non-zero when a check fails);
``show`` runs one job from ``aerotally.jobs`` or ``aerotally.streaming``.
"""

from __future__ import annotations

import argparse
import sys

from aerotally import jobs, streaming
from aerotally.plans import refresh
from aerotally.session import build_session
from aerotally.sources import tables


def _job_names() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_")
             and getattr(getattr(jobs, n), "__module__", "") == "aerotally.jobs"]
    return sorted(names + list(streaming.__all__))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerotally")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="load the feeds, rebuild and check both results")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--csv")
    run.add_argument("--namespace")
    run.add_argument("--strict", action="store_true")
    show = sub.add_parser("show", help="run one job and print its rows")
    show.add_argument("job", choices=_job_names())
    show.add_argument("--data", required=True)
    show.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        if args.csv:
            folder = args.csv.rstrip("/")
            report = refresh.full_refresh_from_files(
                spark, {feed: f"{folder}/{feed}*.csv" for feed in refresh.INPUT_TABLES},
                args.namespace)
        else:
            lines = tables.read_feed_lines(spark, args.data)
            report = refresh.full_refresh(spark, lines, args.namespace)
        rows = report.collect()
        for r in rows:
            print(f"{r.table_name:18s} {r.check_name:34s} {r.failures:6d} "
                  f"{'pass' if r.passed else 'FAIL'}")
        return 1 if args.strict and not all(r.passed for r in rows) else 0
    job = getattr(jobs, args.job, None) or getattr(streaming, args.job)
    job(spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
