"""Command line: ``python -m aerolog refresh ...``; the exit status reports success."""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="aerolog")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="land a poll, rebuild marts, check, export")
    ref.add_argument("--pages", required=True, help="Parquet table of page responses")
    ref.add_argument("--raw", action="append", default=[],
                     help="Parquet path of landed history (repeatable)")
    ref.add_argument("--append-dir", required=True, help="folder that receives new batches")
    ref.add_argument("--warehouse", required=True, help="folder of the published tables")
    ref.add_argument("--exports", required=True, help="folder of the CSV extracts")
    ref.add_argument("--poll", type=int, help="poll to land; omit to only rebuild")
    ref.add_argument("--batch-time", help="batch time (UTC), default the poll's first response")
    args = parser.parse_args(argv)

    from aerolog.plans.landing import PollFailed
    from aerolog.plans.refresh import refresh_marts
    from aerolog.session import get_session
    from aerolog.tables import RawLog
    from aerolog.warehouse import Warehouse

    spark = get_session()
    pages = spark.read.parquet(args.pages)
    log = RawLog(spark, args.raw, args.append_dir)
    try:
        result = refresh_marts(spark, pages, log, Warehouse(spark, args.warehouse), args.exports,
                               args.poll, args.batch_time)
    except PollFailed as exc:
        print(f"landing failed: {exc}", file=sys.stderr)
        return 2
    result.counts.show(truncate=False)
    print(f"fetched={result.fetched} inserted={result.inserted} "
          f"checks_passed={result.checks_passed} exported={result.exported}")
    return result.exit_code


if __name__ == "__main__":
    sys.exit(main())
