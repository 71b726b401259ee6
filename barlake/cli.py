"""Command line for the daily jobs.

    python -m barlake silver --date 2025-10-21 --bronze s3a://lake/bronze --silver s3a://lake/silver
    python -m barlake gold --date 2025-10-21 --silver s3a://lake/silver --gold s3a://lake/gold
    python -m barlake run --date 2025-10-21 --bronze ... --silver ... --gold ...
    python -m barlake rerun --dates 2025-10-20,2025-10-21 --bronze ... --silver ... --gold ...

On a cluster the same module runs under ``spark-submit --py-files barlake.zip barlake/cli.py``.

A malformed or impossible date exits with status 1 before Spark starts; a day without input
fails with Spark's missing-path error.
"""

from __future__ import annotations

import argparse
import logging
import sys

from barlake.functions.dates import validate_run_date

log = logging.getLogger("barlake")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="barlake", description="Daily market-bar lakehouse jobs")
    sub = p.add_subparsers(dest="command", required=True)
    silver = sub.add_parser("silver", help="rebuild one day of silver from its bronze objects")
    silver.add_argument("--date", required=True)
    silver.add_argument("--bronze", required=True)
    silver.add_argument("--silver", required=True)
    gold = sub.add_parser("gold", help="recompute one day of gold from its silver partition")
    gold.add_argument("--date", required=True)
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    run = sub.add_parser("run", help="rebuild silver, then gold, for one day; stops at a failure")
    for name in ("--date", "--bronze", "--silver", "--gold"):
        run.add_argument(name, required=True)
    rerun = sub.add_parser("rerun", help="rebuild silver and gold for several days at once")
    rerun.add_argument("--dates", required=True, help="comma-separated run dates")
    rerun.add_argument("--bronze", required=True)
    rerun.add_argument("--silver", required=True)
    rerun.add_argument("--gold", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    args = _parser().parse_args(argv)
    dates = args.dates.split(",") if args.command == "rerun" else [args.date]
    try:
        parts = [validate_run_date(d)[1:] for d in dates]
    except ValueError as exc:
        log.error("%s", exc)
        return 1

    from pyspark.sql import SparkSession

    from barlake.plans import jobs

    spark = SparkSession.builder.appName(f"barlake-{args.command}").getOrCreate()
    try:
        if args.command == "silver":
            jobs.silver_day_job(spark, args.bronze, args.silver, args.date)
        elif args.command == "gold":
            jobs.gold_day_job(spark, args.silver, args.gold, args.date)
        elif args.command == "run":
            return 0 if jobs.daily_run(spark, args.date, None, args.bronze, args.silver, args.gold).ok else 1
        else:
            jobs.rerun_days(spark, args.bronze, args.silver, args.gold, parts)
    except Exception:
        log.exception("%s job failed", args.command)
        raise
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
