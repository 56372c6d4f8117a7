"""Run one job from the command line.

    python -m starload --list
    python -m starload load_all /data/sales --show 20
    python -m starload load_all /data/sales --store /data/warehouse
    python -m starload marketing_customer /data/sales --output /data/out/marketing

Under spark-submit the cluster's session settings apply; run directly, a
local session is built.  ``--output`` writes the job's result as Parquet to
a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = ["columns", "lookups", "profiling", "marketing", "staging", "warehouse", "audits", "incremental", "streams"]


def available_jobs() -> dict[str, Callable]:
    """Every public function in the job modules that takes (spark, source_dir)."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"starload.jobs.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starload", description="Run a starload job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--store", help="keep published tables in this folder and continue from what it holds")
    parser.add_argument("--master", default=None, help="Spark master for a session built here (default local[*])")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")

    from pyspark.sql import SparkSession

    from starload.jobs.common import STORE_CONF
    from starload.session import build_session

    active = SparkSession.getActiveSession()
    spark = active or build_session(args.master or "local[*]")
    if args.store:
        spark.conf.set(STORE_CONF, args.store)
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
