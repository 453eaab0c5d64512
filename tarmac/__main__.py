"""Run one job from the command line.

    python -m tarmac JOB FOLDER [--out PATH] [--format parquet|csv] [--master local[8]]
    python -m tarmac --list

Without --out the first rows are shown; with it the result is written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac.jobs import analytics, build, cube, loads, profile, quality, streams, weather

JOB_MODULES = (build, weather, analytics, cube, loads, quality, profile, streams)


def available_jobs() -> dict:
    """Every public (spark, folder) function of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    from tarmac.session import local_session
    spark = local_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
