"""Run one job from the command line.

    python -m quakespark reports.network_hotspots /data/quakes            # show 20 rows
    python -m quakespark stream_jobs.window_stats /data/quakes --rows 50
    python -m quakespark feed_jobs.combine_feeds /data/quakes --out /data/out/combined

The job is ``<module>.<function>`` in ``quakespark.plans``; it is given the
active Spark session (from ``spark-submit`` or a local one) and the input
folder.  ``--out`` writes the result as Parquet instead of showing it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    target = getattr(importlib.import_module(f"quakespark.plans.{module}"), name, None)
    if not callable(target):
        raise SystemExit(f"no job {name!r} in quakespark.plans.{module}")
    return target


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quakespark", description="Run one quakespark job.")
    parser.add_argument("job", help="module.function inside quakespark.plans, e.g. reports.network_hotspots")
    parser.add_argument("source", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"quakespark {args.job}").getOrCreate()
    result = job(spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
