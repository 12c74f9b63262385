"""Run one job from the command line.

    python -m sensorlake device_metrics /data/telemetry --output /data/gold
    python -m sensorlake top_risky_devices /data/telemetry --show 20
    python -m sensorlake refresh_all /data/telemetry --root /data/deployment

The job name is a batch job of ``sensorlake.plans.jobs`` or a streaming job of
``sensorlake.streaming.jobs`` without its ``_job`` suffix. The result is
written as Parquet to ``--output`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sensorlake.plans import jobs
from sensorlake.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (jobs, stream_jobs):
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, for example device_metrics or refresh_layers")
    parser.add_argument("data_dir", help="folder holding the input tables")
    target = parser.add_mutually_exclusive_group()
    target.add_argument("--output", help="write the result as Parquet to this path")
    target.add_argument("--show", type=int, default=20, help="print this many rows (default 20)")
    parser.add_argument("--root", help="streaming jobs: keep tables and checkpoints here and continue from them")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **({"root": args.root} if args.root else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
