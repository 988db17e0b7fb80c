"""Run one job from the command line.

    python -m changeflow <job> <data_dir> [--output <new folder>]

``<job>`` is a function name of one of the ``changeflow.plans`` modules
(for example ``compact_changes``). With ``--output`` the result is written
as Parquet to a new folder; otherwise its row count and first rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("accounts", "lookups", "shaping", "jobs", "messages", "users", "feedback", "streams", "extensions",
                "reports", "replays")


def find_job(name: str):
    for module in PLAN_MODULES:
        plans = importlib.import_module(f"changeflow.plans.{module}")
        job = getattr(plans, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow", description="Run one change-data job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"changeflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
