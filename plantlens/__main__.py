"""Command line: ``python -m plantlens <job> <data_dir> [--out DIR]``.

Runs one job of ``plantlens.plans.jobs`` over a folder of raw tables and prints
its result (or writes it as Parquet with ``--out``).  ``run_data_tests`` exits
with status 1 when any data test fails, and ``daily_refresh`` when any step
failed, so a scheduler can stop on them.  Jobs that keep progress resume the run
named by ``--run-id``, the same one unless told otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plantlens.plans import jobs
from plantlens.session import configure

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and name not in {"store_for", "run_store", "data_test_inputs"}
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantlens")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--run-id", default="current", help="name of the run to start or resume")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"plantlens-{args.job}")).getOrCreate()
    job = getattr(jobs, args.job)
    resumes = "run_id" in inspect.signature(job).parameters
    result = job(spark, args.data_dir, **({"run_id": args.run_id} if resumes else {})).cache()
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    if args.job == "run_data_tests":
        return 1 if result.filter(F.col("status") != "pass").limit(1).count() else 0
    if args.job == "daily_refresh":
        return 1 if result.filter(F.col("status") == "failed").limit(1).count() else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
