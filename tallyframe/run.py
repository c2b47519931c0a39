"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tallyframe.zip tallyframe/run.py sales.customer_report /data/raw /data/report
    python -m tallyframe.run cleaning.housing_clean /data/raw /data/out/clean

The job is ``<family>.<name>`` from :mod:`tallyframe.plans` (``sales``,
``sales_store``, ``epidemic``, ``cleaning``, ``attendance``); it receives the
session and the folder of raw tables. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

FAMILIES = ("sales", "sales_store", "epidemic", "cleaning", "attendance")


def resolve(job: str):
    """The job function named ``<family>.<name>``."""
    family, _, name = job.partition(".")
    if family not in FAMILIES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}; use <family>.<name> with family in {FAMILIES}")
    module = importlib.import_module(f"tallyframe.plans.{family}")
    fn = getattr(module, name, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<family>.<name>, e.g. sales.customer_report")
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    job(spark, args.source_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
