"""Run one job from the command line.

    python -m milpa scenes.vegetation_cover /data/tables --show 20
    spark-submit --py-files milpa.zip milpa/__main__.py transactions.sales_by_region /data/tables \
        --out /data/results/regions

The job is ``<module>.<function>`` from ``milpa.plans``; its result is written as Parquet to
``--out`` (overwriting) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("transactions", "crops", "scenes", "streams")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="milpa", description="Run one milpa job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function>, module one of " + ", ".join(MODULES))
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(".")
    if module not in MODULES or not name:
        parser.error(f"unknown job {args.job!r}")
    job = getattr(importlib.import_module(f"milpa.plans.{module}"), name, None)
    if job is None or name.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"milpa {args.job}").getOrCreate()
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
