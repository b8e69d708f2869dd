"""Run one job from the command line and show (or save) its result.

    python -m carwash plans.catalogue.enrich_catalogue /data/lake/raw
    python -m carwash plans.registrations.price_summary /data/lake/raw --output /data/out/price_summary

(with the repository folder on ``PYTHONPATH``, or shipped to the cluster with ``--py-files``)

The job is named by its dotted path inside the package; it receives the active session and the
input folder. With ``--output`` the result is written as Parquet (overwriting), otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carwash", description="Run one carwash job.")
    parser.add_argument("job", help="dotted path inside the package, e.g. plans.catalogue.enrich_catalogue")
    parser.add_argument("data_dir", help="folder holding the raw inputs as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"carwash.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"carwash {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
