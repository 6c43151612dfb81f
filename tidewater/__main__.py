"""Run one job from the command line: ``python -m tidewater NAME TABLE_DIR [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.catalog import jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
