"""Run one job from the command line and store its result.

    spark-submit --py-files isotherm.zip -m isotherm station_stats /data/weather /out/station_stats

or ``python -m isotherm JOB DATA_DIR OUTPUT [--format parquet]``. The data
folder holds reading_messages.parquet, station_responses.parquet and
observation_responses.parquet; the result is written to OUTPUT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from isotherm.plans import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="isotherm", description="Run one isotherm job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"isotherm-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
