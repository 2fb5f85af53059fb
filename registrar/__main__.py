"""Run one job from the command line.

    python -m registrar JOB TABLES_DIR [--out FOLDER] [--show N]

The session takes its settings from ``spark-submit`` or the environment;
``spark.checkpoint.dir`` must name a folder every executor can reach. With
``--out`` the result is also written as tab-separated text to FOLDER.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from registrar.jobs import JOBS
from registrar.session import shared_root
from registrar.sources.reports import write_tsv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="registrar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"registrar-{args.job}").getOrCreate()
    shared_root(spark)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        write_tsv(result, args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
