"""Command line: list the jobs, or run one over a source folder.

    python -m reelframe list
    python -m reelframe run genre_trends /data/movies --show 20
    python -m reelframe run catalog /data/movies --output /data/out/catalog

``run`` uses the active Spark configuration (``spark-submit`` settings or
defaults); jobs that write tables need ``spark.checkpoint.dir`` or
``spark.reelframe.lake`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from reelframe.jobs import all_jobs
from reelframe.sources.tables import FORMAT_SETTING


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder with movies, ratings, tags, links, genre_quotas")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the tables in source_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:28s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m reelframe list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"reelframe-{args.job}").getOrCreate()
    spark.conf.set(FORMAT_SETTING, args.format)
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
