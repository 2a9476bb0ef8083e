"""Run one mart job from the command line and store its result as Parquet.

    spark-submit --py-files screenmart.zip screenmart/__main__.py most_popular \\
        s3a://catalogue/published s3a://reports/most_popular
    python -m screenmart --list

The job reads the folder of published tables (``<folder>/<table>.parquet``);
the result replaces the output folder.  The session's ``spark.checkpoint.dir``
must name a shared folder for jobs that materialise intermediate data.
"""

from __future__ import annotations

import argparse
import inspect

from screenmart import jobs, operator_jobs


def available_jobs() -> dict:
    found = {}
    for module in (operator_jobs, jobs):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(func).parameters)
            if func.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                found[name] = func
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="screenmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(known), help="the job to run")
    parser.add_argument("tables", nargs="?", help="folder of published catalogue tables")
    parser.add_argument("output", nargs="?", help="folder the result replaces")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("--shuffle-partitions", type=int, help="apply the scale settings with this width")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(known):
            print(name)
        return
    if not (args.tables and args.output):
        parser.error("a job needs a table folder and an output folder")

    from pyspark.sql import SparkSession

    from screenmart.session import apply_scale_settings

    spark = SparkSession.builder.appName(f"screenmart-{args.job}").getOrCreate()
    if args.shuffle_partitions:
        apply_scale_settings(spark, args.shuffle_partitions)
    known[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
