"""Command line: run one job over a table folder and write its result.

    spark-submit --py-files tickforge.zip -m tickforge hourly_bars /data/ticks /data/out/hourly_bars \\
        --as-of "2026-03-30 00:00:00"
    python -m tickforge daily_quality /data/ticks --show 20

The job names are the functions of :mod:`tickforge.jobs`,
:mod:`tickforge.topic_jobs`, :mod:`tickforge.mart_jobs` and
:mod:`tickforge.stream_jobs`.  ``--root`` names the folder in which a job's
tables last, so that the next run goes on from there.  With an output path the result is written as
Parquet (overwriting that path); without one, ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickforge import jobs, mart_jobs, stream_jobs, topic_jobs
from tickforge.session import use_utc

MODULES = (jobs, topic_jobs, mart_jobs, stream_jobs)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables_dir"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tickforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--root", help="where the job's tables last, for jobs that write any")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickforge-{args.job}").getOrCreate()
    use_utc(spark)
    if args.as_of:
        spark.conf.set("tickforge.as_of", args.as_of)
    lasting = {"root": args.root} if args.root else {}
    result = registry[args.job](spark, args.tables_dir, **lasting)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
