"""Run one job over a folder of inputs from the command line.

    python -m marginlens top_accounts /data/billing --show 10
    python -m marginlens account_scorecard /data/billing --out /data/reports/scorecard
    python -m marginlens margin_trend /data/store --store
    python -m marginlens --list

Jobs are the functions of :mod:`marginlens.plans.jobs` that take
``(spark, folder)``.  Output goes to ``--out`` as Parquet (or CSV with a
header) and is otherwise shown.  Spark settings come from ``spark-submit`` or
``--conf key=value``; set ``spark.checkpoint.dir`` to a shared folder on a
cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marginlens.plans import jobs


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for the six inputs")
    parser.add_argument("--store", action="store_true", help="the folder is the root of a lasting store: read its tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(registry))}) and a folder")

    from marginlens.session import build_session
    from marginlens.sources.csv import write_csv
    from marginlens.sources.store import TableStore

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"marginlens-{args.job}", **conf)
    result = registry[args.job](spark, TableStore(spark, args.folder) if args.store else args.folder)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
