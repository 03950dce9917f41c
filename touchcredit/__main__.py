"""Command line: ``spark-submit -m touchcredit ...`` or ``python -m touchcredit ...``.

    python -m touchcredit run TABLES_DIR STORE_DIR [--start D] [--end D]
        One equal-split run; prints the run statistics and the CSV path.
    python -m touchcredit job NAME TABLES_DIR [--show N]
        Any named job; prints its row count (and the first N rows).

On a cluster the session comes from ``spark-submit`` and must name a shared
``spark.checkpoint.dir``; locally a session is created.
"""

from __future__ import annotations

import argparse
import json
import sys


def _jobs():
    from touchcredit.jobs import analytics, core, scoring, streams
    found = {}
    for module in (core, analytics, scoring, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="touchcredit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="one equal-split attribution run")
    run.add_argument("tables_dir")
    run.add_argument("store_dir")
    run.add_argument("--start")
    run.add_argument("--end")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from touchcredit.session import local_session
    spark = SparkSession.getActiveSession() or local_session()

    if args.command == "run":
        from touchcredit.plans import runs
        from touchcredit.sources.raw import RawTables
        result = runs.attribution_run(spark, RawTables.read(spark, args.tables_dir), store_root=args.store_dir,
                                      start=args.start, end=args.end)
        print(json.dumps({**result.statistics, "csv": result.csv_path}))
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    df = jobs[args.name](spark, args.tables_dir)
    print(f"{args.name}: {df.count()} rows")
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
