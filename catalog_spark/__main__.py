"""Run one catalogue job and store its result as Parquet.

    python -m catalog_spark <job> <table folder> <output path> [--master local[8]]

``<job>`` is a function name of :mod:`catalog_spark.jobs`, such as ``union_products`` or
``pasarnusa_discovery``. Use ``--list`` to print the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    from catalog_spark import jobs
    from catalog_spark.session import build_session

    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_"))
    ap = argparse.ArgumentParser(prog="catalog_spark")
    ap.add_argument("job", nargs="?")
    ap.add_argument("folder", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--master")
    ap.add_argument("--partitions", type=int)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.folder or not args.output:
        ap.error("need a known job, a table folder and an output path")
    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    getattr(jobs, args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
