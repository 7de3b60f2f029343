"""Run one orderflow job from the command line.

    python -m orderflow mart_daily_revenue /data/orders --out /data/out/daily
    python -m orderflow run_quality_tests /data/orders --show 20
    python -m orderflow --list

The job reads the tables of the source folder; its result is written as
Parquet to ``--out`` (which must not exist yet) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from orderflow.plans import jobs
from orderflow.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding raw_orders, order_messages, product_catalog")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry or not args.source:
        parser.error(f"give one of the listed jobs and a source folder (got {args.job!r})")
    spark = build_session(f"orderflow-{args.job}", master=args.master)
    result = registry[args.job](spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
