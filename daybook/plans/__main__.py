"""Run one ready-made job over a folder of tables and write its result.

    python -m daybook.plans consumer_lag --tables /data/tables --out /data/reports/lag
    python -m daybook.plans --list

The result is written as Parquet to ``--out``, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.plans import archive_queries, estimate_queries, log_queries, stream_queries

JOB_MODULES = (archive_queries, estimate_queries, log_queries, stream_queries)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made job: public functions of the plan modules taking (spark, tables_dir)."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then list the jobs or run one."""
    known = jobs()
    p = argparse.ArgumentParser(description="Run a daybook job over a folder of tables.")
    p.add_argument("job", nargs="?", choices=sorted(known))
    p.add_argument("--tables", help="folder holding the input tables")
    p.add_argument("--out", help="new folder for the result, written as Parquet")
    p.add_argument("--list", action="store_true", help="list the jobs and what they do")
    args = p.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if not args.tables or not args.out:
        p.error("a job needs --tables and --out")
    spark = SparkSession.builder.appName(f"daybook-{args.job}").getOrCreate()
    known[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
