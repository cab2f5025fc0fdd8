"""Run one job from the command line.

    python -m shoplens <job> <tables_dir> [--out PATH] [--master local[8]]
    python -m shoplens --list

``<job>`` is any job of ``shoplens.plans`` (for example ``channel_pv_uv``,
``click_report_job``, ``order_report_job``, ``replica_sync_job``,
``stream_channel_totals``).  The result is written as Parquet to ``--out`` or,
without it, a sample is printed.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import ads, clickstream, keyed_store, orders, replica, streams
from shoplens.session import get_session

MODULES = (clickstream, ads, orders, replica, keyed_store, streams)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(sorted(available))}")
    spark = get_session(f"shoplens-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
