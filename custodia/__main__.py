"""Command line: run one job over a folder of tables.

    python -m custodia list
    python -m custodia run claims_status_exposure /data/tables --show 20
    python -m custodia run validate_raw_objects /data/tables --output /data/reports/validation

Jobs are the public ``(spark, base_dir)`` functions of :mod:`custodia.plans`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from custodia.plans import (audit, claims, dispatch, events, extract, feeds, loads, monitoring,
                            reprocess, transforms, zone)
from custodia.session import build_session

MODULES = (audit, claims, dispatch, events, extract, feeds, loads, monitoring, reprocess,
           transforms, zone)


def jobs() -> dict[str, Callable]:
    """Every public function of the plan modules taking (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="custodia")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding the tables as <name>.parquet")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(app_name=f"custodia-{args.job}", master=args.master)
    result = available[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
