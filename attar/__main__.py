"""Run one job from the command line.

    python -m attar JOB TABLE_ROOT [--out PATH] [--format parquet|json|csv] [--master URL]
    python -m attar --list

Without ``--out`` the first rows are printed. Jobs are the public functions of
the ``attar.plans`` modules, each taking (spark, table_root).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from attar.plans import ingest, ledger, maintenance, models, planning, preparation, shop, streams
from attar.session import build_session

MODULES = [shop, ledger, planning, preparation, models, maintenance, ingest, streams]


def jobs() -> dict:
    """Public (spark, root) functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"] and len(params) == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m attar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table root; see --list")
    spark = build_session(master=args.master, app_name=f"attar-{args.job}")
    result = registry[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else getattr(writer, args.format)(args.out))
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
