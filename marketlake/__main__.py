"""Command line: run one job over a folder of input tables, or refresh a lake from feed files.

    python -m marketlake <job> <tables_folder> [--out <folder>] [--show N]
    python -m marketlake --feeds <folder> --dictionary <file> --lake <folder>

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m marketlake --list`` lists the jobs. The second form
lands JSON feed files, rebuilds the lake's tables and prints their row counts.
"""

from __future__ import annotations

import argparse
import inspect

from marketlake.plans import jobs
from marketlake.plans.lake import refresh_from_files
from marketlake.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--feeds", help="folder of JSON feed files")
    parser.add_argument("--dictionary", help="JSON file of skills and their aliases")
    parser.add_argument("--lake", help="folder of the lake to refresh")
    args = parser.parse_args(argv)
    if args.feeds or args.dictionary or args.lake:
        if not (args.feeds and args.dictionary and args.lake):
            parser.error("--feeds, --dictionary and --lake go together")
        refresh_from_files(build_session(args.master), args.feeds, args.dictionary, args.lake).show(truncate=False)
        return
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = build_session(args.master)
    df = registry[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
