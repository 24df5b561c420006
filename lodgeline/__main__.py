"""Run one job from the command line: ``python -m lodgeline JOB SOURCE_ROOT [--rows N] [--out PATH]``.

Prints the first rows of the result, or writes it as Parquet with ``--out``. Jobs are the
functions of :mod:`lodgeline.jobs`, its ``targets`` and its ``operators``; ``--list`` names them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lodgeline import jobs
from lodgeline.jobs import operators, targets


def available() -> dict:
    out = {}
    for module in (jobs, targets, operators):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_root", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing")
    parser.add_argument("--target", help="folder of a migration: migrate_end_to_end writes its layers there, reports read them")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.source_root:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_ROOT; see --list")
    job = registry[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --target")
    from lodgeline.session import build_session

    spark = build_session(master=args.master)
    df = job(spark, args.source_root, **({"target": args.target} if args.target else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
