"""Run one job over a folder of stored tables: ``python -m livetally <job> <folder>``.

The result is shown (``--show``) and/or written as Parquet (``--out``, a new folder).
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from livetally import entrypoints
from livetally.session import build_session


def job_names() -> list[str]:
    """Public functions of ``entrypoints`` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(entrypoints, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != entrypoints.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="livetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = build_session(app_name=f"livetally-{args.job}")
    result = getattr(entrypoints, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
