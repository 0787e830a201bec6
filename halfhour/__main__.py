"""Run one job on a data folder: ``python -m halfhour <job> <folder> [--staging PATH] [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet. ``--list`` prints the
available jobs with their one-line descriptions.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from halfhour import jobs
from halfhour.sources.tables import StagedFolder


def available() -> dict[str, str]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and len(params) == 2:
            out[name] = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="halfhour", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--staging", help="folder of stored staging tables, read instead of parsing the logs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        for name, doc in sorted(names.items()):
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"halfhour-{args.job}").getOrCreate()
    folder = StagedFolder(args.folder, args.staging) if args.staging else args.folder
    df = getattr(jobs, args.job)(spark, folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
