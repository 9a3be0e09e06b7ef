"""Run one job over a data folder and write its result.

    python -m ledgerlink JOB INPUT_FOLDER OUTPUT_PATH [--format parquet|json]
    python -m ledgerlink --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlink", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None, help="Spark master when run outside a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.input_folder and args.output_path):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_PATH are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.input_folder)
    df.write.mode("errorifexists").format(args.format).save(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
