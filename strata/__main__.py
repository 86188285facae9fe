"""Run one named job from the command line.

    python -m strata <job> <input_folder> [<output_path>] [--master local[8]]

Without an output path the first rows are printed; with one, the whole result is
written there as Parquet. ``python -m strata --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import jobs
from strata.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. fact_sales")
    parser.add_argument("input_folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_path", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.input_folder or args.job not in job_names():
        parser.print_help()
        return 2
    spark = build_session(args.master, f"strata-{args.job}")
    df = getattr(jobs, args.job)(spark, args.input_folder)
    if args.output_path:
        df.write.mode("overwrite").parquet(args.output_path)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
