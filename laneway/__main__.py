"""Run one job from the command line.

    python -m laneway plans.traffic.sliding_window_stats /path/to/tables [--out /path/out] [--master local[*]]

The job is named by its module path below ``laneway`` and is called with ``(spark, data_dir)``.
Without ``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from laneway.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m laneway", description="Run a laneway job.")
    parser.add_argument("job", help="module path and function, e.g. plans.traffic.sliding_window_stats")
    parser.add_argument("data_dir", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"laneway.{module_name}"), function_name)
    spark = build_session(args.master, f"laneway {function_name}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
