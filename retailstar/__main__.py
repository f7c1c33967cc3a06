"""Run one job from the command line.

    python -m retailstar JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is any function of :mod:`retailstar.plans.jobs` (``python -m retailstar --list``
names them); DATA_DIR is the folder with the ``erp_sale_rows``, ``erp_drop_files``
and ``refresh_runs`` Parquet tables. With ``--out`` the result is written as
Parquet (overwrite); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from retailstar.plans import jobs
from retailstar.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailstar", description="Run a retail sales job on Spark.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with the input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master URL, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
