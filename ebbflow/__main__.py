"""Run one ready-made job: ``python -m ebbflow JOB DATA_DIR OUT_DIR``.

Reads the raw tables from ``DATA_DIR`` (``<table>.parquet`` each) and writes the
job's result to ``OUT_DIR`` as Parquet. ``python -m ebbflow --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import access, behavior, files, orders, sensors, tallies, traffic, words
from .session import build_session

_MODULES = (access, behavior, files, orders, sensors, tallies, traffic, words)


def available_jobs() -> dict[str, object]:
    """Every public ``job(spark, data_dir)`` function of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    """Parse the command line and run one job, or list the jobs."""
    parser = argparse.ArgumentParser(prog="ebbflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    spark = build_session(f"ebbflow-{args.job}", master=args.master)
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
