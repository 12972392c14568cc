"""Command line: run one job over a folder of landed tables.

    python -m sextant longest_stay_job hdfs:///landing/2026-10 --out hdfs:///out/stays
    python -m sextant word_count /data/landing --show 20
    python -m sextant --list

The result is written as Parquet to ``--out`` (the write fails if the folder exists) and/or
shown. The session takes its master and settings from ``spark-submit``; ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sextant.jobs import (
    bayes, clustering, mobility, people, phrases, profiles, regression, streams, text_index, traffic,
    travel, trees, visits, words)
from sextant.session import build_session

_MODULES = (mobility, visits, travel, words, text_index, phrases, people, bayes, regression,
            clustering, traffic, profiles, trees, streams)


def available_jobs() -> dict:
    """Every public ``job(spark, data_dir)`` function of the job modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name.startswith("run_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sextant", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    spark = build_session(app_name=f"sextant-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
