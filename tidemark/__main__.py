"""Run one job from the command line and write its result.

    python -m tidemark JOB LANDING_DIR OUTPUT_DIR [--format parquet|json|csv]

JOB is the name of a job function in ``tidemark.plans`` (for example
``dedup_job`` or ``orphan_errors_grace_job``); ``python -m tidemark --list``
prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import dedup, events, orphans, publish, resume, store, streams, summaries, topics, words
from tidemark.session import local_session

JOB_MODULES = (dedup, events, orphans, publish, resume, store, streams, summaries, topics, words)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            return fn
    return None


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__:
                if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                    names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.landing_dir and args.output_dir):
        parser.error("JOB, LANDING_DIR and OUTPUT_DIR are required")
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = local_session(app=f"tidemark-{args.job}")
    job(spark, args.landing_dir).write.mode("overwrite").format(args.format).save(args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
