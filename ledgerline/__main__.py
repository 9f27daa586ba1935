"""Run one job from the command line.

    python -m ledgerline list
    python -m ledgerline JOB RAW_DIR [--output PATH] [--show N]

``RAW_DIR`` holds one Parquet dataset per raw table. Without ``--output``
the first ``N`` result rows are shown; with it the whole result is written
as Parquet to ``PATH`` (replacing it). Submit with ``spark-submit -m`` or
``spark-submit ledgerline/__main__.py`` to run on a cluster; the session
comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from ledgerline.plans import analytics_jobs, jobs, load_jobs, mart_parts, store_copies, stream_jobs

JOB_MODULES = [jobs, load_jobs, analytics_jobs, stream_jobs, mart_parts, store_copies]


def available_jobs() -> dict[str, Callable]:
    """Every public job function ``(spark, raw_dir, ...)`` of the job modules."""
    found: dict[str, Callable] = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = str(signature.return_annotation)
            if list(signature.parameters)[:2] == ["spark", "raw_dir"] and \
                    returns.endswith("DataFrame"):
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("raw_dir", nargs="?", help="folder of raw Parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing RAW_DIR; try 'list'")

    from pyspark.sql import SparkSession

    from ledgerline.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = registry[args.job](spark, args.raw_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
