"""Run one job and write its result.

    python -m roomsense plans.timeline_jobs:daily_comfort_timeline /data/comfort /out/daily --format parquet

The job is ``module:function`` below the ``roomsense`` package; the function
takes ``(spark, base_dir)`` and returns a DataFrame, which is written to the
output folder. Further arguments of the function are given by name; a list is
separated by commas:

    python -m roomsense plans.timeline_jobs:comfort_timeline_on_request /data/comfort /out/co2 \\
        --set first_day=2025-10-01 last_day=2025-10-31 bucket=2H measures=co2,noise rooms=A-001
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from roomsense.session import build_session


def job_arguments(job: Callable, texts: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments of a job; sequences take comma-separated values, numbers are parsed."""
    known = inspect.signature(job).parameters
    out: dict[str, object] = {}
    for text in texts:
        name, _, value = text.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no argument {name!r}")
        kind = str(known[name].annotation)
        if "Sequence" in kind:
            out[name] = [v for v in value.split(",") if v]
        else:
            out[name] = float(value) if "float" in kind else int(value) if "int" in kind else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roomsense", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below the roomsense package")
    parser.add_argument("base_dir", help="folder holding the stored tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--set", nargs="*", default=[], metavar="NAME=VALUE", help="further arguments of the job")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"roomsense.{module_name}"), function_name)
    given = job_arguments(job, args.set)
    spark = build_session(args.master)
    job(spark, args.base_dir, **given).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
