"""Run one job from the command line.

    python -m crashlens JOB SOURCE_DIR [--input-format csv] [--path units=FILE ...] [--output DIR] [--format json|parquet|csv] [--show N]
    spark-submit --py-files crashlens.zip -m crashlens ...   (or a wrapper script)

JOB is the name of a function in ``crashlens.plans.jobs`` or
``crashlens.streaming.jobs`` (for example ``top_makes_speeding_licensed``
or ``stream_ingest_units``); ``--list`` prints them. The session comes from
``SparkSession.builder.getOrCreate()``, so spark-submit settings apply.
With ``--output`` the result is written there (replacing an earlier
output); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _available() -> dict:
    from crashlens.plans import jobs
    from crashlens.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashlens", description="Run a crashlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the extracts")
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv"], help="format of the extracts")
    parser.add_argument("--path", action="append", default=[], metavar="EXTRACT=PATH",
                        help="where a single extract lies, if not in SOURCE_DIR under its name")
    parser.add_argument("--multi-line", action="store_true", help="quoted CSV text may hold line breaks")
    parser.add_argument("--output", help="write the result to this folder")
    parser.add_argument("--format", default="json", choices=["json", "parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    available = _available()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.source_dir:
        parser.error("SOURCE_DIR is required")

    from pyspark.sql import SparkSession

    from crashlens.sources.extracts import Extracts
    from crashlens.sources.storage import write_json

    # A batch run needs no web page; spark-submit settings still apply.
    spark = SparkSession.builder.appName(f"crashlens {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    source = args.source_dir
    if args.input_format != "parquet" or args.path:
        if args.job.startswith("stream_"):
            parser.error("streams read folders of Parquet files")
        source = Extracts(source, args.input_format, tuple(tuple(p.split("=", 1)) for p in args.path), args.multi_line)
    result = available[args.job](spark, source)
    if args.output:
        if args.format == "json":
            write_json(result, args.output)
        else:
            writer = result.write.mode("overwrite")
            if args.format == "csv":
                writer = writer.option("header", True)
            getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
