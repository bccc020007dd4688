"""Command-line runner: ``python -m strideframe JOB TABLES_DIR [--out PATH] [--format parquet|csv|show] [--set NAME=VALUE]``.

``--set`` gives a job's own parameters, such as ``--set user_lo=1000 --set gap=500000000`` or
``--set "user_ids=[7]"``. Runs one job over a folder of Parquet tables and writes its result (or shows
the first rows). The Spark session comes from the environment, for example
``spark-submit``; ``spark.checkpoint.dir`` must name a folder shared by all
executors.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from .plans import erasure, features, ingest, live, readings, refresh, sketches, streams, training, uploads, windows

MODULES = (readings, ingest, uploads, windows, features, refresh, training, live, sketches, streams, erasure)


def jobs() -> dict:
    """Every public job ``f(spark, tables_dir, ...)`` of the job modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def parameter(text: str) -> tuple[str, object]:
    """Name and value of ``NAME=VALUE``; a value that is no Python literal is taken as text."""
    name, there, value = text.partition("=")
    if not there:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="strideframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here (required unless --format show)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "show"))
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--set", dest="options", metavar="NAME=VALUE", type=parameter, action="append", default=[],
                        help="a parameter of the job, may be repeated")
    args = parser.parse_args(argv)
    try:
        inspect.signature(available[args.job]).bind(None, args.tables_dir, **dict(args.options))
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = SparkSession.builder.appName(f"strideframe-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **dict(args.options))
    if args.format == "show":
        result.show(50, truncate=False)
        return
    if not args.out:
        parser.error("--out is required unless --format show")
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
