"""Run one job from the command line, e.g. under spark-submit.

    spark-submit --py-files tradelens.zip -m tradelens \\
        trade_summary_per_country /data/tables --param revision=HS17 --output /data/out

Without `--output` the first rows are shown; with it the result is written
as Parquet (replacing the folder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tradelens import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of `tradelens.jobs` that take (spark, root, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def _typed(fn, key: str, text: str):
    annotation = str(inspect.signature(fn).parameters[key].annotation)
    if "int" in annotation and text.lstrip("-").isdigit():
        return int(text)
    return text


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--output", help="folder to write the result to as Parquet")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _typed(fn, key, value)
    spark = SparkSession.builder.appName(f"tradelens {args.job}").getOrCreate()
    result = fn(spark, args.root, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
