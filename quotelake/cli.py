"""Run one job from the command line.

With the package installed (or on ``PYTHONPATH``)::

    python -m quotelake.cli bronze_quotes /data/quotes --root /lake
    python -m quotelake.cli provider_disagreement /data/quotes --out /reports/disagreement

Under ``spark-submit``, submit this file and ship the package with ``--py-files quotelake.zip``.

Jobs are the functions of ``quotelake.plans.jobs`` and ``quotelake.plans.lake_jobs`` that take
``(spark, tables_dir)``. The result is written as Parquet to ``--out`` (replacing it) or, without
``--out``, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quotelake.plans import jobs, lake_jobs


def available_jobs() -> dict:
    """Name -> job function, for every public ``(spark, tables_dir, ...)`` function of the job modules."""
    found = {}
    for module in (jobs, lake_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(description="Run a quotelake job over a folder of input tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--root", help="lake root for jobs that store layers")
    parser.add_argument("--target", help="existing table merged into, for the merge jobs")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quotelake-{args.job}").getOrCreate()
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.root and "root" in params:
        kwargs["root"] = args.root
    if "target_path" in params:
        if not args.target:
            parser.error(f"{args.job} needs --target")
        kwargs["target_path"] = args.target
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
