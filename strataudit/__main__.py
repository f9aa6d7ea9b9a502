"""Run a ready-made job from the command line.

    python -m strataudit --list
    python -m strataudit increment_with_deletes /data/warehouse
    python -m strataudit audit_warehouse /data/warehouse --catalog fleet --table-like 'vehicle%' \\
        --checks 1,2,6 --env TEST --run-id 20240630 --folder /reports

Without ``--out`` the result is printed; with it the result is written as Parquet (or
``--format csv``) to a folder that must not exist yet. Jobs that keep reports take the
environment, run id and report folder; ``audit_warehouse`` also takes the catalog, name
patterns and checks.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strataudit.jobs import loans, warehouses

_HELPERS = {"read", "spec", "pair", "staging_lengths", "audited_pairs", "layer_file", "specs"}
_OPTIONS = ("catalog", "schema_like", "table_like", "checks", "env", "run_id", "folder")


def jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    return {
        name: fn
        for module in (loans, warehouses)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strataudit", description="Run a strataudit job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the layer and catalog tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    for option in _OPTIONS:
        parser.add_argument("--" + option.replace("_", "-"), help="passed to jobs that take it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    options = {o: getattr(args, o) for o in _OPTIONS if getattr(args, o) is not None}
    unknown = set(options) - set(inspect.signature(available[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if "checks" in options:
        options["checks"] = tuple(int(c) for c in options["checks"].split(","))
    spark = SparkSession.builder.appName(f"strataudit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **options)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
