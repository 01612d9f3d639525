"""Command line: ``python -m martworks list``, ``run JOB FOLDER [--out PATH]``, ``specs SPEC_FOLDER FOLDER DATABASE`` or ``finish DATABASE``.

``run`` executes one job of :mod:`martworks.jobs` over the shop tables in
FOLDER and either shows the first rows or writes the whole result as Parquet
to PATH.  ``specs`` makes the copies and then the marts that the spec files in
SPEC_FOLDER declare, from the tables in FOLDER to the catalog database DATABASE,
which must exist.  ``finish`` puts tables of DATABASE in place whose replacement
a killed job left half done; run it while no job writes there.  The session
comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import inspect

from martworks import jobs


def available_jobs() -> dict[str, object]:
    """Public functions of :mod:`martworks.jobs` taking (spark, root)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job over a folder of shop tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--scale", action="store_true", help="apply martworks.session.SCALE_SETTINGS")
    specs = sub.add_parser("specs", help="make the copies and marts declared by a folder of spec files")
    specs.add_argument("spec_folder")
    specs.add_argument("folder", help="shop tables that the copies read")
    specs.add_argument("database", help="catalog database that copies and marts are written to")
    finish = sub.add_parser("finish", help="complete table replacements that a killed job left half done")
    finish.add_argument("database")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return

    from pyspark.sql import SparkSession

    from martworks.session import with_scale_settings
    from martworks.sources.materialize import finish_swaps
    from martworks.sources.stores import CatalogStore

    if args.command == "specs":
        spark = SparkSession.builder.appName("martworks-specs").getOrCreate()
        for name, table in jobs.run_specs(spark, args.spec_folder, args.folder, args.database).items():
            print(f"{name}: {table.count()} rows")
        return

    if args.command == "finish":
        spark = SparkSession.builder.appName("martworks-finish").getOrCreate()
        for table in finish_swaps(spark, CatalogStore(args.database)):
            print(f"{table}: in place")
        return

    builder = SparkSession.builder.appName(f"martworks-{args.job}")
    if args.scale:
        builder = with_scale_settings(builder)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
