"""Run one query or job from the command line (or through ``spark-submit``).

    python -m fleetlens jobs.fleet_scoring_run /data/fleet
    python -m fleetlens scoring.top_drivers /data/fleet --show 10
    python -m fleetlens recommend.recommend_drivers /data/fleet --write /data/out/recs

The name is ``<module>.<function>`` of a module in ``fleetlens.plans`` (or
``streaming.jobs``); the function is called with the session and the data
folder. Jobs write their own tables under ``--output`` (the session's output
folder); ``--write`` also stores the returned table as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from fleetlens.session import OUTPUT_DIR_CONF, build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"expected <module>.<function>, got {name!r}")
    package = "fleetlens" if module.startswith("streaming.") else "fleetlens.plans"
    try:
        return getattr(importlib.import_module(f"{package}.{module}"), function)
    except (ImportError, AttributeError) as exc:
        raise SystemExit(f"no query or job named {name!r}: {exc}") from exc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", help="<module>.<function>, e.g. jobs.matching")
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--master", help="Spark master (leave unset under spark-submit)")
    parser.add_argument("--output", help="folder the jobs write their tables to")
    parser.add_argument("--write", help="also store the returned table here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = parser.parse_args(argv)

    run = resolve(args.name)
    spark = build_session(f"fleetlens {args.name}", master=args.master)
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    result = run(spark, args.data_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        print(f"{args.name}: {result.count()} rows")


if __name__ == "__main__":
    main()
