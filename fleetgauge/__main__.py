"""Command line: build the warehouse, or run one job and write its result.

    python -m fleetgauge build SOURCE_DIR WAREHOUSE_DIR
    python -m fleetgauge run JOB SOURCE_DIR OUTPUT_DIR
    python -m fleetgauge jobs

``run`` writes the job's result as parquet to a new OUTPUT_DIR (it refuses
to write into an existing one).
"""

from __future__ import annotations

import argparse
import json
import sys

from fleetgauge.plans import checks, forecasting, profiles, reports, research, trips, warehouse
from fleetgauge.session import build_session
from fleetgauge.streaming import silver_stream

MODULES = [trips, checks, profiles, reports, forecasting, research]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "source_dir") and fn.__code__.co_argcount == 2:
                found[name] = fn
    found["stream_silver_trips"] = silver_stream.stream_silver_trips
    found["warehouse_tables"] = warehouse.warehouse_tables
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetgauge")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="bronze, silver, checks and gold, in layer order")
    b.add_argument("source_dir")
    b.add_argument("warehouse_dir")
    r = sub.add_parser("run", help="run one job and write its result as parquet")
    r.add_argument("job")
    r.add_argument("source_dir")
    r.add_argument("output_dir")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip()
            print(f"{name}: {doc.splitlines()[0] if doc else ''}")
        return 0
    spark = build_session()
    if args.command == "build":
        result = warehouse.build_warehouse(spark, args.source_dir, args.warehouse_dir)
        print(json.dumps({"version": result.version, "passed": result.passed,
                          "checks": result.checks, "published": result.published}, default=str))
        return 0 if result.passed else 2
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m fleetgauge jobs'")
    available[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
