"""Command line: build the warehouse, load a month, compact a table or run any job.

    python -m starforge build --raw RAW --out WAREHOUSE
    python -m starforge refresh --raw RAW --warehouse WAREHOUSE --year 2016 --month 4
    python -m starforge compact --table WAREHOUSE/i94data --target-mb 128
    python -m starforge run trends.trend_seasonal --raw RAW --out RESULT
"""

from __future__ import annotations

import argparse
import importlib

from starforge.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build, check and write the six tables")
    build.add_argument("--raw", required=True)
    build.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh", help="load one delivery month into a warehouse")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--year", type=int, required=True)
    refresh.add_argument("--month", type=int, required=True)
    compact = sub.add_parser("compact", help="rewrite a partitioned table into larger files")
    compact.add_argument("--table", required=True)
    compact.add_argument("--target-mb", type=int, default=128)
    run = sub.add_parser("run", help="run a job: module.function under starforge.plans, or "
                                      "plans.module.function / streaming.module.function")
    run.add_argument("job")
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "build":
        from starforge.plans.warehouse import build_warehouse_to
        build_warehouse_to(spark, args.raw, args.out).show()
    elif args.command == "refresh":
        from starforge.plans.maintenance import refresh_month
        refresh_month(spark, args.raw, args.warehouse, args.year, args.month).show()
    elif args.command == "compact":
        from starforge.plans.maintenance import compact_partitions
        compact_partitions(spark, args.table, target_bytes=args.target_mb * 1024 * 1024).show()
    else:
        module, _, name = args.job.rpartition(".")
        package = module if module.startswith(("plans.", "streaming.")) else f"plans.{module}"
        job = getattr(importlib.import_module(f"starforge.{package}"), name)
        job(spark, args.raw).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
