"""Command-line launcher for the streaming jobs.

    python -m shopflow.jobs split-logs --base /data/shop --out /data/out/split --checkpoint /ck/split
    python -m shopflow.jobs route-changes --base /data/shop --out /data/out/routes --checkpoint /ck/routes
    python -m shopflow.jobs daily-actives --base /data/shop --out /data/out/dau --checkpoint /ck/dau
    python -m shopflow.jobs daily-counts --base /data/shop --out /data/out/dau_counts --checkpoint /ck/dau_counts
    python -m shopflow.jobs order-wide --base /data/shop --out /data/out/order_wide --checkpoint /ck/order_wide

Each reads its raw table under ``--base`` as a stream (``--kafka`` and
``--topic`` read a topic instead), runs a micro-batch every 5 seconds (``--once``
processes what is there and stops) and resumes from ``--checkpoint``.
Routes are re-read from ``--base`` in every micro-batch. Dimensions are
re-read in every micro-batch from ``--dims``, the output folder of the
route-changes job (one row per record); without it they are rebuilt from the
change table under ``--base``, which suits backfills and small tables only.
order-backlog works off all
changes that are there, in any order and in bounded steps, and stops.
"""

from __future__ import annotations

import argparse

from shopflow.operators import dims
from shopflow.operators.cdc import parse_changes
from shopflow.session import build_session
from shopflow.sources.stream import kafka_stream
from shopflow.sources.tables import read_table, table_path
from shopflow.streaming import change_routing, daily_actives, log_split, order_backlog, order_wide

SOURCES = {
    "split-logs": "app_log",
    "route-changes": "db_changes",
    "daily-actives": "app_log",
    "daily-counts": "app_log",
    "order-wide": "db_changes",
    "order-versions": "db_changes",
    "order-backlog": "db_changes",
}


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs one job until it stops."""
    parser = argparse.ArgumentParser(prog="shopflow.jobs", description="Run a shopflow streaming job.")
    parser.add_argument("job", choices=sorted(SOURCES))
    parser.add_argument("--base", required=True, help="folder of the raw tables (and dimension source)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--as-of", default=None, help="reference date for ages (default: today)")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--kafka", default=None, help="Kafka bootstrap servers to read from")
    parser.add_argument("--topic", default=None, help="Kafka topic to read")
    parser.add_argument("--dims", default=None, help="output folder of the route-changes job, for dimensions")
    args = parser.parse_args(argv)

    spark = build_session(f"shopflow-{args.job}")
    base = args.base
    source = kafka_stream(spark, args.kafka, args.topic) if args.kafka else table_path(base, SOURCES[args.job])
    trigger = {"availableNow": True} if args.once else None
    as_of = args.as_of

    def dims_loader():
        day = as_of if as_of else spark.range(1).selectExpr("current_date() AS d").first()["d"].isoformat()
        if args.dims:
            return dims.from_snapshot(change_routing.read_dimension_table(spark, args.dims), day)
        chg = parse_changes(read_table(spark, base, "db_changes"))
        return dims.user_dimension(chg, day), dims.province_dimension(chg)

    if args.job == "split-logs":
        query = log_split.start_log_split(spark, source, args.out, args.checkpoint, trigger)
    elif args.job == "route-changes":
        query = change_routing.start_change_routing(
            spark, source, args.out, args.checkpoint, lambda: read_table(spark, base, "table_routes"), trigger
        )
    elif args.job == "daily-actives":
        query = daily_actives.start_daily_active_table(spark, source, args.out, args.checkpoint, dims_loader, trigger)
    elif args.job == "daily-counts":
        query = daily_actives.start_daily_counts(spark, source, args.out, args.checkpoint, trigger)
    elif args.job == "order-versions":
        query = order_wide.start_insert_versions(spark, source, args.out, args.checkpoint, trigger)
    elif args.job == "order-backlog":
        query = order_backlog.start_order_backlog(spark, source, args.out, args.checkpoint, dims_loader)
    else:
        query = order_wide.start_order_wide(spark, source, args.out, args.checkpoint, dims_loader, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
