"""Command line: load raw trip files, replay stranded batches, stream new files, and print or export reports.

    python -m ridelake load --location WAREHOUSE SOURCE [SOURCE ...]
    python -m ridelake replay --location WAREHOUSE
    python -m ridelake compact --location WAREHOUSE
    python -m ridelake runs --location WAREHOUSE
    python -m ridelake stream --location WAREHOUSE --checkpoint DIR SOURCE_DIR
    python -m ridelake report daily_metrics --location WAREHOUSE [--start D --end D --hours 7 9 --licence HV0003]
    python -m ridelake report top_routes --location WAREHOUSE --export OUT_DIR

WAREHOUSE is the shared folder holding the fact and staging tables; they are created there when missing.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from ridelake.operators import display, reports
from ridelake.operators.filters import ReportFilter

FILTERED_REPORTS = {
    "trip_kpis": reports.trip_kpis,
    "daily_metrics": reports.daily_metrics,
    "hourly_metrics": reports.hourly_metrics,
    "top_pickup_zones": reports.top_pickup_zones,
    "top_routes": reports.top_routes,
    "quality_flags": reports.quality_flags,
    "quality_ratios": reports.quality_ratios,
    "revenue_by_hour": reports.revenue_by_hour,
    "revenue_zones": reports.revenue_zones,
}
WHOLE_TABLE_REPORTS = {
    "latest_trips": reports.latest_trips,
    "sample_fact_rows": reports.sample_fact_rows,
    "top10_pickup_zones": reports.top_zones_by_trips,
    "avg_tips_by_hour": reports.avg_tips_by_hour,
    "daily_trip_trend": reports.daily_trip_trend,
    "top_earning_zones": reports.top_earning_zones,
    "peak_hours": reports.peak_hours,
    "miles_per_minute": reports.miles_per_minute,
    "fact_row_count": reports.fact_row_count,
    "fact_freshness": reports.fact_freshness,
    "fact_date_bounds": reports.fact_date_bounds,
    "license_values": reports.license_values,
    "approx_duration_quantiles_by_hour": reports.duration_quantiles_by_hour,
    "approx_distinct_routes_by_day": reports.distinct_routes_by_day,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ridelake", description="Trip analytics on Spark")
    p.add_argument("--master", default=None, help="Spark master; default: as configured by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    def tables_args(sp):
        sp.add_argument("--location", required=True, help="shared folder of the fact and staging tables")
        sp.add_argument("--database", default="trips")

    load = sub.add_parser("load", help="clean raw trip files and load them insert-if-absent")
    tables_args(load)
    load.add_argument("--init-db", action="store_true", help="only create the tables (they are created anyway)")
    load.add_argument("sources", nargs="*", help="raw Parquet files or folders, of any mix of layouts")

    replay = sub.add_parser("replay", help="merge batches stranded in staging, then purge them")
    tables_args(replay)

    compact = sub.add_parser("compact", help="merge the fact table's small files, day by day")
    tables_args(compact)
    compact.add_argument("--file-mb", type=int, default=256)

    runs = sub.add_parser("runs", help="show the run log: rows read, kept and inserted per load")
    tables_args(runs)
    runs.add_argument("--rows", type=int, default=50)

    stream = sub.add_parser("stream", help="load raw files as they arrive in a folder")
    tables_args(stream)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int, help="default: as many as make up 8 GB")
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when done")
    stream.add_argument("source")

    report = sub.add_parser("report", help="print or export a report on the fact table")
    tables_args(report)
    report.add_argument("name", choices=sorted([*FILTERED_REPORTS, *WHOLE_TABLE_REPORTS, "kpi_tiles"]))
    report.add_argument("--start")
    report.add_argument("--end")
    report.add_argument("--hours", nargs=2, type=int, default=(0, 23))
    report.add_argument("--licence", action="append", default=[])
    report.add_argument("--export", help="write the report as one CSV file <name>.csv in this folder")
    report.add_argument("--rows", type=int, help="print only the first rows")
    return p


def newest_runs(spark, tables):
    from ridelake.sources.tables import read_runs

    return read_runs(spark, tables).orderBy(F.desc("ingested_at"))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from ridelake.session import build_session
    from ridelake.sources.tables import TripTables, ensure_tables, read_fact

    spark = build_session(args.master)
    tables = TripTables(args.location, database=args.database)
    ensure_tables(spark, tables)

    if args.command == "load":
        from ridelake.plans.loading import load_trips
        from ridelake.sources.raw import read_trip_folder

        if not args.sources:
            return 0
        load_trips(spark, read_trip_folder(spark, args.sources), tables)
        newest_runs(spark, tables).show(1, truncate=False)
    elif args.command == "replay":
        from ridelake.plans.loading import replay_staged_batches

        print(f"Replayed. Inserted={replay_staged_batches(spark, tables):,}")
    elif args.command == "compact":
        from ridelake.plans.compaction import compact_fact

        print(f"Compacted days: {len(compact_fact(spark, tables, args.file_mb << 20)):,}")
    elif args.command == "runs":
        newest_runs(spark, tables).show(args.rows, truncate=False)
    elif args.command == "stream":
        from ridelake.streaming.incremental import IncrementalLoad

        began = dt.datetime.now().isoformat(" ")
        load = IncrementalLoad(tables, args.checkpoint)
        query = load.start(spark, args.source, args.files_per_batch, available_now=not args.continuous)
        query.awaitTermination()
        new = newest_runs(spark, tables).where(F.col("kind") == "stream").where(F.col("ingested_at") >= F.lit(began))
        new.show(max(1, new.count()), truncate=False)
    else:
        fact = read_fact(spark, tables)
        flt = ReportFilter(args.start, args.end, args.hours[0], args.hours[1], tuple(args.licence))
        if args.name == "kpi_tiles":
            df = display.kpi_tiles(reports.trip_kpis(fact, flt))
        elif args.name in FILTERED_REPORTS:
            df = FILTERED_REPORTS[args.name](fact, flt)
        else:
            df = WHOLE_TABLE_REPORTS[args.name](fact)
        if args.export:
            from ridelake.sources.delimited import write_csv_file

            print(write_csv_file(df, args.export, f"{args.name}.csv"))
        else:
            df.show(args.rows or max(1, df.count()), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
