"""Physical plans: filters reach the scan, top-k avoids a global sort, the dashboard scans once."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from helpers import raw_frame, trip
from pyspark.sql import functions as F

from ridelake.operators import reports
from ridelake.operators.dashboard import dashboard_panels
from ridelake.operators.filters import ReportFilter
from ridelake.plans import jobs, loading
from ridelake.sources.dataset import TripFolder
from ridelake.sources.tables import read_fact


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def loaded(spark, tables):
    rows = [trip(pu=i, start=dt.datetime(2026, 1, 1 + i % 9, 8, 0)) for i in range(40)]
    loading.load_trips(spark, raw_frame(spark, rows), tables)
    return read_fact(spark, tables)


def test_date_filter_prunes_partitions(loaded):
    df = reports.daily_metrics(loaded, ReportFilter("2026-01-02", "2026-01-03"))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    assert df.count() == 2


def test_licence_and_hour_filters_are_pushed_to_the_scan(loaded):
    text = plan(reports.trip_kpis(loaded, ReportFilter(hour_lo=7, hour_hi=9, licences=("HV0101", "HV0102"))))
    pushed = text.split("PushedFilters: [")[1].split("\n")[0]
    assert "GreaterThanOrEqual(pickup_hour,7)" in pushed and "In(hvfhs_license_num" in pushed


def test_top_k_has_no_global_sort(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    for df in (reports.top_pickup_zones(fact), reports.top_routes(fact), reports.latest_trips(fact)):
        text = plan(df)
        assert "TakeOrderedAndProject" in text
        assert "rangepartitioning" not in text.lower()


def test_whole_trips_are_deduplicated_without_sorting(spark, sf001):
    text = plan(jobs.dedup_cleaned_trips(spark, sf001))
    assert "HashAggregate" in text and "Sort" not in text


def test_reports_read_only_the_columns_they_use(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    text = plan(reports.top_pickup_zones(fact))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "\n" not in read_schema
    assert "pu_location_id" in read_schema and "driver_pay" in read_schema
    assert "trip_miles" not in read_schema and "ingested_at" not in read_schema


def test_dashboard_scans_the_fact_table_once(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    panels = dashboard_panels(fact, ReportFilter())
    df = panels.as_rows()
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    tree = out.getvalue()
    # Six panels read one shared, cached aggregate of the grouping sets; only latest trips scans separately.
    assert "InMemoryTableScan" in tree
    for panel in (panels.kpis, panels.daily, panels.hourly, panels.zones, panels.routes, panels.quality):
        assert "InMemoryTableScan" in plan(panel)
        assert "Expand" not in plan(panel).split("InMemoryRelation")[0]
    panels.release()


def test_latest_trips_fetch_rows_only_from_the_winning_days(loaded):
    df = reports.latest_trips(loaded, 3)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(pickup_date" in text and "pickup_date#" in text
    assert "In(trip_key" in text.split("PushedFilters: [")[1].split("\n")[0]
    rows = df.collect()
    assert len(rows) == 3
    assert [r.pickup_datetime for r in rows] == sorted((r.pickup_datetime for r in loaded.collect()), reverse=True)[:3]


def test_partition_layout_counts_files_per_day(spark, tables, loaded):
    from ridelake.operators.layout import partition_layout

    raw = spark.table(tables.fact_name)
    rows = partition_layout(raw).collect()
    assert sum(r.rows for r in rows) == loaded.count()
    assert all(r.files >= 1 and r.bytes > 0 for r in rows)
    assert len(rows) == loaded.select("pickup_date").distinct().count()


def test_fact_files_are_sorted_by_hour_within_a_day(spark, tables):
    rows = [trip(pu=i, start=dt.datetime(2026, 1, 5, 23 - i % 24, 0)) for i in range(48)]
    loading.load_trips(spark, raw_frame(spark, rows), tables)
    df = spark.read.parquet(tables.fact_path)
    per_file = df.select(F.col("_metadata.file_path").alias("f"), "pickup_hour", F.col("_metadata.row_index").alias("i"))
    for f in [r.f for r in per_file.select("f").distinct().collect()]:
        hours = [r.pickup_hour for r in per_file.where(F.col("f") == f).orderBy("i").collect()]
        assert hours == sorted(hours)
