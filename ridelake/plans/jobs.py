"""Read-only jobs over a data folder of trip tables.

Each job takes a SparkSession and the folder holding ``trip_records.parquet``, ``trip_fact.parquet`` and the other
trip tables, and returns a lazy DataFrame. Report jobs use the whole fact table with the default (all-rows) filter;
pass a ReportFilter to the functions in ridelake.operators.reports for a filtered view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import cleaning, contract, corrections, demand, display, fleet, pay, reconcile, repeats, reports, shifts, staging, travel
from ridelake.operators.dashboard import dashboard_panels
from ridelake.operators.filters import ALL_TRIPS, ReportFilter, resolve_filter
from ridelake.sources import profile
from ridelake.sources.dataset import ARCHIVE_TABLE, FACT_TABLE, RAW_TABLE, TEXT_FEED_TABLE, TripFolder
from ridelake.sources import raw as raw_source


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripFolder(data_dir).fact(spark)


def _raw(spark: SparkSession, data_dir: str, table: str = RAW_TABLE, keep_source: bool = False) -> DataFrame:
    return raw_source.read_trip_columns(spark, [TripFolder(data_dir).path(table)], keep_source=keep_source)


# Reports on the fact table.


def top10_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zones_by_trips(_fact(spark, data_dir), 10)


def avg_tips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_tips_by_hour(_fact(spark, data_dir))


def sample_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_fact_rows(_fact(spark, data_dir))


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trip_trend(_fact(spark, data_dir))


def top_earning_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_earning_zones(_fact(spark, data_dir), k)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hours(_fact(spark, data_dir))


def miles_per_minute(spark: SparkSession, data_dir: str, group_by: str = "pickup_hour") -> DataFrame:
    return reports.miles_per_minute(_fact(spark, data_dir), group_by)


def trip_kpis(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.trip_kpis(_fact(spark, data_dir), flt)


def kpi_tiles(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return display.kpi_tiles(reports.trip_kpis(_fact(spark, data_dir), flt))


def daily_metrics(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.daily_metrics(_fact(spark, data_dir), flt)


def hourly_metrics(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.hourly_metrics(_fact(spark, data_dir), flt)


def top_pickup_zones(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.top_pickup_zones(_fact(spark, data_dir), flt)


def top_routes(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.top_routes(_fact(spark, data_dir), flt)


def quality_flags(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.quality_flags(_fact(spark, data_dir), flt)


def quality_ratios(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.quality_ratios(_fact(spark, data_dir), flt)


def revenue_by_hour(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.revenue_by_hour(_fact(spark, data_dir), flt)


def revenue_zones(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.revenue_zones(_fact(spark, data_dir), flt)


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_trips(_fact(spark, data_dir))


def safe_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.safe_integer_columns(reports.latest_trips(_fact(spark, data_dir)))


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_row_count(_fact(spark, data_dir))


def fact_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_freshness(_fact(spark, data_dir))


def fact_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_date_bounds(_fact(spark, data_dir))


def license_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.license_values(_fact(spark, data_dir))


def resolve_report_filter(
    spark: SparkSession, data_dir: str, start_date=None, end_date=None, hour_range=(0, 23), licences=()
) -> DataFrame:
    return resolve_filter(_fact(spark, data_dir), start_date, end_date, hour_range, licences)


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_quantiles_by_hour(_fact(spark, data_dir))


def approx_distinct_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_routes_by_day(_fact(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Every dashboard panel for one filter, as (panel, row) with each row as JSON text.

    The panels are read here, so that the aggregate they share can be released: a row per day and some top lists.
    """
    panels = dashboard_panels(_fact(spark, data_dir), flt)
    try:
        rows = panels.as_rows()
        return spark.createDataFrame(rows.collect(), rows.schema)
    finally:
        panels.release()


def fact_scalar_query(
    spark: SparkSession, data_dir: str, sql: str = "SELECT COUNT(*) FROM trip_fact"
) -> DataFrame:
    """Run SQL text against the fact table, registered as the view ``trip_fact``; one integer, null as 0."""
    from ridelake.sources.sql import scalar_frame

    return scalar_frame(spark, sql, {"trip_fact": _fact(spark, data_dir)})


# Cleaning and source checks.


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir))


def clean_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, data_dir, TEXT_FEED_TABLE))


def dedup_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_trips(cleaning.clean_trips(_raw(spark, data_dir)))


def cleaning_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_counts(cleaning.check_trips(_raw(spark, data_dir)))


def validate_fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.contract_report(cleaning.passing(cleaning.check_trips(_raw(spark, data_dir))))


def read_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed monthly file and the older layout read as one input of the eight trip columns."""
    folder = TripFolder(data_dir)
    return raw_source.read_trip_columns(spark, [folder.path(RAW_TABLE), folder.path(ARCHIVE_TABLE)])


def raw_to_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end without writing: clean, drop repeated trips, rank the 15 busiest pickup zones."""
    return reports.top_pickup_zones(cleaning.dedup_trips(cleaning.clean_trips(_raw(spark, data_dir))), k=15)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.source_profile(spark, TripFolder(data_dir).path(RAW_TABLE))


def raw_preview(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return profile.raw_preview(spark, TripFolder(data_dir).path(RAW_TABLE), n)


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.source_health(spark, TripFolder(data_dir).path(RAW_TABLE))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = TripFolder(data_dir)
    return reconcile.load_reconciliation(folder.read(spark, RAW_TABLE), folder.read(spark, FACT_TABLE))


def per_file_load_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, keep_source=True)
    return reconcile.per_file_yield(cleaning.check_trips(raw, carry=("source_file",)))


# Staging checks.


def unmerged_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = TripFolder(data_dir)
    return staging.unmerged_staged_trips(folder.staging(spark), folder.fact(spark))


def staged_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = TripFolder(data_dir)
    return staging.staged_batch_summary(folder.staging(spark), folder.fact(spark))


# Further reports.


def zone_hour_demand(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.zone_hour_demand(_fact(spark, data_dir), flt)


def licence_daily_share(spark: SparkSession, data_dir: str, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    return reports.licence_daily_share(_fact(spark, data_dir), flt)


def rider_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.rider_wait_times(TripFolder(data_dir).read(spark, RAW_TABLE))


def forecast_zone_demand(spark: SparkSession, data_dir: str, first_day: dt.date | None = None) -> DataFrame:
    return demand.forecast_zone_demand(_fact(spark, data_dir), first_day)


def resolve_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trips and their later text delivery as one row per trip, on the latest known tip and pay."""
    later = raw_source.trip_columns(TripFolder(data_dir).read(spark, TEXT_FEED_TABLE), carry=("delivered_at",))
    return corrections.settled_trips(_raw(spark, data_dir), later)


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.trips_under_way(_fact(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str, max_gap_minutes: float = 10) -> DataFrame:
    return fleet.shareable_rides(_fact(spark, data_dir), max_gap_minutes)


def near_repeat_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.near_repeat_trips(_fact(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.zone_travel_times(_fact(spark, data_dir))


def unusual_driver_pay(spark: SparkSession, data_dir: str, max_share: float = 0.5) -> DataFrame:
    return pay.unusual_driver_pay(_fact(spark, data_dir), max_share)


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.demand_shifts(_fact(spark, data_dir))
