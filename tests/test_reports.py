from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from ridelake.operators import display, reports
from ridelake.operators.dashboard import dashboard_panels
from ridelake.operators.filters import ReportFilter, resolve_filter
from ridelake.plans import jobs
from ridelake.plans.reference_sql import reference_sql
from ridelake.sources.dataset import TripFolder

SQL = reference_sql()
BATCH_SQL = reference_sql(("ridelake.plans",))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH_SQL))
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder under the test data")
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cur = duck(folder).execute(SQL[name])
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(got, cur.fetchall())


FILTERS = [
    ReportFilter("2025-12-01", "2025-12-15"),
    ReportFilter(hour_lo=7, hour_hi=9),
    ReportFilter(licences=("HV0102", "hv0101")),
    ReportFilter("2025-11-01", "2025-12-31", 22, 23, ("HV0101",)),
    ReportFilter("2030-01-01", "2030-01-31"),  # selects nothing
    ReportFilter("2025-12-01", None),  # half-given range: every date
]


def where_sql(flt: ReportFilter) -> str:
    parts = []
    if flt.has_date_range:
        parts.append(f"pickup_date BETWEEN DATE '{flt.start_date}' AND DATE '{flt.end_date}'")
    parts.append(f"pickup_hour BETWEEN {flt.hour_lo} AND {flt.hour_hi}")
    if flt.licences:
        parts.append("hvfhs_license_num IN (" + ", ".join(f"'{x}'" for x in flt.licences) + ")")
    return " AND ".join(parts)


FILTERED = ["trip_kpis", "daily_metrics", "hourly_metrics", "top_pickup_zones", "top_routes", 
            "revenue_by_hour", "revenue_zones", "kpi_tiles", "zone_hour_demand",
            "licence_daily_share"]


def test_empty_filter_gives_one_row_with_zero_trips(spark, sf001):
    flt = ReportFilter("2030-01-01", "2030-01-02")
    (k,) = jobs.trip_kpis(spark, sf001, flt).collect()
    assert k.trips == 0 and k.avg_trip_miles is None and k.total_driver_pay is None and k.tip_rate is None
    (q,) = jobs.quality_flags(spark, sf001, flt).collect()
    assert q.trips == 0 and q.trips_over_90min is None
    (r,) = jobs.quality_ratios(spark, sf001, flt).collect()
    assert r.pct_zero_tip is None
    (t,) = jobs.kpi_tiles(spark, sf001, flt).collect()
    assert t.trips_text == "0" and t.total_pay_text == "$0.00" and t.tip_rate_text == "0.00%"
    assert jobs.daily_metrics(spark, sf001, flt).count() == 0


def test_orders(spark, sf001):
    daily = [r.pickup_date for r in jobs.daily_metrics(spark, sf001).collect()]
    assert daily == sorted(daily)
    zones = jobs.top_pickup_zones(spark, sf001).collect()
    assert [(-r.trips, r.pu_location_id) for r in zones] == sorted((-r.trips, r.pu_location_id) for r in zones)
    rev = jobs.revenue_zones(spark, sf001).collect()
    assert {r.pu_location_id for r in rev} == {r.pu_location_id for r in zones}
    assert [(-r.total_driver_pay, r.pu_location_id) for r in rev] == sorted(
        (-r.total_driver_pay, r.pu_location_id) for r in rev
    )
    latest = jobs.latest_trips(spark, sf001).collect()
    keys = [(r.pickup_datetime, -r.trip_key) for r in latest]
    assert keys == sorted(keys, reverse=True)
    peaks = jobs.peak_hours(spark, sf001).collect()
    assert [(-r.trips, r.pickup_hour) for r in peaks] == sorted((-r.trips, r.pickup_hour) for r in peaks)
    lic = [r.hvfhs_license_num for r in jobs.license_values(spark, sf001).collect()]
    assert lic == sorted(lic)


def test_daily_and_hourly_trips_sum_to_kpi_trips(spark, sf001):
    (k,) = jobs.trip_kpis(spark, sf001).collect()
    assert sum(r.trips for r in jobs.daily_metrics(spark, sf001).collect()) == k.trips
    assert sum(r.trips for r in jobs.hourly_metrics(spark, sf001).collect()) == k.trips


@pytest.mark.parametrize("flt", [ReportFilter(), FILTERS[0], FILTERS[3], FILTERS[4]], ids=str)
def test_dashboard_panels_equal_the_single_reports(spark, sf001, flt):
    fact = TripFolder(sf001).fact(spark)
    panels = dashboard_panels(fact, flt)
    pairs = [
        (panels.kpis, reports.trip_kpis(fact, flt)),
        (panels.daily, reports.daily_metrics(fact, flt)),
        (panels.hourly, reports.hourly_metrics(fact, flt)),
        (panels.zones, reports.top_pickup_zones(fact, flt)),
        (panels.routes, reports.top_routes(fact, flt)),
        (panels.quality, reports.quality_flags(fact, flt)),
        (panels.latest, reports.latest_trips(fact)),
    ]
    for a, b in pairs:
        assert a.columns == b.columns
        assert a.collect() == b.collect()
    non_empty = sum(1 for a, _ in pairs if a.count() > 0)
    assert panels.as_rows().select("panel").distinct().count() == non_empty


def test_resolve_filter(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    (r,) = resolve_filter(fact, "2025-12-01", "2025-12-02", (3, 4), ["HV0102"]).collect()
    assert (r.start_date, r.end_date, r.hour_lo, r.hour_hi, r.licences) == (
        dt.date(2025, 12, 1), dt.date(2025, 12, 2), 3, 4, ["HV0102"])
    (d,) = resolve_filter(fact, "2025-12-01", None).collect()
    (b,) = reports.fact_date_bounds(fact).collect()
    assert (d.start_date, d.end_date) == (b.min_date, b.max_date)
    assert d.licences == sorted(d.licences)


def test_miles_per_minute_group_is_a_parameter(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    out = reports.miles_per_minute(fact, "pu_location_id")
    assert out.columns == ["pu_location_id", "trips", "avg_miles_per_minute"]
    assert out.agg(F.sum("trips")).first()[0] == fact.count()


def test_approximate_reports_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT pickup_date, COUNT(DISTINCT (pu_location_id, do_location_id)) FROM trip_fact GROUP BY 1").fetchall())
    for r in jobs.approx_distinct_routes_by_day(spark, sf001).collect():
        assert abs(r.routes - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]
    durations = {}
    for h, d in con.execute("SELECT pickup_hour, CAST(trip_duration_minutes AS DOUBLE) FROM trip_fact").fetchall():
        durations.setdefault(h, []).append(d)
    import math

    for r in jobs.approx_duration_quantiles_by_hour(spark, sf001).collect():
        values = sorted(durations[r.pickup_hour])
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50_min), (0.9, r.p90_min), (0.99, r.p99_min)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_fact_scalar_query(spark, sf001):
    from ridelake.sources.sql import query_scalar

    fact = TripFolder(sf001).fact(spark)
    assert jobs.fact_scalar_query(spark, sf001).first()["value"] == fact.count()
    assert query_scalar(spark, "SELECT MAX(tips) FROM trip_fact WHERE pickup_hour > 99", {"trip_fact": fact}) == 0


FACT = "trip_miles decimal(8,2), tips decimal(10,2), driver_pay decimal(10,2), trip_duration_minutes decimal(10,2), pickup_date date, pickup_hour smallint, hvfhs_license_num string"


def fact_rows(spark, *rows):
    """Made-up fact rows of (miles, tips, pay, minutes)."""
    day = dt.date(2026, 1, 5)
    rows = [(*(None if v is None else Decimal(v) for v in r), day, 8, "HV0101") for r in rows]
    return spark.createDataFrame(rows, FACT)


def test_quality_flags_at_their_exact_limits(spark):
    fact = fact_rows(spark, ("30", "0", "80", "90"), ("30.01", None, "80.01", "90.01"), ("1", "2", None, "5"))
    (flags,) = reports.quality_flags(fact, ReportFilter()).collect()
    assert tuple(flags) == (3, 1, 1, 2, 1)


def test_long_mean_durations_are_shown_without_separators(spark):
    (tiles,) = display.kpi_tiles(reports.trip_kpis(fact_rows(spark, ("2", "1", "9999", "1234.5")), ReportFilter())).collect()
    assert (tiles.duration_text, tiles.avg_pay_text) == ("1234.50 min", "$9,999.00")


def test_extreme_pay_per_mile_is_not_clipped(spark):
    (kpis,) = reports.trip_kpis(fact_rows(spark, ("0.01", "1", "99000000", "5")), ReportFilter()).collect()
    assert kpis.avg_pay_per_mile == 9.9e9
