"""Waiting times, the demand forecast, settled corrections and the stored summary, on small made-up trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from helpers import RAW_SCHEMA, T0, multiset, raw_frame, trip

from ridelake.operators.corrections import settled_trips
from ridelake.operators.demand import forecast_zone_demand, rider_wait_times
from ridelake.operators.summary import refresh_summary, report_summary, restated_days
from ridelake.plans.loading import load_trips
from ridelake.sources.dataset import TripFolder
from ridelake.sources.tables import read_fact


def test_waits_count_each_trip_once(spark):
    def row(wait, **values):
        return (*trip(**values), None if wait is None else T0 - dt.timedelta(minutes=wait))

    rows = [row(i, miles=float(i)) for i in range(1, 11)]
    rows += [row(3.5, miles=1.0), row(None, miles=20.0), row(-1, miles=21.0), row(5, miles=0.0), row(None, pu=7)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA + ", request_datetime timestamp_ntz")
    one, two = sorted(map(tuple, rider_wait_times(raw).collect()))
    assert one == (7, 10, 1, 0, None, None)
    assert two == (161, 10, 12, 10, (3.5 + sum(range(2, 11))) / 10, 9.0)


def test_corrections_settle_tip_and_pay_apart(spark):
    first = raw_frame(spark, [trip(tips=1.0, pay=None), trip(tips=1.0, pay=None), trip(miles=2.501), trip(miles=0.0)])
    day = lambda d: dt.datetime(2026, 2, d)
    later = [(*trip(tips=None, pay=9.0), day(2)), (*trip(tips=3.0, pay=8.0), day(1)), (*trip(tips=2.0, pay=8.0), day(1)), (*trip(tips=None, pay=None), None)]
    found = settled_trips(first, spark.createDataFrame(later, RAW_SCHEMA + ", delivered_at timestamp_ntz"))
    assert "trip_key" not in found.columns and found.columns[-1] == "versions"
    assert sorted((r.tips, r.driver_pay, r.versions) for r in found.collect()) == [
        (Decimal("1.00"), Decimal("10.00"), 1), (Decimal("3.00"), Decimal("9.00"), 5)]


def test_forecast_beats_last_week_and_a_constant(spark, sf001):
    fact = TripFolder(sf001).fact(spark)
    rows = forecast_zone_demand(fact).collect()
    first = min(r.pickup_date for r in rows)
    assert len(rows) == 7 * 24 * fact.where(F.col("pickup_date") < first).select("pu_location_id").distinct().count()
    week = fact.groupBy("pu_location_id", "pickup_date", "pickup_hour").count().collect()
    past = {(r[0], r[1] + dt.timedelta(days=7), r[2]): r[3] for r in week}
    mean = sum(r.actual_trips for r in rows) / len(rows)
    error = lambda guess: sum((guess(r) - r.actual_trips) ** 2 for r in rows)
    own = error(lambda r: r.forecast_trips)
    assert own < error(lambda r: past.get(tuple(r[:3]), 0)) and own < error(lambda r: mean)
    assert forecast_zone_demand(fact.limit(0)).collect() == []


def test_summary_follows_the_loads(spark, tables):
    # The first load ran on a machine whose clock is an hour ahead.
    ahead = dt.datetime.now() + dt.timedelta(hours=1)
    load_trips(spark, raw_frame(spark, [trip(), trip(pu=7, tips=None, pay=90.0), trip(start=T0 - dt.timedelta(days=9))]), tables, ahead)
    assert multiset(refresh_summary(spark, tables).collect()) == multiset(report_summary(read_fact(spark, tables)).collect())
    late = [trip(miles=31.0, tips=3.0), trip(start=T0 + dt.timedelta(days=1))]
    result = load_trips(spark, raw_frame(spark, late), tables)
    found = refresh_summary(spark, tables)
    assert multiset(found.collect()) == multiset(report_summary(read_fact(spark, tables)).collect())
    assert sum(r.trips for r in found.collect()) == 5
    (day,) = restated_days(read_fact(spark, tables), result.ingested_at).collect()
    assert tuple(day)[:3] == (T0.date(), 2, 3) and (day.avg_tip_before, day.avg_tip_after) == (1.0, 2.0)
    again = load_trips(spark, raw_frame(spark, late), tables)
    assert restated_days(read_fact(spark, tables), again.ingested_at).collect() == []
