"""Corrected deliveries applied to the stored fact table, and summaries that follow them, on small made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from helpers import RAW_SCHEMA, T0, multiset, raw_frame, trip

from ridelake.operators.contract import FactContractViolation
from ridelake.operators.corrections import settled_trips
from ridelake.operators.routes import distinct_routes, refresh_route_sketches, trailing_ranges
from ridelake.operators.summary import refresh_summary, report_summary
from ridelake.plans import correcting
from ridelake.plans.correcting import apply_corrections
from ridelake.plans.loading import adopt_fact_rows, load_trips
from ridelake.sources.dataset import TripFolder
from ridelake.sources.raw import trip_columns
from ridelake.sources.tables import read_fact

LOADED, CORRECTED = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)


def feed(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA + ", delivered_at timestamp_ntz")


def amounts(spark, tables):
    return sorted((r.pu_location_id, r.tips, r.driver_pay, r.ingested_at) for r in read_fact(spark, tables).collect())


def test_corrected_trips_change_and_others_stay(spark, tables):
    other = trip(pu=1, start=T0 - dt.timedelta(days=3))
    load_trips(spark, raw_frame(spark, [other, trip(pu=5)]), tables, now=dt.datetime(2026, 1, 31))
    # Zone 2 comes twice with different tips, zone 3 is corrected in two steps, zone 4 is repeated as it is.
    first = raw_frame(spark, [trip(pu=2, tips=1.0), trip(pu=2, tips=2.0), trip(pu=3, tips=None, pay=5.0), trip(pu=4)])
    load_trips(spark, first, tables, now=LOADED)
    day = dt.datetime(2026, 1, 20)
    later = [(*trip(pu=3, tips=4.0, pay=None), day), (*trip(pu=3, tips=None, pay=6.0), day + dt.timedelta(days=1)),
             (*trip(pu=4), day), (*trip(pu=6), None), (*trip(pu=7, miles=0.0), day)]
    done = apply_corrections(spark, tables, first, feed(spark, later), now=CORRECTED)
    one, ten = Decimal("1.00"), Decimal("10.00")
    want = [(1, one, ten, dt.datetime(2026, 1, 31)), (2, Decimal("2.00"), ten, LOADED), (3, Decimal("4.00"), Decimal("6.00"), CORRECTED),
            (4, one, ten, LOADED), (5, one, ten, dt.datetime(2026, 1, 31)), (6, one, ten, CORRECTED)]
    assert amounts(spark, tables) == want
    assert (done.days, done.rows_added, done.rows_removed) == ([T0.date()], 2, 2)
    again = apply_corrections(spark, tables, first, feed(spark, later[::-1] * 2))
    assert (again.days, again.rows_added, again.rows_removed) == ([], 0, 0) and amounts(spark, tables) == want


def test_a_bad_or_stopped_correction_changes_nothing(spark, tables, monkeypatch):
    first = raw_frame(spark, [trip()])
    load_trips(spark, first, tables, now=LOADED)
    before = amounts(spark, tables)
    bad = feed(spark, [(*trip(pay=1e9), T0), (*trip(pay=3.0), T0 + dt.timedelta(days=1))])
    with pytest.raises(FactContractViolation):
        apply_corrections(spark, tables, first, bad)
    good = feed(spark, [(*trip(pay=3.0), T0)])
    with monkeypatch.context() as patched:
        patched.setattr(correcting, "replace_days", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            apply_corrections(spark, tables, first, good)
    assert amounts(spark, tables) == before
    empty = apply_corrections(spark, tables, first.limit(0), good.limit(0))
    assert empty.days == [] and amounts(spark, tables) == before


def test_whole_deliveries_are_settled_in_the_table(spark, sf001, tables):
    folder = TripFolder(sf001)
    old = folder.fact(spark)
    adopt_fact_rows(spark, tables, old)
    first = trip_columns(folder.read(spark, "trip_records"))
    later = trip_columns(folder.read(spark, "trip_feed_text"), carry=("delivered_at",))
    load_trips(spark, first, tables, now=LOADED)
    apply_corrections(spark, tables, first, later, now=CORRECTED)
    found = read_fact(spark, tables)
    columns = [c for c in found.columns if c not in ("trip_key", "ingested_at")]
    want = settled_trips(first, later).select(*columns).collect() + old.select(*columns).collect()
    assert multiset(found.select(*columns).collect()) == multiset(want)
    assert found.select("trip_key").distinct().count() == found.count()


def test_summaries_notice_corrections_that_keep_the_number_of_trips(spark, tables):
    first = raw_frame(spark, [trip(), trip(pu=7), trip(start=T0 + dt.timedelta(days=1))])
    load_trips(spark, first, tables, now=LOADED)
    refresh_summary(spark, tables)
    apply_corrections(spark, tables, first, feed(spark, [(*trip(pay=77.0), T0), (*trip(pu=7, pay=78.0), T0)]), now=CORRECTED)
    found = refresh_summary(spark, tables).collect()
    assert multiset(found) == multiset(report_summary(read_fact(spark, tables)).collect())
    assert max(r.total_driver_pay for r in found) == Decimal("78.00")


def test_stored_sketches_count_routes_of_any_range(spark, tables):
    draw = random.Random(5)
    trips = [(day, draw.randrange(1, 60), draw.randrange(1, 60)) for day in (0, 1, 2, 5) for _ in range(1500)]
    rows = [trip(start=T0 + dt.timedelta(days=d, seconds=i), pu=a, do=b) for i, (d, a, b) in enumerate(trips)]
    load_trips(spark, raw_frame(spark, rows[:3000]), tables)
    refresh_route_sketches(spark, tables)
    load_trips(spark, raw_frame(spark, rows[3000:]), tables)
    sketches = refresh_route_sketches(spark, tables)
    date = lambda d: T0.date() + dt.timedelta(days=d)
    asked = [(0, 5), (0, 0), (1, 2), (1, 2), (3, 4), (5, 4)]
    ranges = spark.createDataFrame([(date(a), date(b)) for a, b in asked] + [(date(0), None)], "first_day date, last_day date")
    found = {(r.first_day, r.last_day): r for r in distinct_routes(sketches, ranges).collect()}
    assert set(found) == {(date(a), date(b)) for a, b in asked if a <= b}
    for (first, last), row in found.items():
        inside = [t for t in trips if first <= date(t[0]) <= last]
        assert (row.days, row.trips) == (len({t[0] for t in inside}), len(inside))
        assert row.routes == pytest.approx(len({t[1:] for t in inside}), rel=0.04)
    trailing = distinct_routes(sketches, trailing_ranges(sketches, 3)).collect()
    assert {(r.last_day, r.days) for r in trailing} == {(date(0), 1), (date(1), 2), (date(2), 3), (date(5), 1)}
