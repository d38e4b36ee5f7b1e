"""Trips under way, shared rides, near repeats, travel times, unusual pay and demand shifts, on small made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from helpers import duck, multiset

from ridelake.operators.components import connected_components
from ridelake.operators.fleet import shareable_rides, trips_under_way
from ridelake.operators.pay import unusual_driver_pay
from ridelake.operators.repeats import near_repeat_trips
from ridelake.operators.shifts import PENALTY, demand_shifts, level_runs
from ridelake.operators.travel import zone_travel_times
from ridelake.plans import jobs
from ridelake.plans.reference_sql import reference_sql
from ridelake.sources.dataset import TripFolder

FACT = ("trip_key bigint, hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pu_location_id smallint, do_location_id smallint, trip_miles decimal(8,2), driver_pay decimal(10,2), "
        "trip_duration_minutes decimal(10,2), pickup_date date")
DAY = dt.datetime(2026, 1, 5)


def fact(spark, trips):
    """Rows from (pickup minute, minutes, from zone, to zone, miles, pay); minutes count from a Monday's midnight."""
    rows = []
    for key, (start, minutes, pu, do, miles, pay) in enumerate(trips):
        at = DAY + dt.timedelta(minutes=start)
        amount = lambda x: None if x is None else Decimal(str(round(x, 2)))
        rows.append((key, "HV0101", at, at + dt.timedelta(minutes=minutes), pu, do, amount(miles), amount(pay), amount(minutes), at.date()))
    return spark.createDataFrame(rows, FACT).repartition(3)


@pytest.mark.parametrize("name", ["trips_under_way", "shareable_rides", "near_repeat_trips"])
def test_jobs_match_their_sql(spark, sf001, name):
    found = getattr(jobs, name)(spark, sf001)
    want = duck(sf001).execute(reference_sql()[name])
    assert found.columns == [d[0] for d in want.description]
    assert multiset(found.collect()) == multiset(want.fetchall())


def test_peaks_are_carried_over_hours_and_midnight(spark):
    trips = [(1430, 30, 1, 2, 1, 1), (1435, 5, 1, 2, 1, 1), (1380, 100, 1, 2, 1, 1), (1440, 1440, 2, 1, 1, 1), (60, 0, 1, 2, 1, 1), (60, 1441, 1, 2, 1, 1)]
    found = {(r.pu_location_id, r.service_date.day): (r.peak_trips, r.peak_at) for r in trips_under_way(fact(spark, trips)).collect()}
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    # The trip of a whole day ends at midnight, so it has no third date.
    assert found == {(1, 5): (3, at(1435)), (1, 6): (2, at(1440)), (2, 6): (1, at(1440)), (None, 5): (3, at(1435)), (None, 6): (3, at(1440))}
    assert trips_under_way(fact(spark, trips).limit(0)).collect() == []


def test_rides_are_paired_across_days(spark):
    draw = random.Random(5)
    trips = [(draw.randrange(0, 6 * 1440, 4), 10, draw.choice([1, 2, 264]), 3, 1, 1) for _ in range(900)]
    trips += [(m, 10, 7, 8, 1, 1) for m in range(1300, 3 * 1440, 9)]
    routes, want = defaultdict(list), set()
    for key, (start, _, pu, *_rest) in enumerate(trips):
        if pu != 264:
            routes[pu].append((start, key))
    for rides in routes.values():
        rides.sort()
        while len(rides) > 1:
            (a, first), (b, second) = rides[:2]
            if b - a <= 10:
                want.add((first, second, float(b - a)))
            rides = rides[2 if b - a <= 10 else 1:]
    found = shareable_rides(fact(spark, trips)).collect()
    assert {(r.first_trip_key, r.second_trip_key, r.gap_minutes) for r in found} == want and len(found) == len(want)


def test_near_repeats_link_through_others_and_copies(spark):
    trips = [(0, 10, 1, 2, 1, 1), (1, 10, 1, 2, 1.01, 1), (2, 10, 1, 2, 1.02, 1), (0, 10, 1, 2, 1.02, 1), (9, 10, 1, 2, 1, 1), (9, 10, 1, 2, 1, 5), (0, 14, 1, 2, 1, 1), (0, 10, 2, 1, 1, 1)]
    found = sorted(map(tuple, near_repeat_trips(fact(spark, trips)).collect()))
    assert found == [(0, 0, 4), (1, 0, 4), (2, 0, 4), (3, 0, 4), (4, 4, 2), (5, 4, 2)]


def test_components_of_random_links(spark):
    draw = random.Random(2)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(500, n) for n in range(600, 700)]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    want = {(n, min(g)) for n, g in group.items() if len(g) > 1}
    assert {tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()} == want


def test_hubs_are_split_in_the_plan(spark):
    """With low thresholds for skew, the join of a hub's links with their smallest neighbour is a skew join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    from ridelake.sources.steps import saved

    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        near = saved(spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 20 = 0, id, 7) AS a", "id * 7919 AS b"), "links")
        least = saved(near.groupBy("a").agg({"b": "min"}), "least")
        joined = near.join(least, "a")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_travel_times_follow_the_quickest_way(spark):
    draw = random.Random(4)
    trips = [(0, draw.randint(1, 60), *draw.sample([*range(12), 264], 2), 1, 1) for _ in range(45)] + [(0, 1, 50, 51, 1, 1), (0, 1, 51, 51, 1, 1)]
    own = defaultdict(list)
    for _, minutes, pu, do, *_ in trips:
        if 264 not in (pu, do) and pu != do:
            own[pu, do].append(minutes)
    least = {pair: float(median(t)) for pair, t in own.items()}
    zones = range(52)
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in least and (via, b) in least:
                    least[a, b] = min(least.get((a, b), 1e9), least[a, via] + least[via, b])
    want = {(a, b, len(own[a, b]), float(median(own[a, b])) if own[a, b] else t) for (a, b), t in list(least.items())}
    assert {tuple(r) for r in zone_travel_times(fact(spark, trips)).collect()} == want


def test_pay_rates_have_nearly_the_least_error(spark):
    draw = random.Random(6)
    trips = [(0, draw.randint(2, 60), 1, 2, draw.randint(1, 20), None) for _ in range(24)]
    trips = [(*t[:5], 2 + 1.1 * t[4] + 0.4 * t[1] + draw.gauss(0, 0.5)) for t in trips] + [(0, 30, 1, 2, 5, 400.0), (0, 30, 1, 2, 5, 0.0), (0, 30, 1, 2, 5, None)]
    rows = unusual_driver_pay(fact(spark, trips)).collect()
    x = np.array([[1, t[4], t[1]] for t in trips[:-1]], float)
    pay = np.array([round(t[5], 2) for t in trips[:-1]])
    rates = np.array([rows[0].base_pay, rows[0].pay_per_mile, rows[0].pay_per_minute])
    error = lambda r: np.abs(pay - x @ r).sum()
    # The least error is that of a plane through three of the trips.
    least = min(error(np.linalg.solve(x[list(c)], pay[list(c)])) for c in combinations(range(len(x)), 3) if abs(np.linalg.det(x[list(c)])) > 1e-9)
    assert error(rates) <= 1.01 * least
    assert {r.trip_key for r in rows} == {i for i, p in enumerate(pay) if abs(p - x[i] @ rates) > 0.5 * (x[i] @ rates)} >= {24, 25}
    assert unusual_driver_pay(fact(spark, trips[-1:])).collect() == []


def test_runs_cost_no_more_than_any_other_cut():
    draw = random.Random(8)
    for _ in range(20):
        counts = np.array([draw.randint(0, 5) + (20 if i > 5 else 0) * draw.randint(0, 1) for i in range(9)], float)
        penalty = PENALTY * np.log(9) * np.mean(np.diff(counts) ** 2)
        cost = lambda runs: sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() + penalty for a, b in runs)
        every = ([0, *c, 9] for k in range(9) for c in combinations(range(1, 9), k))
        assert cost(level_runs(counts)) <= min(cost(list(zip(e[:-1], e[1:]))) for e in every) + 1e-9


def test_shifts_cover_all_whole_weeks(spark, sf001):
    week = lambda n, zone, trips: [(n * 7 * 1440, 5, zone, 2, 1, 1)] * trips
    trips = [t for n in range(12) for t in [*week(n, 1, 40 if n < 6 else 90), *week(n, 2, 3)]] + week(0, 3, 5)
    trips.append((12 * 7 * 1440 + 1, 5, 1, 2, 1, 1))
    found = sorted(map(tuple, demand_shifts(fact(spark, trips)).collect()))
    monday = lambda n: DAY.date() + dt.timedelta(weeks=n)
    assert found[:3] == [(1, monday(0), 6, 40.0), (1, monday(6), 6, 90.0), (2, monday(0), 12, 3.0)]
    assert sum(r[2] for r in found if r[0] == 3) == 12
    assert demand_shifts(fact(spark, trips).limit(0)).collect() == []
    zones = defaultdict(int)
    for r in demand_shifts(TripFolder(sf001).fact(spark)).collect():
        zones[r.pu_location_id] += r.weeks
    assert len(set(zones.values())) == 1
