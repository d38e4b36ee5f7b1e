"""Property tests: cleaning agrees with a plain-Python statement of the rules on generated raw rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from helpers import raw_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelake.operators import cleaning

BASE = dt.datetime(2026, 1, 5, 23, 50, 0)

# Fixed examples (same on every run), no time limit per example, and a Spark session shared across examples.
FIXED = {"deadline": None, "derandomize": True, "suppress_health_check": [HealthCheck.function_scoped_fixture]}

licences = st.sampled_from([None, "", "HV0101", "hv0101", "HV0101 ", "HV0102"])
starts = st.one_of(st.none(), st.integers(0, 4000).map(lambda s: BASE + dt.timedelta(seconds=s)))
durations = st.one_of(
    st.none(),
    st.sampled_from([0.0, -1.0, 1440.0, 1440.0 + 1 / 60, 0.5, 90.0, 30.0]),
    st.floats(-5, 1500, allow_nan=False),
)
amounts = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), -0.0, 0.0, 0.004, 0.005, 0.125, 0.545, 1.015, 200.0, 200.004, -0.01]),
    st.floats(-1, 250, allow_nan=False).map(lambda x: round(x, 3)),
)
zones = st.one_of(st.none(), st.integers(0, 265))


@st.composite
def raw_rows(draw):
    start = draw(starts)
    minutes = draw(durations)
    end = None if start is None or minutes is None else start + dt.timedelta(microseconds=round(minutes * 60e6))
    return (draw(licences), start, end, draw(zones), draw(zones), draw(amounts), draw(amounts), draw(amounts))


def missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def expected(rows):
    out = []
    for lic, start, end, pu, do, miles, tips, pay in rows:
        if lic is None or start is None or end is None or pu is None or do is None or missing(miles):
            continue
        minutes = (end - start).total_seconds() / 60.0
        if not (0 < miles <= 200) or not (0 < minutes <= 1440):
            continue
        tips = None if missing(tips) else tips
        pay = None if missing(pay) else pay
        if (tips is not None and tips < 0) or (pay is not None and pay < 0):
            continue

        def cents(x):
            # An infinite amount passes the cleaning rules but has no decimal form: the cleaned row shows null, and
            # the fact contract check refuses it on load.
            if x is None or math.isinf(x):
                return None
            return (Decimal(round(x * 100)) / 100).quantize(Decimal("0.01"))

        out.append((lic, start, end, pu, do, cents(miles), cents(tips), cents(pay), cents(minutes),
                    start.date(), start.hour))
    return out


@settings(max_examples=20, **FIXED)
@given(st.lists(raw_rows(), min_size=1, max_size=30))
def test_cleaning_matches_the_rules(spark, rows):
    got = cleaning.clean_trips(raw_frame(spark, rows)).collect()
    want = expected(rows)
    as_tuple = [
        (r.hvfhs_license_num, r.pickup_datetime, r.dropoff_datetime, r.pu_location_id, r.do_location_id,
         r.trip_miles, r.tips, r.driver_pay, r.trip_duration_minutes, r.pickup_date, r.pickup_hour)
        for r in got
    ]
    assert sorted(map(repr, as_tuple)) == sorted(map(repr, want))
    counts = cleaning.reject_counts(cleaning.check_trips(raw_frame(spark, rows))).collect()
    assert sum(r.rejected for r in counts) + len(got) == len(rows)


@settings(max_examples=12, **FIXED)
@given(st.lists(raw_rows(), min_size=1, max_size=20))
def test_keys_are_equal_exactly_when_raw_values_are(spark, rows):
    doubled = rows + rows
    got = cleaning.clean_trips(raw_frame(spark, doubled)).collect()
    kept = [r for r in doubled if expected([r])]

    def raw_id(r):
        lic, start, end, pu, do, miles, tips, pay = r
        norm = [None if missing(x) else (0.0 if x == 0 else x) for x in (miles, tips, pay)]
        return (lic, start, end, pu, do, *norm)

    assert len(got) == len(kept)
    assert len({r.trip_key for r in got}) == len({raw_id(r) for r in kept})


@settings(max_examples=5, **FIXED)
@given(st.lists(raw_rows(), min_size=1, max_size=25), st.lists(st.integers(0, 2), min_size=25, max_size=25))
def test_any_split_into_loads_gives_the_same_fact_table(spark, scratch, rows, parts):
    import uuid

    from ridelake.plans import loading
    from ridelake.schemas import CLEAN_COLUMNS
    from ridelake.sources.tables import TripTables, read_fact

    rows = rows + rows[: len(rows) // 2]  # with repeats
    run = uuid.uuid4().hex[:8]
    whole = TripTables(f"{scratch}/{run}/whole", database=f"prop_whole_{run}")
    split = TripTables(f"{scratch}/{run}/split", database=f"prop_split_{run}")
    loading.load_trips(spark, raw_frame(spark, rows), whole, now=BASE)
    for part in range(3):
        chunk = [r for i, r in enumerate(rows) if parts[i % len(parts)] == part]
        if chunk:
            loading.load_trips(spark, raw_frame(spark, chunk), split, now=BASE)
    got_whole = sorted(map(tuple, read_fact(spark, whole).select(*CLEAN_COLUMNS).collect()), key=repr)
    got_split = sorted(map(tuple, read_fact(spark, split).select(*CLEAN_COLUMNS).collect()), key=repr)
    assert got_whole == got_split
    assert len(got_whole) == len({r[0] for r in got_whole})
