from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from helpers import raw_frame, trip
from pyspark.sql import functions as F

from ridelake.operators import cleaning
from ridelake.schemas import CLEAN_SCHEMA
from ridelake.sources.raw import MissingTripColumn, trip_columns


def clean(spark, rows):
    return cleaning.clean_trips(raw_frame(spark, rows)).collect()


def test_schema_is_the_declared_one(spark):
    out = cleaning.clean_trips(raw_frame(spark, [trip()]))
    assert out.schema.simpleString() == CLEAN_SCHEMA.simpleString()


@pytest.mark.parametrize(
    "miles, stored",
    [(0.125, "0.12"), (0.545, "0.55"), (1.015, "1.01"), (0.004, "0.00"), (2.675, "2.68"), (200.0, "200.00")],
)
def test_measures_round_half_even_on_value_times_100(spark, miles, stored):
    (row,) = clean(spark, [trip(miles=miles)])
    assert row.trip_miles == Decimal(stored)


def test_range_rules_use_unrounded_values(spark):
    rows = clean(spark, [trip(miles=0.004), trip(miles=200.004), trip(miles=0.0), trip(miles=-1.0)])
    assert [r.trip_miles for r in rows] == [Decimal("0.00")]


def test_duration_bounds(spark):
    rows = [
        trip(minutes=1440.0, pu=1),
        trip(minutes=1440.0 + 1 / 60, pu=2),
        trip(minutes=0.0, pu=3),
        trip(minutes=-5.0, pu=4),
        trip(minutes=0.5 / 60, pu=5),
    ]
    kept = sorted(r.pu_location_id for r in clean(spark, rows))
    assert kept == [1, 5]


def test_duration_date_and_hour(spark):
    (row,) = clean(spark, [trip(start=dt.datetime(2026, 1, 5, 23, 59, 30), minutes=2.0 + 1 / 120)])
    assert row.trip_duration_minutes == Decimal("2.01")
    assert row.pickup_date == dt.date(2026, 1, 5)
    assert row.pickup_hour == 23


def test_required_fields_and_nan(spark):
    rows = [
        trip(lic=None),
        trip(start=None),
        trip(pu=None),
        trip(do=None),
        trip(miles=None),
        trip(miles=float("nan")),
        trip(tips=float("nan"), pu=7),
        trip(pay=None, pu=8),
    ]
    out = clean(spark, rows)
    assert sorted(r.pu_location_id for r in out) == [7, 8]
    assert all(r.tips is None or r.driver_pay is None for r in out)


def test_negative_amounts_rejected_but_null_kept(spark):
    rows = [trip(tips=-0.01, pu=1), trip(pay=-1.0, pu=2), trip(tips=None, pay=None, pu=3), trip(tips=-0.0, pu=4)]
    assert sorted(r.pu_location_id for r in clean(spark, rows)) == [3, 4]


def test_licences_are_kept_as_given(spark):
    rows = [trip(lic=x, pu=i) for i, x in enumerate(["", "hv0101", "HV0101 ", "HV0101"])]
    assert sorted(r.hvfhs_license_num for r in clean(spark, rows)) == ["", "HV0101", "HV0101 ", "hv0101"]


def test_key_equality_law(spark):
    rows = [
        trip(),
        trip(),  # exact repeat
        trip(miles=2.501),  # near repeat: rounds alike, distinct trip
        trip(tips=None, pay=5.0),
        trip(tips=5.0, pay=None),
        trip(tips=0.0),
        trip(tips=-0.0),
    ]
    out = cleaning.clean_trips(raw_frame(spark, rows)).select("trip_key").collect()
    k = [r.trip_key for r in out]
    assert k[0] == k[1]
    assert k[0] != k[2]
    assert k[3] != k[4]
    assert k[5] == k[6]
    assert len(set(k)) == 5


def test_dedup_keeps_near_repeats(spark):
    rows = [trip(), trip(), trip(miles=2.501), trip(miles=2.501)]
    out = cleaning.dedup_trips(cleaning.clean_trips(raw_frame(spark, rows))).collect()
    assert len(out) == 2
    assert {r.trip_miles for r in out} == {Decimal("2.50")}


def test_text_feed_parsing(spark):
    # Made-up text rows covering each accepted and rejected layout.
    text = spark.createDataFrame(
        [
            ("HV0101", "2026-01-05 10:00:00", "2026-01-05 10:10:00", 1, 2, " 2.5 ", "1.0", "10.00"),
            ("HV0101", "2026-01-05T10:00:00", "2026-01-05T10:10:00", 3, 2, "2.5", "", "n/a"),
            ("HV0101", "01/05/2026 10:00", "2026-01-05 10:10:00", 5, 2, "2.5", "1", "1"),
            ("HV0101", "", "2026-01-05 10:10:00", 6, 2, "2.5", "1", "1"),
            ("HV0101", "2026-01-05 10:00:00", "2026-01-05 10:10:00", 7, 2, "NaN", "1", "1"),
            ("HV0101", "2026-01-05 10:00:00.600000", "2026-01-05 10:00:30", 8, 2, "2.5", "NaN", "1"),
            ("HV0101", "2026-02-30 10:00:00", "2026-03-01 10:10:00", 9, 2, "2.5", "1", "1"),
        ],
        "hvfhs_license_num string, pickup_datetime string, dropoff_datetime string, PULocationID int, "
        "DOLocationID int, trip_miles string, tips string, driver_pay string",
    )
    out = {r.pu_location_id: r for r in cleaning.clean_trips(trip_columns(text)).collect()}
    assert sorted(out) == [1, 3, 8]
    assert out[3].tips is None and out[3].driver_pay is None
    assert out[8].tips is None
    assert out[8].trip_duration_minutes == Decimal("0.49")
    typed = raw_frame(spark, [trip(pu=1, do=2, miles=2.5, tips=1.0, pay=10.0, minutes=10.0)])
    (typed_key,) = cleaning.clean_trips(typed).select("trip_key").collect()
    assert typed_key.trip_key == out[1].trip_key


def test_missing_columns(spark):
    df = raw_frame(spark, [trip()]).drop("tips")
    assert trip_columns(df).collect()[0].tips is None
    with pytest.raises(MissingTripColumn):
        trip_columns(raw_frame(spark, [trip()]).drop("trip_miles"))


def test_reject_counts_first_rule(spark):
    rows = [
        trip(lic=None, miles=-1.0),
        trip(miles=500.0, minutes=-1.0),
        trip(minutes=2000.0, tips=-1.0),
        trip(tips=-1.0, pay=-1.0),
        trip(pay=-1.0),
        trip(),
    ]
    got = [(r.rule, r.rejected) for r in cleaning.reject_counts(cleaning.check_trips(raw_frame(spark, rows))).collect()]
    assert got == [("required", 1), ("distance", 1), ("duration", 1), ("tips", 1), ("pay", 1)]


def _brute_force_clean(path: str) -> pd.DataFrame:
    """Independent pandas implementation of the cleaning rules over a raw trip file."""
    cols = ["hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
            "trip_miles", "tips", "driver_pay"]
    df = pd.read_parquet(path, columns=cols)
    required = df[["hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                   "trip_miles"]].isna().any(axis=1)
    minutes = (df.dropoff_datetime - df.pickup_datetime).dt.total_seconds() / 60.0
    keep = (
        ~required
        & (df.trip_miles > 0) & (df.trip_miles <= 200)
        & (minutes > 0) & (minutes <= 1440)
        & (df.tips.isna() | (df.tips >= 0))
        & (df.driver_pay.isna() | (df.driver_pay >= 0))
    )
    out = df[keep].copy()
    out["minutes"] = minutes[keep]
    return out


def _money(x) -> str | None:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return f"{np.rint(x * 100) / 100:.2f}"


def test_clean_trips_matches_brute_force(spark, sf001):
    path = os.path.join(sf001, "trip_records.parquet")
    expected = _brute_force_clean(path)
    got = cleaning.clean_trips(trip_columns(spark.read.parquet(path))).toPandas()
    assert len(got) == len(expected)

    def exp_row(r):
        return (
            r.hvfhs_license_num, r.pickup_datetime, r.dropoff_datetime, int(r.PULocationID), int(r.DOLocationID),
            _money(r.trip_miles), _money(r.tips), _money(r.driver_pay), _money(r.minutes),
            r.pickup_datetime.date(), r.pickup_datetime.hour,
        )

    def got_row(r):
        def s(d):
            return None if d is None else str(d)

        return (
            r.hvfhs_license_num, pd.Timestamp(r.pickup_datetime), pd.Timestamp(r.dropoff_datetime),
            int(r.pu_location_id), int(r.do_location_id), s(r.trip_miles), s(r.tips), s(r.driver_pay),
            s(r.trip_duration_minutes), r.pickup_date, int(r.pickup_hour),
        )

    assert sorted(map(repr, map(exp_row, expected.itertuples()))) == sorted(map(repr, map(got_row, got.itertuples())))
    # Keys are equal exactly when the eight raw values are equal.
    raw = expected[["hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                    "trip_miles", "tips", "driver_pay"]].astype(str).agg("|".join, axis=1)
    assert raw.nunique() == got.trip_key.nunique()
    dedup = cleaning.dedup_trips(cleaning.clean_trips(trip_columns(spark.read.parquet(path)))).count()
    assert dedup == raw.nunique()


def test_cleaning_fuses_into_the_scan(spark, sf001):
    df = cleaning.clean_trips(trip_columns(spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "trip_time" not in scan and "base_passenger_fare" not in scan


def test_nan_and_null_amounts_hash_alike(spark):
    rows = [trip(tips=float("nan")), trip(tips=None)]
    keys = {r.trip_key for r in cleaning.clean_trips(raw_frame(spark, rows)).collect()}
    assert len(keys) == 1


def test_timestamps_stay_wall_clock(spark):
    (row,) = clean(spark, [trip(start=dt.datetime(2026, 3, 8, 1, 30), minutes=60.0)])
    assert row.pickup_datetime == dt.datetime(2026, 3, 8, 1, 30)
    assert row.trip_duration_minutes == Decimal("60.00")


def test_duration_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 01:30 to 03:30 on the night New York clocks jump forward: two wall-clock hours.
        (row,) = clean(spark, [trip(start=dt.datetime(2026, 3, 8, 1, 30), minutes=120.0)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.trip_duration_minutes == Decimal("120.00")
    assert row.pickup_hour == 1
    assert row.pickup_date == dt.date(2026, 3, 8)


def test_wide_zones_are_read_as_int(spark):
    df = raw_frame(spark, [trip(pu=1), trip(pu=2)]).withColumn(
        "PULocationID", F.when(F.col("PULocationID") == 2, F.lit(2**40)).otherwise(F.col("PULocationID")).cast("bigint"))
    out = trip_columns(df)
    assert dict(out.dtypes)["PULocationID"] == "int"
    assert sorted(r.PULocationID for r in out.collect() if r.PULocationID is not None) == [1]
    assert [r.pu_location_id for r in cleaning.clean_trips(out).collect()] == [1]


def test_keys_do_not_depend_on_partitioning(spark, sf001):
    raw = trip_columns(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    one = cleaning.clean_trips(raw.coalesce(1)).select("trip_key", "trip_miles", "pickup_datetime").collect()
    many = cleaning.clean_trips(raw.repartition(7)).select("trip_key", "trip_miles", "pickup_datetime").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def _brute_force_text(path: str) -> pd.DataFrame:
    """Independent pandas parsing of the text feed, then the same rule check as for typed rows."""
    df = pd.read_parquet(path)
    ts_ok = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
    num_ok = r"^[+-]?(\d+\.?\d*|\.\d+)$"

    def ts(s):
        s = s.where(s.str.match(ts_ok, na=False))
        return pd.to_datetime(s.str.replace("T", " "), errors="coerce", format="ISO8601")

    def num(s):
        t = s.str.strip()
        return pd.to_numeric(t.where(t.str.match(num_ok, na=False)), errors="coerce")

    return pd.DataFrame(
        {
            "hvfhs_license_num": df.hvfhs_license_num,
            "pickup_datetime": ts(df.pickup_datetime),
            "dropoff_datetime": ts(df.dropoff_datetime),
            "PULocationID": df.PULocationID,
            "DOLocationID": df.DOLocationID,
            "trip_miles": num(df.trip_miles),
            "tips": num(df.tips),
            "driver_pay": num(df.driver_pay),
        }
    )


def test_clean_text_feed_matches_brute_force(spark, sf001, scratch):
    path = os.path.join(sf001, "trip_feed_text.parquet")
    parsed = _brute_force_text(path)
    local = scratch.replace("file:", "") + "/parsed.parquet"
    os.makedirs(os.path.dirname(local), exist_ok=True)
    parsed.to_parquet(local)
    expected = _brute_force_clean(local)
    got = cleaning.clean_trips(trip_columns(spark.read.parquet(path)))
    assert got.count() == len(expected)
    want = sorted(
        (r.hvfhs_license_num, pd.Timestamp(r.pickup_datetime), int(r.PULocationID), _money(r.trip_miles),
         _money(r.tips), _money(r.driver_pay))
        for r in expected.itertuples()
    )
    have = sorted(
        (r.hvfhs_license_num, pd.Timestamp(r.pickup_datetime), int(r.pu_location_id),
         None if r.trip_miles is None else str(r.trip_miles), None if r.tips is None else str(r.tips),
         None if r.driver_pay is None else str(r.driver_pay))
        for r in got.collect()
    )
    assert [repr(x) for x in have] == [repr(x) for x in want]


def test_infinite_pay_passes_cleaning_but_breaks_the_contract(spark):
    from ridelake.operators.contract import contract_report

    raw = raw_frame(spark, [trip(pay=float("inf")), trip(pu=2)])
    rows = {r.pu_location_id: r for r in cleaning.clean_trips(raw).collect()}
    assert rows[161].driver_pay is None and rows[2].driver_pay == Decimal("10.00")
    (report,) = contract_report(cleaning.passing(cleaning.check_trips(raw))).collect()
    assert (report.rows, report.amount_out_of_range, report.passes) == (2, 1, False)
