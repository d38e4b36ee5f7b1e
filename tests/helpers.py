"""Shared test helpers: raw rows built by the tests and order-insensitive comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math

RAW_SCHEMA = (
    "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, trip_miles double, tips double, driver_pay double"
)

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)

TRIP_TABLES = ["trip_records", "trip_feed_text", "trip_archive", "trip_fact", "trip_staging"]


def trip(lic="HV0101", start=T0, minutes=10.0, pu=161, do=236, miles=2.5, tips=1.0, pay=10.0):
    end = None if start is None or minutes is None else start + dt.timedelta(minutes=minutes)
    return (lic, start, end, pu, do, miles, tips, pay)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(a, b):
    ma, mb = multiset(a), multiset(b)
    assert len(ma) == len(mb), (len(ma), len(mb))
    assert ma == mb


def duck(folder: str):
    """A DuckDB connection with the trip tables of a folder registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TRIP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
