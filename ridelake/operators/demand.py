"""How riders' demand meets drivers: waiting times, and a forecast of trips per zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.cleaning import check_trips, minutes_between, passing, to_clean_types
from ridelake.sources.raw import trip_columns


def rider_wait_times(raw: DataFrame) -> DataFrame:
    """Per pickup zone and hour: trips, trips with a known wait, and the mean and 90th percentile of these waits.

    A wait is the time from request to pickup in minutes; it is unknown without a request, or with one after the pickup.
    Each trip counts once, with its longest known wait. The percentile is exact and is one of the waits.
    """
    wait = minutes_between(F.col("request_datetime"), F.col("pickup_datetime"))
    rows = check_trips(trip_columns(raw, carry=("request_datetime",)), carry=("request_datetime",)).withColumn("wait", F.when(wait >= 0, wait))
    trips = to_clean_types(passing(rows, carry=("wait",)), carry=("wait",)).groupBy("trip_key", "pu_location_id", "pickup_hour")
    return trips.agg(F.max("wait").alias("wait")).groupBy("pu_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("wait").alias("known_waits"),
        F.avg("wait").alias("avg_wait_min"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)").alias("p90_wait_min"),
    )


def forecast_zone_demand(fact: DataFrame, first_day: dt.date | None = None, weeks: int = 8) -> DataFrame:
    """Expected trips for a week from first_day, per pickup zone seen before, date and hour, beside the actual trips.

    Only earlier trips are learnt from, of at most so many weeks. A single zone has few trips in an hour, so its daily
    mean is spread by the shares that hours and weekdays have of all trips. By default the forecast covers the last seven
    days of the table. Actual trips are null on dates that the table does not reach.
    """
    last = fact.agg(F.max("pickup_date")).first()[0]
    first_day = first_day or (last and last - dt.timedelta(days=6)) or dt.date.today()
    start = first_day - dt.timedelta(weeks=weeks)
    past = fact.where(F.col("pickup_date") < F.lit(first_day))
    recent = F.col("pickup_date") >= F.lit(start)
    # At most 24 hours on seven weekdays, whatever the size of the table.
    counts = past.where(recent).groupBy("pickup_hour", F.weekday("pickup_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("pickup_date").alias("since")).collect()
    total = sum(r.n for r in counts)
    days = (first_day - min((r.since for r in counts), default=start)).days

    def share(name: str, size: int) -> list[float]:
        return [sum(r.n for r in counts if r[name] == i) / max(1, total) for i in range(size)]

    zones = past.groupBy("pu_location_id").agg((F.count_if(recent) / F.lit(days)).alias("daily"))
    week = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=6)))
    cells = zones.withColumn("pickup_date", F.explode(week)).withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    of_hour, of_day = (F.array(*map(F.lit, share(*x))) for x in (("pickup_hour", 24), ("day", 7)))
    expected = F.col("daily") * F.get(of_hour, F.col("pickup_hour")) * F.get(of_day, F.weekday("pickup_date")) * 7
    keys = ["pu_location_id", "pickup_date", "pickup_hour"]
    actual = fact.where(F.col("pickup_date").between(first_day, first_day + dt.timedelta(days=6))).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("pickup_date") <= F.lit(last), F.coalesce("n", F.lit(0)))
    cells = cells.withColumn("pickup_hour", F.col("pickup_hour").cast("smallint"))
    return cells.withColumn("forecast_trips", expected).join(actual, keys, "left").select(*keys, "forecast_trips", known.alias("actual_trips"))
