"""Trips that a table may count twice, because a re-delivery changed their times or miles slightly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.components import connected_components
from ridelake.sources.steps import saved

ROUTE = ["hvfhs_license_num", "pu_location_id", "do_location_id"]
VALUES = [*ROUTE, "pickup_datetime", "dropoff_datetime", "trip_miles"]


def near_repeat_trips(fact: DataFrame, seconds: int = 60, miles: str = "0.01") -> DataFrame:
    """(trip_key, group_key, group_trips) of every trip that has a near repeat.

    Near repeats have the same licence and zones, pickups and dropoffs at most so many seconds apart, and miles that differ
    by at most so much. Trips linked through others are one group, named by its smallest trip_key. Trips alike in all these
    values count as one until the end, and others meet only if their pickups fall into the same or neighbouring time
    buckets. So neither copies nor busy routes are compared all with all.
    """
    alike = fact.groupBy(*VALUES).agg(F.min("trip_key").alias("node"), F.count(F.lit(1)).alias("trips"))
    alike = saved(alike, "trips")
    # Wall-clock time since a fixed moment, whatever the session's time zone.
    since = lambda c: (F.col(c) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    micros = lambda c: (since(c) * 1_000_000).cast("bigint")
    bucket = F.floor(micros("pickup_datetime") / (seconds * 1_000_000))
    point = F.struct(micros("pickup_datetime").alias("pickup"), micros("dropoff_datetime").alias("dropoff"), F.col("trip_miles").alias("miles"), "node")
    points = alike.select(*ROUTE, bucket.alias("bucket"), point.alias("a"))
    # The later pickup looks into its own bucket and the one before.
    later = points.select(*ROUTE, F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)).alias("bucket"), F.col("a").alias("b"))
    near = (F.struct("a.pickup", "a.node") < F.struct("b.pickup", "b.node")) & (F.col("b.pickup") - F.col("a.pickup") <= seconds * 1_000_000)
    near &= (F.abs(F.col("a.dropoff") - F.col("b.dropoff")) <= seconds * 1_000_000) & (F.abs(F.col("a.miles") - F.col("b.miles")) <= F.lit(miles).cast("decimal(8,2)"))
    links = points.join(later, [*ROUTE, "bucket"]).where(near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    grouped = alike.join(connected_components(links), "node", "left").withColumn("group_key", F.coalesce("component", "node"))
    grouped = saved(grouped.where("component IS NOT NULL OR trips > 1").select(*VALUES, "group_key", "trips"), "trips")
    sizes = grouped.groupBy("group_key").agg(F.sum("trips").alias("group_trips"))
    return fact.join(grouped.drop("trips"), VALUES).join(sizes, "group_key").select("trip_key", "group_key", "group_trips")
