"""Typical travel times between zones, also where no trip was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.fleet import UNKNOWN_ZONES
from ridelake.sources.steps import saved

PAIR = ["pu_location_id", "do_location_id"]


def shortest_times(steps: DataFrame) -> DataFrame:
    """(pu_location_id, do_location_id, total) of the least total over all chains of steps, for all joined zones.

    Each pass puts two known chains together, so chains double in length until no total gets smaller. The table never has
    more than the square of the number of zones.
    """
    known, last = saved(steps, "times"), None
    # Few rows make many chains: deal them out to all tasks, by the zone that chains are grouped by.
    tasks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        now = known.agg(F.count("*"), F.sum("total")).first()
        if now == last:
            return known
        last = now
        onward = known.select(F.col("pu_location_id").alias("via"), F.col("do_location_id").alias("to"), F.col("total").alias("rest"))
        dealt = known.repartition(tasks, "pu_location_id")
        chains = dealt.join(onward, F.col("do_location_id") == F.col("via")).where(F.col("pu_location_id") != F.col("to"))
        chains = chains.select("pu_location_id", F.col("to").alias("do_location_id"), (F.col("total") + F.col("rest")).cast("decimal(18,3)").alias("total"))
        known = saved(dealt.unionAll(chains).groupBy(*PAIR).agg(F.min("total").alias("total")), "times")


def zone_travel_times(fact: DataFrame) -> DataFrame:
    """Per ordered pair of zones: its own trips, and its travel time in minutes.

    With own trips this is the median of their durations, or else the quickest way over other zones, each step at its
    median. Trips within a zone and unknown zones are left out.
    """
    known = ~F.col("pu_location_id").isin(*UNKNOWN_ZONES) & ~F.col("do_location_id").isin(*UNKNOWN_ZONES)
    trips = fact.where(known & (F.col("pu_location_id") != F.col("do_location_id")))
    # A median of hundredths is a multiple of half a hundredth, so sums are exact. Durations have few distinct values.
    median = F.percentile("trip_duration_minutes", 0.5).cast("decimal(18,3)")
    own = saved(trips.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("trips"), median.alias("total")), "medians")
    ways = shortest_times(own.select(*PAIR, "total")).join(own.select(*PAIR, "trips", F.col("total").alias("median")), PAIR, "left")
    return ways.select(*PAIR, F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("median", "total").cast("double").alias("travel_min"))
