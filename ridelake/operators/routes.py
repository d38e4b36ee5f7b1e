"""Distinct routes over any range of dates, from one small stored sketch per date.

Counts of distinct routes can't be added up over days, but their sketches can be merged. So a report on a quarter reads some
ninety sketches and no trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.reports import route_code, trips
from ridelake.operators.summary import refresh_by_day
from ridelake.sources.tables import TripTables

# A sketch has 2^14 registers: its estimates are within about 1 % of the exact count, two times in three.
REGISTERS_LOG2 = 14


def route_sketches(fact: DataFrame) -> DataFrame:
    """Per pickup date: trips and a mergeable sketch of the directed zone pairs travelled."""
    return fact.groupBy("pickup_date").agg(trips(), F.hll_sketch_agg(route_code(), REGISTERS_LOG2).alias("routes"))


def refresh_route_sketches(spark: SparkSession, tables: TripTables, name: str = "route_sketches") -> DataFrame:
    """Bring the stored sketches up to date with the fact table, reading only changed dates, and return them."""
    return refresh_by_day(spark, tables, name, route_sketches)


def distinct_routes(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range from ``first_day`` to ``last_day``, both included: dates with trips, trips, and an estimate of distinct routes.

    Ranges may overlap; repeated ones count once. A range without trips has zeros, one with a missing or earlier last day
    doesn't appear.
    """
    asked = ranges.select("first_day", "last_day").where("first_day <= last_day").distinct()
    days = asked.withColumn("pickup_date", F.explode(F.sequence("first_day", "last_day")))
    found = days.join(sketches.select("pickup_date", "trips", "routes"), "pickup_date", "left").groupBy("first_day", "last_day")
    return found.agg(
        F.count("trips").alias("days"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("routes")), F.lit(0)).cast("double").alias("routes"),
    )


def trailing_ranges(sketches: DataFrame, days: int) -> DataFrame:
    """For each date with trips, the range of so many days that ends on it."""
    return sketches.select(F.date_sub("pickup_date", days - 1).alias("first_day"), F.col("pickup_date").alias("last_day"))
