"""How many cars trips keep busy at once, and how many they could save by sharing.

Both follow trips in the order of time, which would put a busy zone or route into one task. So time is cut into ranges that
are worked through side by side, and what a range passes on to the next one (trips still under way, a ride still waiting for
a partner) is added up from one summary row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.cleaning import minutes_between

LONGEST_MINUTES = 1440
UNKNOWN_ZONES = (264, 265)


def trips_under_way(fact: DataFrame) -> DataFrame:
    """Per pickup zone and date, and per date for all zones (null): the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup until just before its dropoff; past midnight it counts on both dates. Trips without
    a positive duration, or longer than a day, are left out.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    trips = fact.where((end > start) & (minutes_between(start, end) <= LONGEST_MINUTES))
    midnight = lambda day: day.cast("timestamp_ntz")
    # A trip of at most a day touches at most two dates.
    days = F.explode(F.sequence(F.to_date(start), F.to_date(end)))
    trips = trips.select("pu_location_id", days.alias("service_date"), start.alias("start"), end.alias("end"))
    begin = F.greatest("start", midnight(F.col("service_date")))
    stop = F.least("end", midnight(F.date_add("service_date", 1)))
    trips = trips.select("pu_location_id", "service_date", begin.alias("begin"), stop.alias("stop")).where("begin < stop")
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    moments = trips.select("pu_location_id", "service_date", F.explode(F.array(change("begin", 1), change("stop", -1))).alias("change"))
    moments = moments.select("pu_location_id", "service_date", "change.at", "change.by")
    # Changes at one moment become one row before the shuffle, so a group has no more rows than its time has moments.
    sets = [["pu_location_id", "service_date", "at"], ["service_date", "at"]]
    moments = moments.groupingSets(sets, "pu_location_id", "service_date", "at").agg(F.sum("by").alias("by"), F.grouping_id().alias("total"))
    # The last moment of a date is the next midnight, when nothing starts.
    zone = ["total", "pu_location_id", "service_date"]
    moments = moments.withColumn("range", F.date_trunc("hour", "at"))
    inside = Window.partitionBy(*zone, "range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("level", F.sum("by").over(inside))
    peak = F.min(F.struct((-F.col("level")).alias("less"), "at"))
    ranges = moments.groupBy(*zone, "range").agg(F.sum("by").alias("by"), peak.alias("peak"))
    before = Window.partitionBy(*zone).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("opening", F.coalesce(F.sum("by").over(before), F.lit(0)))
    peak = F.min(F.struct((F.col("peak.less") - F.col("opening")).alias("less"), "peak.at"))
    return ranges.groupBy(*zone).agg(peak.alias("peak")).select(
        "pu_location_id", "service_date", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def shareable_rides(fact: DataFrame, max_gap_minutes: float = 10) -> DataFrame:
    """Pairs of trips that could have shared one car: same licence and zones, pickups at most max_gap_minutes apart.

    Trips of a route are paired in the order of pickup (of equals, by trip_key): each with the next one if the two can
    share, and no trip twice, which gives the most pairs possible. So in an unbroken run of trips that follow each other
    closely, every odd one is paired with the one after it. Unknown zones are left out.
    """
    route = ["hvfhs_license_num", "pu_location_id", "do_location_id"]
    known = ~F.col("pu_location_id").isin(*UNKNOWN_ZONES) & ~F.col("do_location_id").isin(*UNKNOWN_ZONES)
    trips = fact.where(known).select(*route, F.to_date("pickup_datetime").alias("range"), F.struct("pickup_datetime", "trip_key").alias("trip"))
    gap = lambda a, b: minutes_between(F.col(f"{a}.pickup_datetime"), F.col(f"{b}.pickup_datetime"))
    order = Window.partitionBy(*route, "range").orderBy("trip")
    far = lambda a, b: F.coalesce(gap(a, b) > max_gap_minutes, F.lit(False))
    trips = trips.withColumns({"last": F.lag("trip").over(order), "next": F.lead("trip").over(order)}).withColumn("breaks", far("last", "trip"))
    trips = trips.withColumn("run", F.sum(F.col("breaks").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    trips = trips.withColumn("nth", F.row_number().over(Window.partitionBy(*route, "range", "run").orderBy("trip")))

    # One row per route and day: its ends, and the length of its last run, which the next day may continue.
    final = F.max(F.struct("trip", "run", "nth"))
    days = trips.groupBy(*route, "range").agg(F.min("trip").alias("first"), final.alias("final"))
    by_day = Window.partitionBy(*route).orderBy("range")
    days = days.withColumns({"before": F.lag("final.trip").over(by_day), "after": F.lead("first").over(by_day)})
    apart = F.col("before").isNull() | far("before", "first")
    # A run that comes in goes on at the end of a day only if nothing breaks it.
    days = days.withColumns({"apart": apart, "fresh": (apart | (F.col("final.run") > 0)).cast("int")})
    days = days.withColumn("stretch", F.sum("fresh").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = Window.partitionBy(*route, "stretch").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("length", F.sum("final.nth").over(so_far))
    days = days.withColumn("carried", F.when(F.col("apart"), 0).otherwise(F.lag("length").over(by_day)))

    joined = trips.join(days.select(*route, "range", "carried", "after"), [*route, "range"])
    joined = joined.withColumn("next", F.coalesce("next", "after"))
    nth = F.col("nth") + F.when(F.col("run") == 0, F.col("carried")).otherwise(0)
    pairs = joined.where((nth % 2 == 1) & (gap("trip", "next") <= max_gap_minutes))
    return pairs.select(F.col("trip.trip_key").alias("first_trip_key"), F.col("next.trip_key").alias("second_trip_key"), *route, gap("trip", "next").alias("gap_minutes"))
