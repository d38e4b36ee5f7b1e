"""Trips that were delivered more than once, settled on their latest known amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.cleaning import check_trips, passing, to_clean_types

# What makes two deliveries the same trip: everything but its tip and pay, before rounding.
IDENTITY = ("hvfhs_license_num", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "trip_miles", "minutes")


def delivered_versions(first: DataFrame, later: DataFrame) -> DataFrame:
    """The distinct valid versions of each trip in two deliveries of raw trip columns, and when each came last.

    Rows of ``later`` have a ``delivered_at`` and count as delivered after all of ``first``.
    """
    none = F.lit(None).cast("timestamp_ntz")
    rows = check_trips(first.withColumn("delivered_at", none).withColumn("delivery", F.lit(0)), carry=("delivery", "delivered_at"))
    rows = rows.unionByName(check_trips(later.withColumn("delivery", F.lit(1)), carry=("delivery", "delivered_at")))
    pairs = rows.where(F.col("reject_rule").isNull()).groupBy(*IDENTITY, "tips", "driver_pay").agg(
        F.max(F.struct("delivery", "delivered_at")).alias("last"))
    return pairs.select(*IDENTITY, "last.*", "tips", "driver_pay")


def settle(versions: DataFrame) -> DataFrame:
    """One row per trip in the cleaned layout, keyed by its settled values, and its number of versions.

    Tip and pay are settled each on its own: the known value delivered last, the greatest among those delivered together,
    null if none is known. The latest values are kept by partial aggregates, so a trip that was delivered many times does
    not gather in one task.
    """

    def latest(name: str):
        value = F.struct("delivery", "delivered_at", F.col(name))
        return F.max(F.when(F.col(name).isNotNull(), value))[name].alias(name)

    settled = versions.groupBy(*IDENTITY).agg(latest("tips"), latest("driver_pay"), F.count(F.lit(1)).alias("versions"))
    return to_clean_types(keyed(settled, carry=("versions",)), carry=("versions",))


def keyed(trips: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid trips with unrounded values as ``passing`` returns them: keyed, rounded, with date and hour."""
    return passing(trips.withColumn("reject_rule", F.lit(None)), carry)


def settled_trips(first: DataFrame, later: DataFrame) -> DataFrame:
    """One row per trip of two deliveries, on its latest known tip and pay, and its number of versions.

    ``versions`` counts the distinct pairs of tip and pay.
    """
    return settle(delivered_versions(first, later)).drop("trip_key")
