"""What trips usually earn, and trips whose driver pay is far from it."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_rates(trips: DataFrame, most_passes: int = 60) -> tuple[float, float, float]:
    """Pay per trip, per mile and per minute that make the sum of absolute errors least, of (miles, minutes, pay, n).

    A few wrong payments hardly move these rates. They are found by weighted least squares: each pass adds up, on the
    cluster, the ten sums that give the next rates, with each row weighted by the inverse of its error so far. The
    weights are bounded by a floor that sinks with the passes. The best rates seen are returned.
    """
    x = [F.lit(1.0), F.col("miles"), F.col("minutes")]
    rates, best, floor, stale = None, (float("inf"), (0.0, 0.0, 0.0)), 0.0, 0
    for _ in range(most_passes):
        error = F.abs(F.col("pay") - sum(r * c for r, c in zip(rates, x))) if rates else F.lit(0.0)
        w = F.col("n") / F.greatest(error, F.lit(floor)) if rates else F.col("n").cast("double")
        sums = trips.select(*(F.sum(w * a * b) for i, a in enumerate(x) for b in [*x[i:], F.col("pay")]), F.sum(F.col("n") * error), F.sum("n")).first()
        if not sums[-1]:
            return best[1]
        total = sums[9]
        if rates:
            stale = 0 if total < best[0] * (1 - 1e-4) else stale + 1
            best = min(best, (total, rates))
            if stale == 4:
                break
        a, b = np.empty((3, 3)), np.empty(3)
        a[0, 0], a[0, 1], a[0, 2], b[0], a[1, 1], a[1, 2], b[1], a[2, 2], b[2] = sums[:9]
        a[1, 0], a[2, 0], a[2, 1] = a[0, 1], a[0, 2], a[1, 2]
        rates = tuple(map(float, np.linalg.lstsq(a, b)[0]))
        floor = max(floor / 2, 1e-4) if floor else 1.0
    return best[1]


def unusual_driver_pay(fact: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Trips whose driver pay differs from the expected pay by more than max_share of it, with the rates used.

    The rates are the same for all trips and learnt from every trip with a known pay.
    """
    value = ["trip_miles", "trip_duration_minutes", "driver_pay"]
    known = fact.where(F.col("driver_pay").isNotNull())
    miles, minutes, pay = (F.col(c).cast("double") for c in value)
    # Trips alike in all three values are one row of the passes.
    trips = known.groupBy(*value).agg(F.count(F.lit(1)).alias("n")).select(miles.alias("miles"), minutes.alias("minutes"), pay.alias("pay"), "n")
    trips = trips.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rates = usual_rates(trips)
    finally:
        trips.unpersist()
    base, per_mile, per_minute = map(F.lit, rates)
    checked = known.select("trip_key", *value, (base + per_mile * miles + per_minute * minutes).alias("expected_pay"),
                           base.alias("base_pay"), per_mile.alias("pay_per_mile"), per_minute.alias("pay_per_minute"))
    return checked.where(F.abs(pay - F.col("expected_pay")) > max_share * F.col("expected_pay"))
