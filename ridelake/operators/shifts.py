"""Weeks in which a zone's demand moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 1.5


def level_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut counts into runs (start, end) at the least cost: squared distances from the runs' means, and a penalty per run.

    The penalty grows with the logarithm of the number of counts and with how much successive counts usually differ.
    """
    n = len(counts)
    penalty = PENALTY * np.log(n) * np.mean(np.diff(counts) ** 2) if n > 1 else 0.0
    if penalty == 0:
        return [(0, n)]
    sums, squares = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts**2)]
    cost, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + np.maximum(spread, 0) + penalty
        cut[end] = int(np.argmin(total))
        cost[end] = total[cut[end]]
    runs, end = [], n
    while end:
        runs.append((int(cut[end]), end))
        end = int(cut[end])
    return runs[::-1]


def demand_shifts(fact: DataFrame) -> DataFrame:
    """Runs of weeks with a steady number of trips, per pickup zone; every run after a zone's first is a shift.

    Only whole weeks from Monday to Sunday count, and a week without trips counts as zero. A zone is one row with an array
    of its weeks, so the search for its shifts is as long as the calendar, however many trips there are.
    """
    first, last = fact.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    monday = first and first + dt.timedelta(days=-first.weekday() % 7)
    weeks = first and max(0, ((last - monday).days + 1) // 7) or 0
    schema = "pu_location_id smallint, first_week date, weeks bigint, weekly_trips double"
    if not weeks:
        return fact.sparkSession.createDataFrame([], schema)
    week = F.floor(F.date_diff("pickup_date", F.lit(monday)) / 7).cast("int")
    counts = fact.groupBy("pu_location_id", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    zones = counts.groupBy("pu_location_id").agg(F.collect_list(F.struct("week", "n")).alias("seen"))

    def cut(batches):
        for batch in batches:
            rows = []
            for zone, seen in zip(*(c.to_pylist() for c in batch.columns)):
                counted = np.zeros(weeks)
                for item in seen:
                    if 0 <= item["week"] < weeks:
                        counted[item["week"]] = item["n"]
                rows += [(zone, monday + dt.timedelta(weeks=a), b - a, float(counted[a:b].mean())) for a, b in level_runs(counted)]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int16(), pa.date32(), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["pu_location_id", "first_week", "weeks", "weekly_trips"])

    return zones.mapInArrow(cut, schema)
