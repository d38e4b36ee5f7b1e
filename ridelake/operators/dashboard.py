"""All dashboard panels for one filter from a single scan of the fact table.

KPIs, daily, hourly, pickup-zone, route and quality panels are all aggregates of the same filtered rows over
different keys, so they are computed together as GROUPING SETS: one pruned scan, one Expand, one partial aggregate
per task and one exchange, instead of six scans. Each panel then picks its grouping set from that small result.
Only the latest-trips panel, which ignores the filter, is a separate top-k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.numeric import FIXED_POINT_SCALE, fixed_point_terms
from ridelake.operators import reports
from ridelake.operators.filters import ALL_TRIPS, ReportFilter
from ridelake.schemas import TOTAL_TYPE

_KEYS = ("pickup_date", "pickup_hour", "pu_location_id", "do_location_id")
# grouping_id() of each grouping set: a bit is set for every key column the set leaves out.
_ALL, _DAILY, _HOURLY, _ZONES, _ROUTES = 0b1111, 0b0111, 0b1011, 0b1101, 0b1100


def _measures() -> list[Column]:
    c = F.col
    out = [F.count(F.lit(1)).alias("n")]
    for name in ("trip_miles", "trip_duration_minutes", "driver_pay", "tips"):
        out += [F.sum(c(name)).alias(f"s_{name}"), F.count(c(name)).alias(f"c_{name}")]
    ratio = reports.pay_per_mile()
    out += [
        F.sum(F.coalesce(c("driver_pay"), F.lit(0))).alias("total_pay"),
        F.sum(F.coalesce(c("tips"), F.lit(0))).alias("total_tip"),
        F.count_if(F.coalesce(c("tips"), F.lit(0)) > 0).alias("tipped"),
        F.sum(fixed_point_terms(ratio)).alias("s_ppm"),
        F.count(ratio).alias("c_ppm"),
        F.count_if(c("trip_duration_minutes") > reports.LONG_TRIP_MINUTES).alias("q_90"),
        F.count_if(c("trip_miles") > reports.LONG_TRIP_MILES).alias("q_30"),
        F.count_if(F.coalesce(c("tips"), F.lit(0)) == 0).alias("q_zero_tip"),
        F.count_if(F.coalesce(c("driver_pay"), F.lit(0)) > reports.HIGH_PAY).alias("q_high_pay"),
    ]
    return out


def _mean(name: str) -> Column:
    return F.try_divide(F.col(f"s_{name}").cast("double"), F.col(f"c_{name}").cast("double"))


@dataclass
class DashboardPanels:
    kpis: DataFrame
    daily: DataFrame
    hourly: DataFrame
    zones: DataFrame
    routes: DataFrame
    quality: DataFrame
    latest: DataFrame
    aggregate: DataFrame | None = None

    def release(self) -> None:
        """Drop the shared aggregate from the cache."""
        if self.aggregate is not None:
            self.aggregate.unpersist()

    def as_rows(self) -> DataFrame:
        """All panels in one frame: (panel, row) with each panel row as JSON text."""
        named = [
            ("kpis", self.kpis),
            ("daily", self.daily),
            ("hourly", self.hourly),
            ("zones", self.zones),
            ("routes", self.routes),
            ("quality", self.quality),
            ("latest", self.latest),
        ]
        out = None
        for name, df in named:
            part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
            out = part if out is None else out.unionByName(part)
        return out


def dashboard_panels(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DashboardPanels:
    sets = [[], ["pickup_date"], ["pickup_hour"], ["pu_location_id"], ["pu_location_id", "do_location_id"]]
    # Persisted so that every panel reads the same small aggregate; otherwise Catalyst prunes each panel's unused
    # measures and the panels no longer share one scan. release() drops it.
    cube = (
        flt.apply(fact)
        .groupingSets(sets, *_KEYS)
        .agg(F.grouping_id().alias("gid"), *_measures())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    gid = F.col("gid")

    def total_row(cols: list[Column]) -> DataFrame:
        # A global aggregate over the (at most one) grand-total row always yields one row, even for no trips.
        return cube.where(gid == _ALL).agg(*cols)

    n = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trips")
    kpis = total_row(
        [
            n,
            F.try_divide(F.sum("s_trip_miles").cast("double"), F.sum("c_trip_miles").cast("double")).alias(
                "avg_trip_miles"
            ),
            F.try_divide(
                F.sum("s_trip_duration_minutes").cast("double"), F.sum("c_trip_duration_minutes").cast("double")
            ).alias("avg_duration_min"),
            F.try_divide(F.sum("s_driver_pay").cast("double"), F.sum("c_driver_pay").cast("double")).alias(
                "avg_driver_pay"
            ),
            F.try_divide(F.sum("s_tips").cast("double"), F.sum("c_tips").cast("double")).alias("avg_tip"),
            F.sum("total_pay").cast(TOTAL_TYPE).alias("total_driver_pay"),
            F.sum("total_tip").cast(TOTAL_TYPE).alias("total_tips"),
            F.try_divide(F.sum("tipped").cast("double"), F.sum("n").cast("double")).alias("tip_rate"),
            F.try_divide(
                F.sum("s_ppm").cast("double"), F.sum("c_ppm").cast("double") * F.lit(FIXED_POINT_SCALE)
            ).alias("avg_pay_per_mile"),
        ]
    )
    quality = total_row(
        [
            n,
            *[
                F.sum(q).cast("bigint").alias(name)
                for q, name in (
                    ("q_90", "trips_over_90min"),
                    ("q_30", "trips_over_30mi"),
                    ("q_zero_tip", "zero_tip_trips"),
                    ("q_high_pay", "high_pay_trips"),
                )
            ],
        ]
    )
    trips = F.col("n").cast("bigint").alias("trips")
    daily = (
        cube.where(gid == _DAILY)
        .select(
            "pickup_date",
            trips,
            _mean("trip_duration_minutes").alias("avg_duration_min"),
            _mean("driver_pay").alias("avg_driver_pay"),
            _mean("tips").alias("avg_tip"),
        )
        .orderBy("pickup_date")
    )
    hourly = (
        cube.where(gid == _HOURLY)
        .select(
            "pickup_hour",
            trips,
            _mean("trip_miles").alias("avg_trip_miles"),
            _mean("trip_duration_minutes").alias("avg_duration_min"),
            _mean("driver_pay").alias("avg_driver_pay"),
            _mean("tips").alias("avg_tip"),
        )
        .orderBy("pickup_hour")
    )
    zones = (
        cube.where(gid == _ZONES)
        .select(
            "pu_location_id",
            trips,
            F.col("total_pay").cast(TOTAL_TYPE).alias("total_driver_pay"),
            _mean("driver_pay").alias("avg_driver_pay"),
        )
        .orderBy(F.desc("trips"), F.asc("pu_location_id"))
        .limit(15)
    )
    routes = (
        cube.where(gid == _ROUTES)
        .select(
            "pu_location_id",
            "do_location_id",
            trips,
            _mean("trip_miles").alias("avg_trip_miles"),
            _mean("trip_duration_minutes").alias("avg_duration_min"),
            _mean("driver_pay").alias("avg_driver_pay"),
        )
        .orderBy(F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id"))
        .limit(20)
    )
    return DashboardPanels(kpis, daily, hourly, zones, routes, quality, reports.latest_trips(fact), cube)
