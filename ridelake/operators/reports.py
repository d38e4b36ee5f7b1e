"""Reports on the trip fact table.

Each report is a function from the fact DataFrame (and a ReportFilter where the report honours it) to a small
DataFrame. All of them are one scan, pruned to the columns they use and to the filtered dates, then a partial
aggregate per task and one exchange of partial results; top-k reports end in TakeOrderedAndProject rather than a
global sort. Means are exact sums divided by counts, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.numeric import fixed_point_mean, mean, share
from ridelake.operators.filters import ALL_TRIPS, ReportFilter
from ridelake.schemas import FACT_COLUMNS, TOTAL_TYPE

# Quality flag thresholds: long trips in minutes, long trips in miles and high driver pay in dollars.
LONG_TRIP_MINUTES = 90
LONG_TRIP_MILES = 30
HIGH_PAY = 80


def trips() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("trips")


def total(c: str) -> Column:
    """Sum with null as 0, as decimal(20,2)."""
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(TOTAL_TYPE)


def pay_per_mile() -> Column:
    """driver_pay / trip_miles in double precision, null when pay is null or miles is zero."""
    miles = F.col("trip_miles").cast("double")
    return F.col("driver_pay").cast("double") / F.when(miles != 0, miles)


def miles_per_minute_ratio() -> Column:
    dur = F.col("trip_duration_minutes").cast("double")
    return F.col("trip_miles").cast("double") / F.when(dur != 0, dur)


def trip_kpis(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Headline KPIs: volume, mean distance, duration, pay and tip, totals, tip rate and mean pay per mile."""
    return flt.apply(fact).agg(
        trips(),
        mean(F.col("trip_miles")).alias("avg_trip_miles"),
        mean(F.col("trip_duration_minutes")).alias("avg_duration_min"),
        mean(F.col("driver_pay")).alias("avg_driver_pay"),
        mean(F.col("tips")).alias("avg_tip"),
        total("driver_pay").alias("total_driver_pay"),
        total("tips").alias("total_tips"),
        share(F.coalesce(F.col("tips"), F.lit(0)) > 0).alias("tip_rate"),
        fixed_point_mean(pay_per_mile()).alias("avg_pay_per_mile"),
    )


def daily_metrics(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Per pickup date, ascending: trips and mean duration, pay and tip. Missing dates are not filled."""
    return (
        flt.apply(fact)
        .groupBy("pickup_date")
        .agg(
            trips(),
            mean(F.col("trip_duration_minutes")).alias("avg_duration_min"),
            mean(F.col("driver_pay")).alias("avg_driver_pay"),
            mean(F.col("tips")).alias("avg_tip"),
        )
        .orderBy("pickup_date")
    )


def hourly_metrics(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Per pickup hour, ascending: trips and mean distance, duration, pay and tip."""
    return (
        flt.apply(fact)
        .groupBy("pickup_hour")
        .agg(
            trips(),
            mean(F.col("trip_miles")).alias("avg_trip_miles"),
            mean(F.col("trip_duration_minutes")).alias("avg_duration_min"),
            mean(F.col("driver_pay")).alias("avg_driver_pay"),
            mean(F.col("tips")).alias("avg_tip"),
        )
        .orderBy("pickup_hour")
    )


def revenue_by_hour(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Mean driver pay and mean tip per pickup hour, ascending."""
    return hourly_metrics(fact, flt).select("pickup_hour", "avg_driver_pay", "avg_tip")


def top_pickup_zones(fact: DataFrame, flt: ReportFilter = ALL_TRIPS, k: int = 15) -> DataFrame:
    """The k busiest pickup zones with trips, total pay (null as 0) and mean pay; ties by smaller zone."""
    return (
        flt.apply(fact)
        .groupBy("pu_location_id")
        .agg(
            trips(),
            total("driver_pay").alias("total_driver_pay"),
            mean(F.col("driver_pay")).alias("avg_driver_pay"),
        )
        .orderBy(F.desc("trips"), F.asc("pu_location_id"))
        .limit(k)
    )


def revenue_zones(fact: DataFrame, flt: ReportFilter = ALL_TRIPS, k: int = 15) -> DataFrame:
    """The k busiest pickup zones re-ranked by total driver pay (not the best-paid of all zones)."""
    return top_pickup_zones(fact, flt, k).orderBy(F.desc("total_driver_pay"), F.asc("pu_location_id"))


def top_routes(fact: DataFrame, flt: ReportFilter = ALL_TRIPS, k: int = 20) -> DataFrame:
    """The k busiest directed (pickup, drop-off) zone pairs with mean distance, duration and pay."""
    return (
        flt.apply(fact)
        .groupBy("pu_location_id", "do_location_id")
        .agg(
            trips(),
            mean(F.col("trip_miles")).alias("avg_trip_miles"),
            mean(F.col("trip_duration_minutes")).alias("avg_duration_min"),
            mean(F.col("driver_pay")).alias("avg_driver_pay"),
        )
        .orderBy(F.desc("trips"), F.asc("pu_location_id"), F.asc("do_location_id"))
        .limit(k)
    )


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def quality_flags(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Counts of unusual trips on the stored (rounded) values; with no rows, trips is 0 and the counts null."""
    return flt.apply(fact).agg(
        trips(),
        _flag(F.col("trip_duration_minutes") > LONG_TRIP_MINUTES).alias("trips_over_90min"),
        _flag(F.col("trip_miles") > LONG_TRIP_MILES).alias("trips_over_30mi"),
        _flag(F.coalesce(F.col("tips"), F.lit(0)) == 0).alias("zero_tip_trips"),
        _flag(F.coalesce(F.col("driver_pay"), F.lit(0)) > HIGH_PAY).alias("high_pay_trips"),
    )


def _pct(n: str) -> Column:
    return F.try_divide(F.col(n).cast("double"), F.col("trips").cast("double")) * F.lit(100.0)


def quality_ratios(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Long-duration, long-distance and zero-tip counts as percentages of trips; null when there are no trips."""
    return quality_flags(fact, flt).select(
        "trips",
        _pct("trips_over_90min").alias("pct_over_90min"),
        _pct("trips_over_30mi").alias("pct_over_30mi"),
        _pct("zero_tip_trips").alias("pct_zero_tip"),
    )


def top_fact_rows(fact: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k fact rows in ``order`` (which must end in a unique column), all columns.

    The ranking reads only the ordering and key columns and runs when this is called; its at most k winners are
    collected, and the full rows are then read only from their pickup-date partitions, with the key filter pushed
    to the scan. On a date-partitioned table that reads whole rows of at most k days instead of the whole table.
    """
    winners = (
        fact.select("pickup_datetime", "trip_key", "pickup_date").orderBy(*order).limit(k)
        .select("pickup_date", "trip_key").collect()
    )
    dates = sorted({r.pickup_date for r in winners if r.pickup_date is not None})
    keys = [r.trip_key for r in winners]
    rows = fact.select(*FACT_COLUMNS).where(F.col("pickup_date").isin(dates) & F.col("trip_key").isin(keys))
    return rows.orderBy(*order).limit(k)


def latest_trips(fact: DataFrame, k: int = 25) -> DataFrame:
    """The k trips with the latest pickup, ties by smaller key, all fact columns; the filter does not apply."""
    return top_fact_rows(fact, [F.desc("pickup_datetime"), F.asc("trip_key")], k)


def sample_fact_rows(fact: DataFrame, k: int = 20) -> DataFrame:
    """A repeatable sample: the k rows with the smallest trip key."""
    return top_fact_rows(fact, [F.asc("trip_key")], k)


def top_zones_by_trips(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with the most trips over the whole table, ties by smaller zone."""
    return (
        fact.groupBy("pu_location_id")
        .agg(trips())
        .orderBy(F.desc("trips"), F.asc("pu_location_id"))
        .limit(k)
    )


def avg_tips_by_hour(fact: DataFrame) -> DataFrame:
    """Mean tip per pickup hour over the whole table, ascending."""
    return fact.groupBy("pickup_hour").agg(mean(F.col("tips")).alias("avg_tips")).orderBy("pickup_hour")


def daily_trip_trend(fact: DataFrame) -> DataFrame:
    """Trips per pickup date over the whole table, ascending."""
    return fact.groupBy("pickup_date").agg(trips()).orderBy("pickup_date")


def top_earning_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with the greatest total driver pay over all zones, ties by smaller zone."""
    return (
        fact.groupBy("pu_location_id")
        .agg(total("driver_pay").alias("total_driver_pay"), trips())
        .orderBy(F.desc("total_driver_pay"), F.asc("pu_location_id"))
        .limit(k)
    )


def peak_hours(fact: DataFrame) -> DataFrame:
    """Pickup hours by trip volume, busiest first, ties by smaller hour."""
    return fact.groupBy("pickup_hour").agg(trips()).orderBy(F.desc("trips"), F.asc("pickup_hour"))


def miles_per_minute(fact: DataFrame, group_by: str = "pickup_hour") -> DataFrame:
    """Per group value, ascending: trips and the mean of miles / minutes over rows with non-zero duration."""
    return (
        fact.groupBy(group_by)
        .agg(trips(), fixed_point_mean(miles_per_minute_ratio()).alias("avg_miles_per_minute"))
        .orderBy(group_by)
    )


def fact_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"))


def fact_freshness(fact: DataFrame) -> DataFrame:
    return fact.agg(F.max("ingested_at").alias("latest_ingested_at"))


def fact_date_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("pickup_date").alias("min_date"), F.max("pickup_date").alias("max_date"))


def license_values(fact: DataFrame) -> DataFrame:
    """Distinct non-null licence codes, ascending by code point; case, spaces and '' stay distinct."""
    return (
        fact.select("hvfhs_license_num")
        .where(F.col("hvfhs_license_num").isNotNull())
        .distinct()
        .orderBy("hvfhs_license_num")
    )


def duration_quantiles_by_hour(
    fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate duration quantiles per pickup hour.

    percentile_approx keeps a mergeable quantile summary per task and merges summaries per hour, so an hour holding
    a large share of trips costs a merge, not a sort. Each value returned occurs in the data, and its rank is within
    trips / accuracy of the exact one.
    """
    q = F.percentile_approx(F.col("trip_duration_minutes").cast("double"), list(quantiles), accuracy)
    names = ["p50_min", "p90_min", "p99_min"] if tuple(quantiles) == (0.5, 0.9, 0.99) else [
        f"p{str(x).replace('0.', '')}_min" for x in quantiles
    ]
    return (
        fact.groupBy("pickup_hour")
        .agg(trips(), q.alias("_q"))
        .select("pickup_hour", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
        .orderBy("pickup_hour")
    )


def route_code() -> Column:
    """A directed (pickup, drop-off) zone pair packed into one bigint, one-to-one for smallint zones."""
    return F.col("pu_location_id").cast("bigint") * F.lit(65536) + (F.col("do_location_id").cast("bigint") + F.lit(32768))


def distinct_routes_by_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: trips and an estimate of distinct directed zone pairs (HyperLogLog++, rsd 1%)."""
    return (
        fact.groupBy("pickup_date")
        .agg(
            trips(),
            F.approx_count_distinct(route_code(), rsd).cast("double").alias("routes"),
        )
        .orderBy("pickup_date")
    )


def zone_hour_demand(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Trips, mean driver pay and mean tip per (pickup zone, pickup hour): where and when drivers are needed."""
    return (
        flt.apply(fact)
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            trips(),
            mean(F.col("driver_pay")).alias("avg_driver_pay"),
            mean(F.col("tips")).alias("avg_tip"),
        )
        .orderBy("pu_location_id", "pickup_hour")
    )


def licence_daily_share(fact: DataFrame, flt: ReportFilter = ALL_TRIPS) -> DataFrame:
    """Per pickup date and licence: trips and their share of that day's trips, in percent.

    The day totals come from a window over the aggregated rows (one per date and licence), not over trips.
    """
    per_licence = flt.apply(fact).groupBy("pickup_date", "hvfhs_license_num").agg(trips())
    day = Window.partitionBy("pickup_date")
    return per_licence.select(
        "pickup_date",
        "hvfhs_license_num",
        "trips",
        (F.col("trips").cast("double") / F.sum("trips").over(day).cast("double") * F.lit(100.0)).alias("share_pct"),
    ).orderBy("pickup_date", "hvfhs_license_num")
