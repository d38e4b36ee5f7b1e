"""A summary of the fact table by date, hour, licence and pickup zone, from which filtered reports can be computed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.numeric import FIXED_POINT_SCALE, fixed_point_terms, mean
from ridelake.operators.reports import HIGH_PAY, LONG_TRIP_MILES, LONG_TRIP_MINUTES, pay_per_mile, total, trips
from ridelake.sources.fs import make_dirs
from ridelake.sources.tables import TripTables, overwrite_partitions, read_fact

KEYS = ("pickup_date", "pickup_hour", "hvfhs_license_num", "pu_location_id")


def report_summary(fact: DataFrame) -> DataFrame:
    """One row per date, hour, licence and pickup zone with the counts and sums that the filtered reports need."""
    tips, pay = F.coalesce("tips", F.lit(0)), F.coalesce("driver_pay", F.lit(0))
    return fact.groupBy(*KEYS).agg(
        trips(),
        total("trip_miles").alias("miles_sum"),
        total("trip_duration_minutes").alias("minutes_sum"),
        total("driver_pay").alias("total_driver_pay"),
        total("tips").alias("total_tips"),
        F.count("driver_pay").alias("pay_trips"),
        F.count("tips").alias("tip_trips"),
        F.count_if(tips > 0).alias("tipped_trips"),
        (F.coalesce(F.sum(fixed_point_terms(pay_per_mile())), F.lit(0)).cast("double") / FIXED_POINT_SCALE).alias("pay_per_mile_sum"),
        F.count(pay_per_mile()).alias("pay_per_mile_trips"),
        F.count_if(F.col("trip_duration_minutes") > LONG_TRIP_MINUTES).alias("trips_over_90min"),
        F.count_if(F.col("trip_miles") > LONG_TRIP_MILES).alias("trips_over_30mi"),
        F.count_if(tips == 0).alias("zero_tip_trips"),
        F.count_if(pay > HIGH_PAY).alias("high_pay_trips"),
    )


def refresh_summary(spark: SparkSession, tables: TripTables, name: str = "report_summary") -> DataFrame:
    """Bring the stored summary up to date with the fact table, creating it if missing, and return it."""
    return refresh_by_day(spark, tables, name, report_summary)


def refresh_by_day(spark: SparkSession, tables: TripTables, name: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring a stored summary that holds each date's rows and ``trips`` up to date, creating it if missing, and return it.

    A date has changed if its number of trips or the sum of their hashed load times differs from what the summary was made
    from: loads add trips, and corrections replace them by later ones. Only such dates are read and written again; a
    refresh that was stopped is made up for by the next one.
    """
    fact, table = read_fact(spark, tables), f"`{tables.database}`.`{name}`"
    loads = F.sum(F.pmod(F.xxhash64("ingested_at"), F.lit(1 << 30)))

    def fresh(rows: DataFrame) -> DataFrame:
        marks = rows.groupBy("pickup_date").agg(loads.alias("loads"))
        return summarise(rows).join(marks, "pickup_date")

    if not spark.catalog.tableExists(f"{tables.database}.{name}"):
        path = f"{tables.location.rstrip('/')}/{name}"
        make_dirs(spark, path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fresh(fact).schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (pickup_date) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    if "loads" not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (loads bigint)")
    stored = spark.table(table).groupBy("pickup_date").agg(F.sum("trips").alias("known"), F.max("loads").alias("known_loads"))
    counted = fact.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"), loads.alias("loads")).join(stored, "pickup_date", "left")
    # One value per calendar day.
    changed = counted.where("not (known <=> n and known_loads <=> loads)").select("pickup_date").collect()
    if changed:
        rows = fact.where(F.col("pickup_date").isin([r.pickup_date for r in changed]))
        overwrite_partitions(fresh(rows).hint("rebalance", "pickup_date"), table)
    return spark.table(table).select(*summarise(fact).columns)


def restated_days(fact: DataFrame, since) -> DataFrame:
    """Dates that had trips before a load and got more by it, with their daily metrics before and after.

    ``since`` is the load's ingestion time: all trips with another one make up the state before, also those that a machine
    whose clock runs ahead has loaded.
    """
    before = ~F.col("ingested_at").eqNullSafe(F.lit(since.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz"))
    measures = {"avg_duration_min": "trip_duration_minutes", "avg_driver_pay": "driver_pay", "avg_tip": "tips"}
    means = []
    for name, column in measures.items():
        means += [mean(F.when(before, F.col(column))).alias(f"{name}_before"), mean(F.col(column)).alias(f"{name}_after")]
    days = fact.groupBy("pickup_date").agg(F.count_if(before).alias("trips_before"), F.count(F.lit(1)).alias("trips_after"), *means)
    return days.where("trips_before > 0 and trips_after > trips_before")
