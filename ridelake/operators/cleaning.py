"""Cleaning of raw trip rows.

The rules run in a fixed order, and the order is observable: the key is hashed from values before rounding, and the
range checks also see unrounded values. A row passes when

1. ``required``: licence, pickup, dropoff, both zones and miles are present (NaN counts as missing);
2. ``distance``: 0 < miles <= 200;
3. ``duration``: 0 < minutes <= 1440, where minutes = (dropoff - pickup) in seconds / 60;
4. ``tips``: tips is missing or >= 0;
5. ``pay``: driver_pay is missing or >= 0.

Every step is a narrow projection or filter, so cleaning fuses into the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.keys import trip_key
from ridelake.functions.numeric import hundredths, nan_to_null
from ridelake.schemas import AMOUNT_TYPE, CLEAN_COLUMNS, MILES_TYPE

# Names of the cleaning rules, in checking order.
RULES = ("required", "distance", "duration", "tips", "pay")

MAX_MILES = 200.0
MAX_MINUTES = 24 * 60.0


def minutes_between(start: Column, end: Column) -> Column:
    """Wall-clock minutes from start to end: the difference in seconds, with fraction, divided by 60.

    The difference of two zone-less timestamps is a day-time interval taken on their wall-clock values, so no
    session time zone (and no clock change) enters; its exact seconds become a double once, then are divided by 60.
    """
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / F.lit(60.0)


def check_trips(
    raw: DataFrame,
    max_miles: float = MAX_MILES,
    max_minutes: float = MAX_MINUTES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Canonical raw trip columns plus ``minutes`` and ``reject_rule``, the first rule a row fails (null if none).

    Zones are renamed; NaN amounts become null. Nothing is dropped, so the same frame serves cleaning, reject counts
    and per-file yields. Columns named in ``carry`` are passed through unchanged.
    """
    miles = nan_to_null(F.col("trip_miles"))
    tips = nan_to_null(F.col("tips"))
    pay = nan_to_null(F.col("driver_pay"))
    checked = raw.select(
        F.col("hvfhs_license_num"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        miles.alias("trip_miles"),
        tips.alias("tips"),
        pay.alias("driver_pay"),
        minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("minutes"),
        *[F.col(x) for x in carry],
    )
    c = F.col
    required = (
        c("hvfhs_license_num").isNull()
        | c("pickup_datetime").isNull()
        | c("dropoff_datetime").isNull()
        | c("pu_location_id").isNull()
        | c("do_location_id").isNull()
        | c("trip_miles").isNull()
    )
    distance = ~((c("trip_miles") > 0) & (c("trip_miles") <= max_miles))
    duration = ~((c("minutes") > 0) & (c("minutes") <= max_minutes))
    rule = (
        F.when(required, F.lit("required"))
        .when(distance, F.lit("distance"))
        .when(duration, F.lit("duration"))
        .when(c("tips") < 0, F.lit("tips"))
        .when(c("driver_pay") < 0, F.lit("pay"))
    )
    return checked.withColumn("reject_rule", rule)


def checked_key() -> Column:
    """The trip key of a check_trips row, from its unrounded values."""
    c = F.col
    return trip_key(
        c("hvfhs_license_num"),
        c("pickup_datetime"),
        c("dropoff_datetime"),
        c("pu_location_id"),
        c("do_location_id"),
        c("trip_miles"),
        c("tips"),
        c("driver_pay"),
    )


def passing(checked: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows of check_trips that pass every rule: key, values rounded to hundredths, date and hour (not yet cast).

    Columns named in ``carry`` are passed through unchanged.
    """
    c = F.col
    return checked.where(c("reject_rule").isNull()).select(
        checked_key().alias("trip_key"),
        c("hvfhs_license_num"),
        c("pickup_datetime"),
        c("dropoff_datetime"),
        c("pu_location_id"),
        c("do_location_id"),
        hundredths(c("trip_miles")).alias("trip_miles"),
        hundredths(c("tips")).alias("tips"),
        hundredths(c("driver_pay")).alias("driver_pay"),
        hundredths(c("minutes")).alias("trip_duration_minutes"),
        F.to_date(c("pickup_datetime")).alias("pickup_date"),
        F.hour(c("pickup_datetime")).alias("pickup_hour"),
        *carry,
    )


def to_clean_types(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast passing rows to the cleaned layout: smallint zones and hour, decimal measures.

    A value that does not fit its type becomes null here; the fact contract check reports such rows and the load
    refuses them.
    """
    c = F.col
    return rows.select(
        c("trip_key").cast("bigint").alias("trip_key"),
        c("hvfhs_license_num").cast("string").alias("hvfhs_license_num"),
        c("pickup_datetime"),
        c("dropoff_datetime"),
        c("pu_location_id").try_cast("smallint").alias("pu_location_id"),
        c("do_location_id").try_cast("smallint").alias("do_location_id"),
        c("trip_miles").try_cast(MILES_TYPE).alias("trip_miles"),
        c("tips").try_cast(AMOUNT_TYPE).alias("tips"),
        c("driver_pay").try_cast(AMOUNT_TYPE).alias("driver_pay"),
        c("trip_duration_minutes").try_cast(AMOUNT_TYPE).alias("trip_duration_minutes"),
        c("pickup_date"),
        c("pickup_hour").cast("smallint").alias("pickup_hour"),
        *carry,
    ).select(*CLEAN_COLUMNS, *carry)


def clean_trips(raw: DataFrame, max_miles: float = MAX_MILES, max_minutes: float = MAX_MINUTES) -> DataFrame:
    """Cleaned trips from raw rows with the eight canonical trip columns; repeats stay."""
    return to_clean_types(passing(check_trips(raw, max_miles, max_minutes)))


# What identifies a trip where tables are matched. A date has many trips, so the key comes first: a sort by these columns
# then seldom compares more than the start of a row.
TRIP_IDENTITY = ("trip_key", "pickup_date")


def dedup_trips(cleaned: DataFrame, keys: tuple[str, ...] = ("trip_key",)) -> DataFrame:
    """One row per trip key. Rows sharing a key are identical, so any may stay.

    Trips that merely round alike keep their distinct keys and so their rows. The partial aggregate collapses
    repeats inside each task before the shuffle, so a trip repeated many times does not make one task hot.
    """
    return cleaned.dropDuplicates(list(keys))


def distinct_trips(cleaned: DataFrame) -> DataFrame:
    """``dedup_trips`` for whole rows. As rows sharing a key are identical, they are hashed as they are and never sorted.

    For a few of the columns, or before a join on the key, ``dedup_trips`` reads and shuffles less.
    """
    return cleaned.distinct()


def reject_counts(checked: DataFrame) -> DataFrame:
    """Rows rejected by each rule, by the first rule they fail: one row per rule, in checking order.

    A single global aggregate of conditional counts (partial per task, one tiny exchange), then unpivoted.
    """
    counts = checked.agg(
        *[F.count_if(F.col("reject_rule") == F.lit(r)).alias(r) for r in RULES]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rejected"))
                    for r in RULES
                ]
            )
        )
    )
