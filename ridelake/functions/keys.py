"""The trip key: a deterministic 64-bit hash of a trip's eight raw values.

Two rows get the same key exactly when their eight values are equal, with null distinct from every value. The hash
sees the values before rounding, so trips whose miles differ only in the third decimal keep distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_key(
    licence: Column,
    pickup: Column,
    dropoff: Column,
    pu_zone: Column,
    do_zone: Column,
    miles: Column,
    tips: Column,
    pay: Column,
) -> Column:
    """xxhash64 of the typed values plus the null flags of the two nullable amounts.

    xxhash64 skips null inputs, so (tips null, pay 5) and (tips 5, pay null) would hash alike; the flags keep them
    apart. Zones are hashed as int and amounts as double whatever their stored width, so a trip read from text, an
    older layout or the typed file gets one key. Spark hashes -0.0 and 0.0 alike, matching their equality.
    """
    return F.xxhash64(
        licence.cast("string"),
        pickup.cast("timestamp_ntz"),
        dropoff.cast("timestamp_ntz"),
        pu_zone.cast("int"),
        do_zone.cast("int"),
        miles.cast("double"),
        tips.cast("double"),
        pay.cast("double"),
        tips.isNull(),
        pay.isNull(),
    )
