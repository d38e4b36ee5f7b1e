"""The fact table's contract, checked on cleaned trips before anything is written.

The fact table declares a licence of at most 10 characters, decimal(8,2) miles, decimal(10,2) amounts and smallint
zones, and requires every column but tips and driver_pay. Cleaning does not bound amounts above, so an infinite
tip or a pay of 10^8 can pass cleaning; such a row must stop the load before it writes, not become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.schemas import (
    AMOUNT_LIMIT,
    MAX_LICENCE_LENGTH,
    MILES_LIMIT,
    SMALLINT_MAX,
    SMALLINT_MIN,
)

# Columns of passing() output that the fact requires.
_REQUIRED = (
    "trip_key",
    "hvfhs_license_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_miles",
    "trip_duration_minutes",
    "pickup_date",
    "pickup_hour",
)


def null_required() -> Column:
    out = F.lit(False)
    for name in _REQUIRED:
        out = out | F.col(name).isNull()
    return out


def licence_too_long() -> Column:
    return F.coalesce(F.length("hvfhs_license_num") > MAX_LICENCE_LENGTH, F.lit(False))


def amount_out_of_range() -> Column:
    """Rounded miles of 10^6 or more, or a tip or pay that is infinite or of magnitude 10^8 or more."""
    return F.coalesce(
        (F.abs("trip_miles") >= MILES_LIMIT)
        | F.coalesce(F.abs("tips") >= AMOUNT_LIMIT, F.lit(False))
        | F.coalesce(F.abs("driver_pay") >= AMOUNT_LIMIT, F.lit(False)),
        F.lit(False),
    )


def zone_out_of_range() -> Column:
    def outside(name: str) -> Column:
        return (F.col(name) < SMALLINT_MIN) | (F.col(name) > SMALLINT_MAX)

    return F.coalesce(outside("pu_location_id") | outside("do_location_id"), F.lit(False))


VIOLATIONS = {
    "null_required": null_required,
    "licence_too_long": licence_too_long,
    "amount_out_of_range": amount_out_of_range,
    "zone_out_of_range": zone_out_of_range,
}


def contract_report(rows: DataFrame) -> DataFrame:
    """One row of violation counts over passing() rows (rounded, not yet cast).

    repeated_keys (rows minus distinct keys) is reported but allowed, since the load keeps one row per key.
    """
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(check()).alias(name) for name, check in VIOLATIONS.items()],
        F.count_distinct("trip_key").alias("distinct_keys"),
    )
    passes = F.lit(True)
    for name in VIOLATIONS:
        passes = passes & (F.col(name) == 0)
    return agg.select(
        F.col("rows").cast("bigint"),
        *[F.col(name).cast("bigint") for name in VIOLATIONS],
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("repeated_keys"),
        passes.alias("passes"),
    )


class FactContractViolation(RuntimeError):
    """A row breaks the fact table's contract; nothing was written to the fact table."""


def enforce_contract(rows: DataFrame) -> DataFrame:
    """passing() rows, failing the running job on the first row that breaks the contract.

    The check rides along the write that consumes these rows (it wraps the licence column), so it costs no extra
    pass over the data, and a failing task aborts the write job before any file is committed.
    """
    bad = (
        F.when(null_required(), F.lit("a required column is null"))
        .when(licence_too_long(), F.lit(f"licence longer than {MAX_LICENCE_LENGTH} characters"))
        .when(amount_out_of_range(), F.lit("amount out of range"))
        .when(zone_out_of_range(), F.lit("zone out of smallint range"))
    )
    guarded = F.when(bad.isNull(), F.col("hvfhs_license_num")).otherwise(
        F.raise_error(F.concat(F.lit("fact contract violated: "), bad))
    )
    return rows.withColumn("hvfhs_license_num", guarded.cast("string"))
